"""Packing tokenised documents into training sequences with no padding.

Sum-of-squares online packing: a level array counts the partly filled
windows at each fill level, and every document goes to the level (or a new
window) that leaves the smallest sum of squared counts, which keeps windows
of matching fills available.  Documents longer than a window first give
whole windows.  Each task packs its own documents as they come, so packing
needs no shuffle and its memory is bounded by the open windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import codec, shared_definition
from starmart.llm.text import raw_text

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Partly filled windows that a task keeps; beyond it, a document is cut to fill the fullest.
OPEN_WINDOWS = 256
BATCH_ROWS = 5_000
PIECES = "doc_id string, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``start`` counts its tokens before them."""

    doc_id: str | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens, and the rest."""
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Places pieces into windows; ``add`` and ``close`` return the windows that are complete."""

    def __init__(self, capacity: int = CAPACITY, open_windows: int = OPEN_WINDOWS) -> None:
        self.capacity, self.limit = capacity, open_windows
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Place one document."""
        done = []
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            done.append([whole])
        while size := len(piece.ids):
            level = self._best_level(size)
            if level == 0 and self.counts.sum() >= self.limit:
                level = int(np.flatnonzero(self.counts)[-1])
            part, piece = piece.cut(min(size, self.capacity - level))
            done += self._place(part, level)
        return done

    def close(self) -> list[list[Piece]]:
        """Join what is left, cutting so that every window is full or a power of two long."""
        left = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        self.windows, self.counts[:] = {}, 0
        done, window, room, total = [], [], 0, sum(len(p.ids) for p in left)
        for piece in left:
            while len(piece.ids):
                if not room:
                    room = min(self.capacity, 1 << (total.bit_length() - 1))
                    total -= room
                    window = []
                    done.append(window)
                part, piece = piece.cut(min(room, len(piece.ids)))
                window.append(part)
                room -= len(part.ids)
        return done

    def _best_level(self, size: int) -> int:
        """The level whose use gives the least sum of squared counts; 0 is a new window."""
        counts = self.counts
        after = 2 * counts[size:] + 1
        after[-1] = 0  # a full window leaves the array
        before = np.where(counts[: len(after)] > 0, 1 - 2 * counts[: len(after)], np.iinfo(np.int64).max // 2)
        before[0] = 0
        change = after + before
        return int(len(change) - 1 - np.argmin(change[::-1]))

    def _place(self, part: Piece, level: int) -> list[list[Piece]]:
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(part)
        level += len(part.ids)
        if level == self.capacity:
            return [window]
        self.windows.setdefault(level, []).append(window)
        self.counts[level] += 1
        return []


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    A document is its text's token ids and an end id, so an empty or NULL
    text is one token.  Sequences hold exactly ``capacity`` tokens; those
    that end a task's share are a power of two long, and none is padded.
    ``with_ids=False`` leaves the token ids out and keeps their checksum.
    """
    shared = shared_definition(docs.sparkSession, path)
    schema = PIECES if with_ids else PIECES.replace("ids array<int>, ", "")
    columns = [field.split()[0] for field in schema.split(", ")]

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, packer = codec(shared.value), Packer(capacity)
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def write(windows: list[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, doc_tokens in window:
                    kept = (ids.view(np.int32),) if with_ids else ()
                    rows.append((doc_id, start, len(ids), *kept, zlib.crc32(ids.tobytes()), doc_tokens, sequence, offset))
                    offset += len(ids)
                sequence += 1

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(tokens.encode(text), np.uint32(END_OF_DOCUMENT))
                write(packer.add(Piece(doc_id, 0, ids, len(ids))))
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        write(packer.close())
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    texts = docs.select(F.col("doc_id").cast("string"), raw_text("text").alias("text"))
    packed = texts.mapInPandas(pack, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
