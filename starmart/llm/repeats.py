"""Removing passages that occur more than once in a corpus.

Every document is cut into non-overlapping reference blocks of half a
window, so each window of ``width`` words holds at least one whole block.
The blocks form an index that every rolling block-long window of every
document probes; a block that occurs anywhere else is a hit.  Around the
hits whole windows are compared, which extends them to the maximal exact
repeats.

Each comparison is one exchange by hash range.  A task settles the repeats
among its own documents by itself and tells the others of each of them
once, so a passage that a third of all documents share costs one entry per
task and never gathers in one place.  Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import window_hashes, word_hashes

WIDTH = 35
#: Windows that a task settles by itself before it sends the rest on.
CHUNK = 1_000_000
#: Leading hash bits that block probes carry; a false hit costs a comparison, not a wrong result.
PROBE_BITS = 44
PACKET = "bucket int, seen binary, asked binary, asked_doc binary, asked_at binary, known_doc binary, known_at binary"
#: Of one document: hashes that only need to be seen, positions in question, and their hashes.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray]
OUTCOME = "n_words long, n_removed long, kept_sha256 string, text string"


def packed(values: np.ndarray) -> bytes:
    """Differences of 64-bit values, byte by byte, which compresses well in an exchange."""
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    """The values of all packets, in order."""
    arrays = [np.cumsum(np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]) for p in parts if p]
    return np.concatenate(arrays) if arrays else np.empty(0, np.uint64)


def packets(documents: list[tuple[int, Windows]], buckets: int) -> pd.DataFrame:
    """What one task has to tell and to ask about its windows, by range of the hash."""
    asked = np.concatenate([w[2] for _, w in documents])
    at = np.concatenate([w[1] for _, w in documents])
    doc = np.repeat(np.array([key for key, _ in documents], np.int64), [len(w[1]) for _, w in documents])
    values, counts = np.unique(np.concatenate([*(w[0] for _, w in documents), asked]), return_counts=True)
    where = np.searchsorted(values, asked)
    known = counts[where] > 1
    told = np.ones(len(values), bool)
    told[where[~known]] = False  # a question counts as an occurrence by itself
    seen = values[told]

    edges = (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)
    seen_ends = np.concatenate([[0], np.searchsorted(seen, edges), [len(seen)]])
    bucket = np.searchsorted(edges, asked[~known], side="right")
    order = np.argsort(bucket, kind="stable")
    ask_ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    ask = [x[~known][order] for x in (asked, doc, at)]
    known_ends = np.linspace(0, known.sum(), buckets + 1).astype(int)
    settled = [x[known] for x in (doc, at)]
    rows = [
        (
            b,
            packed(seen[seen_ends[b] : seen_ends[b + 1]]),
            *(packed(x[ask_ends[b] : ask_ends[b + 1]]) for x in ask),
            *(packed(x[known_ends[b] : known_ends[b + 1]]) for x in settled),
        )
        for b in range(buckets)
    ]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in PACKET.split(", ")])


def settle(bucket: pd.DataFrame) -> pd.DataFrame:
    """The positions of one hash range that have an equal somewhere else."""
    asked = unpacked(bucket["asked"].tolist())
    values, counts = np.unique(np.concatenate([unpacked(bucket["seen"].tolist()), asked]), return_counts=True)
    repeated = counts[np.searchsorted(values, asked)] > 1
    doc = np.concatenate([unpacked(bucket["asked_doc"].tolist())[repeated], unpacked(bucket["known_doc"].tolist())])
    at = np.concatenate([unpacked(bucket["asked_at"].tolist())[repeated], unpacked(bucket["known_at"].tolist())])
    return pd.DataFrame({"doc_key": doc.view(np.int64), "at": at.astype(np.int32)})


def found_elsewhere(texts: DataFrame, windows: Callable[[pd.Series], Windows]) -> DataFrame:
    """Per ``doc_key``, the positions ``found`` whose windows also start anywhere else."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, held = [], 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                chunk.append((row.doc_key, windows(row)))
                held += len(chunk[-1][1][0]) + len(chunk[-1][1][1])
                if held >= CHUNK:
                    yield packets(chunk, buckets)
                    chunk, held = [], 0
        if chunk:
            yield packets(chunk, buckets)

    found = texts.mapInPandas(send, PACKET).groupBy("bucket").applyInPandas(settle, "doc_key long, at int")
    # Repeated rows share their key, and find the same positions.
    return found.groupBy("doc_key").agg(F.collect_set("at").alias("found"))


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with a struct ``repeats``: n_words, n_removed, kept_sha256 and the kept ``text``.

    A word goes if any window of ``width`` words that covers it also starts
    anywhere else in the input, the same document included; the first copy
    goes too.  The kept words are joined by one space.  All other columns
    stay as they are.  A repeated row counts as another document, so its
    windows are repeats.  Texts shorter than the window lose nothing.
    """
    block = (width + 1) // 2
    mask = np.uint64((1 << 64) - (1 << (64 - PROBE_BITS)))

    def probes(row: pd.Series) -> Windows:
        rolling = window_hashes(word_hashes(row.raw or b""), block) & mask
        at = np.arange(0, len(rolling), block)
        return np.delete(rolling, at), at, rolling[at]

    def around_hits(row: pd.Series) -> Windows:
        whole = window_hashes(word_hashes(row.raw or b""), width)
        near = np.zeros(len(whole) + block, bool)
        for back in range(block):
            near[np.maximum(np.asarray(row.found) - back, 0)] = True
        at = np.flatnonzero(near[: len(whole)])
        return np.empty(0, np.uint64), at, whole[at]

    @F.pandas_udf(OUTCOME)
    def keep(raw: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(raw, found):
            words, n_removed = (text or b"").split(), 0
            n_words = len(words)
            if starts is not None and len(starts):
                depth = np.zeros(n_words + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, np.asarray(starts) + width, -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                words, n_removed = [words[i] for i in kept], n_words - len(kept)
            text = b" ".join(words)
            rows.append((n_words, n_removed, hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "text"])

    others = {f"column_{i}": name for i, name in enumerate(docs.columns) if name != "text"}
    texts = docs.select(
        *(F.col(f"`{name}`").alias(own) for own, name in others.items()),
        F.col("text").cast("string").cast("binary").alias("raw"), F.xxhash64("doc_id", "text").alias("doc_key"),
    )
    hits = found_elsewhere(texts.select("doc_key", "raw"), probes)
    # Reading every column here lets both joins share one exchange of the texts.
    every = F.length(F.concat_ws("", *(F.col(own).cast("string") for own in others)))
    near = texts.join(hits, "doc_key").select("doc_key", "raw", "found", every.alias("size"))
    repeated = found_elsewhere(near, around_hits)
    judged = texts.join(repeated, "doc_key", "left").withColumn("repeats", keep("raw", "found"))
    text = F.col("raw").cast("string")
    names = {name: own for own, name in others.items()}
    return judged.select(*((F.col(names[name]) if name in names else text).alias(name) for name in docs.columns), "repeats")
