"""Byte-pair encoding and decoding of whole documents.

A space that follows a byte which no vocabulary token ever holds before a
space is a certain boundary: no merge can cross it.  Texts are cut there,
each fragment is encoded on its own (frequent ones are remembered), and the
fragments' ids are concatenated.  The result equals encoding the whole text
at once, at a fraction of the cost, and a very long text needs no more than
its longest fragment at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import raw_text

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of this many blanks are cut out by rule: the search for pieces can't go back over very long ones.
LONG_BLANKS = 1_000
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)
MEMO = 400_000
LONGEST_REMEMBERED = 64
#: Rows of one output batch hold about this many token ids.
BATCH_IDS = 4_000_000


def vocabulary_file(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_definition(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text for all executors (a few MB, whatever the corpus)."""
    return spark.sparkContext.broadcast(Path(vocabulary_file(path)).read_text(encoding="utf-8"))


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes byte strings with one byte-level BPE definition."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model, byte = tokenizer["model"], byte_characters()
        spell = lambda token: bytes(byte[c] for c in token)
        ids = {spell(token): i for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranked = [bytes([b]) for b in range(256)] + [spell(a) + spell(b) for a, b in merges]
        self.special = {t["content"].encode(): t["id"] for t in tokenizer["added_tokens"]}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        self.id_of_rank = np.array([ids[token] for token in ranked], np.uint32)
        self.bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks={t: r for r, t in enumerate(ranked)}, special_tokens={})
        spelled = {i: token for token, i in [*ids.items(), *self.special.items()]}
        self.token_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_length = np.array([len(t) for t in self.token_bytes], np.int64)
        held = {t[max(at - 2, 0) : at] for t in spelled.values() for at in range(1, len(t)) if t[at] == 32}
        self.uncertain = [before + b" " for before in held]
        self.cut = re.compile(b"".join(b"(?<!" + re.escape(before) + b")" for before in held) + b" ")
        self.memo: dict[bytes, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        """The text cut at certain boundaries; each cut takes away one space."""
        if any(pair in text for pair in self.uncertain):
            return self.cut.split(text)
        return text.split(b" ")

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of the whole text, as unsigned 32-bit integers."""
        first, *others = self.fragments(text)
        memo, found = self.memo, [self._encode_fragment(first)]
        for fragment in others:
            ids = memo.get(fragment)
            if ids is None:
                ids = self._encode_fragment(b" " + fragment)
                if len(fragment) <= LONGEST_REMEMBERED:
                    if len(memo) >= MEMO:
                        memo.clear()
                    memo[fragment] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").encode()

    def _encode_fragment(self, fragment: bytes) -> bytes:
        if self.special_pattern and b"<" in fragment and self.special_pattern.search(fragment):
            parts = self.special_pattern.split(fragment)
            return b"".join(np.uint32(self.special[p]).tobytes() if p in self.special else self._merge(p) for p in parts)
        return self._merge(fragment)

    def _merge(self, fragment: bytes) -> bytes:
        if not fragment:
            return b""
        text = fragment.decode("utf-8", "replace")
        if len(text) < LONG_BLANKS:
            return self.id_of_rank[self.bpe.encode_ordinary(text)].tobytes()
        found, at = [], 0
        for blanks in BLANKS.finditer(text):
            # The last blank goes with what follows; all others are one piece, which needs no search for pieces.
            end = blanks.end() if blanks.end() == len(text) else blanks.end() - 1
            found += self.bpe.encode_ordinary(text[at : blanks.start()]) + self.bpe._encode_single_piece(text[blanks.start() : end])
            at = end
        return self.id_of_rank[found + self.bpe.encode_ordinary(text[at:])].tobytes()


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a definition, built once per Python worker."""
    return Codec(definition)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text, one row per document.

    NULL and empty texts give an empty array.  A special token's string in
    a text becomes that special token.
    """
    shared = shared_definition(docs.sparkSession, path)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = codec(shared.value)
        for frame in frames:
            rows, held = [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                rows.append((doc_id, tokens.encode(text).view(np.int32)))
                held += len(rows[-1][1])
                if held >= BATCH_IDS:
                    yield pd.DataFrame(rows, columns=["doc_id", "ids"])
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("string"), raw_text("text").alias("text"))
    return texts.mapInPandas(encode, "doc_id string, ids array<int>").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "ids"
    )


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The rows of :func:`encode_documents` with the decoded ``text`` added."""
    shared = shared_definition(encoded.sparkSession, path)

    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = codec(shared.value)
        for ids in columns:
            yield ids.map(lambda one: tokens.decode(one).decode())

    return encoded.withColumn("text", decode("ids"))


def check_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ``n_tokens``, and digests of the ids and of the text that they decode to, per document.

    Encoding, decoding and hashing are one step, so neither ids nor decoded
    texts leave the task that makes them.  ``ids_sha256`` is of the decimal
    ids joined by commas.
    """
    shared = shared_definition(docs.sparkSession, path)

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = codec(shared.value)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = tokens.encode(text)
                written = hashlib.sha256(",".join(map(str, ids.tolist())).encode())
                rows.append((doc_id, len(ids), written.hexdigest(), hashlib.sha256(tokens.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col("doc_id").cast("string"), raw_text("text").alias("text"))
    checked = texts.mapInPandas(check, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return checked.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
