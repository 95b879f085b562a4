"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections by themselves would count tokens that the whole document
doesn't have.  Here the whole text is encoded once, each token's span is
looked up among the sections' sorted starts, and a token that crosses a
boundary belongs to the section in which it begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import codec, shared_definition
from starmart.llm.text import raw_text


def paragraph_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text begin; the first is zero."""
    raw = np.frombuffer(text, np.uint8)
    return np.concatenate([[0], np.flatnonzero(raw == 10) + 1])


def count_by_section(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ``section`` (line number from 0), its ``n_chars`` and ``n_tokens``.

    A section is a line with its line break, so the sections of a document
    add up to its text and its tokens.  Lines in which no token begins count
    zero.  A NULL or empty text has one empty section.
    """
    shared = shared_definition(docs.sparkSession, path)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = codec(shared.value)
        for frame in frames:
            parts = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                starts = paragraph_starts(text)
                ends = np.cumsum(tokens.token_length[tokens.encode(text)])
                begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                section = np.searchsorted(starts, begins, side="right") - 1
                first_bytes = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
                parts.append(pd.DataFrame({
                    "doc_id": doc_id,
                    "section": np.arange(len(starts)),
                    "n_chars": np.diff(first_bytes[starts], append=first_bytes[-1]),
                    "n_tokens": np.bincount(section, minlength=len(starts)),
                }))
            if parts:
                yield pd.concat(parts)

    texts = docs.select(F.col("doc_id").cast("string"), raw_text("text").alias("text"))
    counted = texts.mapInPandas(count, "doc_id string, section long, n_chars long, n_tokens long")
    return counted.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
