"""Words and word hashes of raw UTF-8 text, shared by the text operators.

Words are the longest runs of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return.  ``bytes.split`` splits on
exactly these, so texts travel as binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
#: The same, as a character class for Spark's regular expressions.
SPACE = r"[\x20\x09-\x0D]"
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


def raw_text(column: str) -> Column:
    """A text column as bytes; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, cut only before a space.

    A very long text never becomes one list of words; text without spaces
    stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(b" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n - 1, modulo 2^64."""
    return _powers(base, 1 << max(16, n.bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of a 64-bit sequence.

    Differences of one running polynomial sum, so the cost does not depend
    on the spans' lengths.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    parts = []
    for piece in pieces(text):
        raw = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~IS_SPACE[raw]
        edges = np.flatnonzero(np.diff(inside))
        parts.append(span_hashes(raw.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2]))
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes."""
    starts = np.arange(max(len(words) - width + 1, 0))
    return span_hashes(words, starts, starts + width)
