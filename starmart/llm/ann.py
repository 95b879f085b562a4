"""Approximate nearest neighbours by inner product, with randomly rotated one-bit codes.

A vector is padded with zeros, rotated at random, and only the signs of its
components are kept.  With two correction scalars per vector -- its length,
and how well the signs fit it -- the packed bits give an unbiased estimate of
its inner product with any query, and a bound for the estimate's error.
Vectors whose upper bound reaches what a query is already sure of are scored
exactly; all others are never looked at again.

Queries and vectors meet in tiles, each a block of queries against a slice
of the vectors, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 20
#: Signs kept of each vector (more if it has more components); the error shrinks with their square root.
CODE_BITS = 512
#: Standard errors added to an estimate; at 1.5, recall on random directions is above 0.99.
MARGIN = 1.5
SEED = 7
QUERY_BLOCK = 16_384
SLICE = 10_000
#: Estimates, and exact scores, worked out at a time.
CELLS, PAIRS = 1 << 22, 1 << 17
CODES = "vec_id long, code binary, length float, fit float, vector binary"
FOUND = "query_id long, vec_id long, score double"


@lru_cache(maxsize=2)
def rotation(width: int, bits: int) -> np.ndarray:
    """The first ``width`` rows of a random rotation of ``bits`` dimensions, the same in every task."""
    drawn = np.random.default_rng(SEED).normal(size=(bits, bits))
    turned, scale = np.linalg.qr(drawn)
    return (turned * np.sign(np.diag(scale)))[:width].astype(np.float32)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    if len(vectors) and vectors.map(len).eq(width).all():
        return np.stack(vectors.to_numpy()).astype(np.float64)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def encode(rows: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and the inner product of each direction with its own signs."""
    length = np.sqrt((rows**2).sum(axis=1))
    turned = (rows / length[:, None]).astype(np.float32) @ rotation(rows.shape[1], bits)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(bits)


def candidates(turned: np.ndarray, norms: np.ndarray, held: pd.DataFrame, sure: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that may be among the query's ``k`` best.

    ``sure`` is a score that each query's k-th result reaches at least.
    """
    bits = turned.shape[1]
    codes = np.frombuffer(b"".join(held["code"]), np.uint8).reshape(len(held), -1)
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    length, fit = held["length"].to_numpy(np.float32), held["fit"].to_numpy(np.float32)
    estimate = turned @ (signs * (length / fit / np.sqrt(bits))[:, None]).T
    error = norms.astype(np.float32)[:, None] * (MARGIN * length * np.sqrt((1 - np.minimum(fit, 1) ** 2) / fit**2 / (bits - 1)))
    if len(held) > k:  # one more than k, as one of them may be the query itself
        lower = estimate - error
        sure = np.maximum(sure, np.partition(lower, len(held) - k - 1, axis=1)[:, len(held) - k - 1])
    # Rounding must not part vectors that are equal.
    return np.nonzero(estimate + error + 1e-5 * norms.astype(np.float32)[:, None] * length >= sure[:, None])


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id, in the queries' order."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[place < k], scores[place < k]


def nearest(vectors: DataFrame, is_query: Column, k: int = K, bits: int = CODE_BITS, query_block: int = QUERY_BLOCK, slice_rows: int = SLICE) -> DataFrame:
    """About the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the
    queries.  Returns query_id, rank (from 1), vec_id and score, which is
    exact; ties go to the smaller vec_id, and with fewer vectors there are
    fewer rows.  Vectors that are NULL, all zero, or hold a NULL or
    non-finite component take no part, nor do rows without an id.  A shorter
    vector counts as ending in zeros.  A row never matches its own id.
    Repeated rows count once.

    Of equal vectors only the ``k + 1`` smallest ids can be a result, so no
    more are compared, however many copies there are.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("vec_id").isNotNull() & fine)
    rows, width, queries = usable.agg(F.count("*"), F.max(F.size("embedding")), F.count_if("is_query")).first()
    if not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    bits = max(bits, width)
    blocks, slices = -(-queries // query_block), -(-rows // slice_rows)

    def to_codes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = as_matrix(frame["embedding"], width)
            code, length, fit = encode(own, bits)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "code": list(map(bytes, code)), "length": length, "fit": fit, "vector": list(map(bytes, own))})

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        query, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        wanted, query_ids = as_matrix(asked["embedding"], width), asked["vec_id"].to_numpy()
        turned, norms = wanted.astype(np.float32) @ rotation(width, bits), np.sqrt((wanted**2).sum(axis=1))
        sure = np.full(len(asked), -np.inf, np.float32)
        step = max(4 * k, CELLS // max(len(asked), 1))
        for first in range(0, len(held) if len(asked) else 0, step):
            part = held.iloc[first : first + step]
            part_ids, part_vectors = part["vec_id"].to_numpy(), np.frombuffer(b"".join(part["vector"])).reshape(len(part), width)
            row, column = candidates(turned, norms, part, sure, k)
            other = query_ids[row] != part_ids[column]
            row, column = row[other], column[other]
            cuts = range(0, len(row), PAIRS)
            exact = [(wanted[row[at : at + PAIRS]] * part_vectors[column[at : at + PAIRS]]).sum(axis=1) for at in cuts]
            query, ids, scores = best_of(
                np.concatenate([query, row]), np.concatenate([ids, part_ids[column]]), np.concatenate([scores, *exact]), k
            )
            full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == k)
            sure[full] = scores[np.searchsorted(query, full, side="right") - 1] - 1e-5 * np.abs(scores).max(initial=1)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    once = lambda rows: rows.select("vec_id", "embedding").dropDuplicates()
    distinct = once(usable.select("vec_id", "embedding").withColumn("copy", copy).where(F.col("copy") <= k + 1))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = distinct.select("vec_id", "embedding").mapInPandas(to_codes, CODES).select("*", dealt(slices).alias("slice"), each(blocks).alias("block"))
    asked = once(usable.where("is_query")).select("vec_id", "embedding", dealt(blocks).alias("block"), each(slices).alias("slice"))
    found = asked.groupBy("block", "slice").cogroup(held.groupBy("block", "slice")).applyInPandas(solve, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
