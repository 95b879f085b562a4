"""Exact top-k search by inner product, as a Voronoi join.

Pivots divide the space into cells.  A summary of each cell's queries --
their largest distance from the pivot and the lowest score that their k-th
result is sure to reach -- bounds what any vector can score for them.  Cells
are grouped into blocks of about equally many queries; a vector is sent once
to each block with a cell where it may still count, and blocks are solved
locally, against one slice of the vectors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
#: Vectors taken as a sample, for pivots and first bounds; it affects speed only.
SAMPLE = 1024
PIVOTS = 16
QUERY_BLOCK = 4096
SLICE = 50_000
CELLS = 1 << 22
RESULT = "query_id long, vec_id long, score long"


def whole_numbers(embedding: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of each component; NULL if any component is missing or not finite."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def best(scores: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest scores of each row, ties to the smaller id, without the query itself."""
    scores = np.where(ids[None, :] == query_ids[:, None], -np.inf, scores)
    kth = -np.partition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, min(k, scores.shape[1]) - 1]
    row, column = np.nonzero((scores >= kth[:, None]) & (scores > -np.inf))
    return first_k(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": scores[row, column]}), k)


def first_k(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ordered[ordered.groupby("query_id").cumcount() < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = K, pivots: int = PIVOTS, query_block: int = QUERY_BLOCK, slice_rows: int = SLICE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the
    queries.  Returns query_id, rank (from 1), vec_id and score; fewer rows
    where there are fewer vectors; ties go to the smaller vec_id.  Vectors
    that are NULL or hold a NULL or non-finite component take no part,
    nor do rows without an id.  A shorter vector counts as ending in zeros.
    A row never matches a row with its own id.  Scores are exact below 2^53.
    """
    whole = vectors.select("vec_id", whole_numbers().alias("vector"), is_query.alias("is_query"))
    whole = whole.where("vec_id is not null and vector is not null")
    rows, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not whole.where("is_query").take(1):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    known, known_ids = matrix(sample["vector"], width), sample["vec_id"].to_numpy()
    centres = np.unique(known, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(pivots, len(centres))).astype(int)]
    lengths = (centres**2).sum(axis=1)
    slices = -(-rows // slice_rows)

    def to_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, ids = matrix(frame["vector"], width), frame["vec_id"].to_numpy()
            distance = np.maximum((own**2).sum(axis=1)[:, None] - 2 * own @ centres.T + lengths, 0)
            scores = np.where(known_ids[None, :] == ids[:, None], -np.inf, own @ known.T)
            sure = np.sort(scores, axis=1)[:, -k] if len(known_ids) >= k else np.full(len(ids), -np.inf)
            cell = distance.argmin(axis=1)
            yield frame[["vec_id", "vector"]].assign(cell=cell, radius=np.sqrt(distance.min(axis=1)), sure=sure)

    queries = whole.where("is_query").mapInPandas(to_cells, "vec_id long, vector array<double>, cell int, radius double, sure double")
    # One row per pivot.
    summary = queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius"), F.min("sure").alias("sure")).toPandas()
    summary = summary.sort_values("cell")
    cells, sizes = summary["cell"].to_numpy(), summary["n"].to_numpy()
    before = np.cumsum(sizes) - sizes  # queries of the cells before each one
    first_block, last_block = before // query_block, (before + sizes - 1) // query_block

    def where_needed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = matrix(frame["vector"], width)
            reach = own @ centres[cells].T + np.sqrt((own**2).sum(axis=1))[:, None] * summary["radius"].to_numpy()
            needed = reach * (1 + 1e-9) + 1 >= summary["sure"].to_numpy()
            for block in range(last_block[-1] + 1):
                inside = (first_block <= block) & (block <= last_block)
                yield frame.loc[needed[:, inside].any(axis=1), ["vec_id", "vector"]].assign(block=block)

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(held):
            wanted, query_ids = matrix(asked["vector"], width), asked["vec_id"].to_numpy()
            step = max(k, CELLS // len(asked))
            for first in range(0, len(held), step):
                part = held.iloc[first : first + step]
                found.append(best(wanted @ matrix(part["vector"], width).T, part["vec_id"].to_numpy(), query_ids, k))
        return first_k(pd.concat(found), k).astype("int64")

    per_cell = lambda values: F.element_at(F.create_map(*(F.lit(int(x)) for pair in zip(cells, values) for x in pair)), F.col("cell"))
    place = per_cell(before) + F.pmod(F.xxhash64("vec_id"), per_cell(sizes))
    block = F.floor(place / query_block).cast("int")
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    asked = queries.select("vec_id", "vector", block.alias("block"), every_slice.alias("slice"))
    held = whole.mapInPandas(where_needed, "vec_id long, vector array<double>, block int")
    held = held.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
    keys = ("block", "slice")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(solve, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
