"""Exact top-k search by inner product: every query against every vector.

Vectors are whole numbers. Queries and candidates are dealt to the cells of a grid, each
with a bounded number of both, so a cell fits in one task whatever the tables' sizes. In a
cell the candidates lie as postings, one list of weights per dimension. Term at a time,
each non-zero component of a query scatters its weighted postings into the query's dense
array of scores; a partition of that array selects the best, and the cells' winners are
merged by rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """``vec_id, terms``: floor(scale * x) of each component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("terms"))


def accumulate(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Scores [query, candidate], built one term at a time from ``postings`` [term, candidate]."""
    scores = np.zeros((len(queries), postings.shape[1]), postings.dtype)
    room = np.empty(postings.shape[1], postings.dtype)
    for row, query in zip(scores, queries):
        for term in np.flatnonzero(query):
            np.multiply(postings[term], query[term], out=room)
            row += room
    return scores


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first of equal ones, in rising order of place."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.sort(np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]]))


def search_exactly(queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = 4096,
                   candidate_rows: int = 16_384) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, itself left out.

    Both tables have ``vec_id, terms``, with terms of whole numbers. Returns ``query_id,
    rank, vec_id, score``, ranks from 1, ties to the smaller ``vec_id``. Queries without any
    candidate have no rows; vectors of different lengths are not compared.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    if not n_queries or not n_candidates:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    across, down = -(-n_queries // query_rows), -(-n_candidates // candidate_rows)
    # A few cells more than needed let all cores work on small tables as well.
    down = max(down, min(12, -(-n_candidates // 1024)))
    cell = lambda own, other: (F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"),
                               F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
    q_row, q_column = cell(across, down)
    c_column, c_row = cell(down, across)
    asked = queries.select("vec_id", "terms", q_row.alias("row"), q_column.alias("column"))
    held = candidates.select("vec_id", "terms", c_column.alias("column"), c_row.alias("row"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        held = held.sort_values("vec_id")
        for size in set(map(len, asked["terms"])):
            some = asked[asked["terms"].str.len() == size]
            rows = held[held["terms"].str.len() == size]
            if not size or rows.empty:
                continue
            ids, postings = rows["vec_id"].to_numpy(), np.stack(rows["terms"].to_numpy()).T
            wanted = np.stack(some["terms"].to_numpy())
            largest = float(np.abs(postings).max()) * float(np.abs(wanted).max()) * size
            kind = np.int32 if largest < 2**31 else np.int64
            postings, wanted = np.ascontiguousarray(postings, kind), wanted.astype(kind)
            names = some["vec_id"].to_numpy()
            for low in range(0, len(wanted), 64):
                for name, scores in zip(names[low:low + 64], accumulate(wanted[low:low + 64], postings)):
                    places = best_of(scores, k + 1)
                    places = places[ids[places] != name]
                    found.append((np.full(len(places), name), ids[places], scores[places].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    parts = asked.groupBy("row", "column").cogroup(held.groupBy("row", "column")).applyInPandas(search, ROWS)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
