"""Exact top-k inner-product search, pruned by segment statistics.

A vector is cut into segments, and a segment keeps its mean and deviation. The
inner product of two segments is at most the product of their means plus that
of their deviations (times the length), so the sums over segments bound the
score from above, and the distance from below. Few segments reject most rows,
more segments reject most of the rest, and the survivors are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
_AT_ONCE = 256


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each vector's segments, side by side."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]), endpoint=False).astype(int)
    lengths = np.diff(edges, append=vectors.shape[1])
    means = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))])


def _exact(queries: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    scores = np.empty(len(i), np.int64)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        scores[part] = np.einsum("nd,nd->n", queries[i[part]], rows[j[part]])
    return scores


def _best(query_ids, queries, ids, rows, k: int) -> pd.DataFrame:
    """The k best rows of each query; ``ids`` ascend, so that ties keep the smaller id."""
    found, floats = [], rows.astype(np.float64)
    levels = [_statistics(floats, s) for s in SEGMENTS] if rows.shape[1] else []
    margin = 1e-9 * (1 + np.sqrt((floats * floats).sum(axis=1)))
    for at in range(0, len(queries), _AT_ONCE):
        asked, asked_ids = queries[at : at + _AT_ONCE], query_ids[at : at + _AT_ONCE]
        exact_floats = asked.astype(np.float64)
        slack = margin[None, :] * (1 + np.sqrt((exact_floats * exact_floats).sum(axis=1)))[:, None]
        alive = asked_ids[:, None] != ids[None, :]
        for segments, stats in zip(SEGMENTS, levels):
            bound = np.where(alive, _statistics(exact_floats, segments) @ stats.T + slack, -np.inf)
            if len(ids) > k + 1:  # the k best of any rows' exact scores are a floor for the answer
                top = np.argpartition(-bound, k, axis=1)[:, :k]
                i = np.repeat(np.arange(len(asked)), k)
                floor = _exact(asked, rows, i, top.ravel()).reshape(-1, k)
                floor = np.where(np.take_along_axis(alive, top, 1), floor.astype(np.float64), -np.inf).min(axis=1)
                alive &= bound >= floor[:, None]
        i, j = np.nonzero(alive)
        scores = _exact(asked, rows, i, j)
        order = np.lexsort((j, -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        keep = place < k
        found.append(pd.DataFrame({"query_id": asked_ids[i[keep]], "vec_id": ids[j[keep]], "score": scores[keep]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_k(vectors: DataFrame, queries: str, k: int, id: str = "vec_id", vector: str = "vector", row_block: int = 8192, query_block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of every query by inner product.

    ``vectors`` holds whole-number vectors (array of long); the SQL condition
    ``queries`` says which rows are queries. A query meets every row but its own,
    and ties go to the smaller id. Vectors that are null or hold a null take no
    part, and only vectors of equal length are compared. Rows and queries meet
    in a grid of bounded blocks: each task holds ``row_block`` rows and
    ``query_block`` queries on average, at any table size.
    """
    usable = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), F.expr(queries).alias("asked")).where(
        "id is not null and v is not null and not exists(v, x -> x is null)"
    )
    n = usable.agg(F.count("*"), F.count_if("asked")).first()
    across, down = n[0] // row_block + 1, n[1] // query_block + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    of = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    rows = usable.select("id", "v", F.lit(False).alias("asks"), of(across).alias("x"), every(down).alias("y"))
    asked = usable.where("asked").select("id", "v", F.lit(True).alias("asks"), every(across).alias("x"), of(down).alias("y"))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        asks, ids = block["asks"].to_numpy(), block["id"].to_numpy()
        whole = np.array(block["v"].tolist(), np.int64).reshape(len(block), -1)
        return _best(ids[asks], whole[asks], ids[~asks], whole[~asks], k)

    met = rows.union(asked).groupBy("x", "y", F.size("v")).applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
