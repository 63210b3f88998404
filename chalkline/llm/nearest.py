"""Exact top-k search by inner product with pivot-table elimination.

The distances of every vector to a fixed set of pivots are computed once. By the triangle
inequality, they bound the distance between a query and a candidate from below, and so
their inner product from above. Candidates are evaluated in the order of that bound until
no later one can enter the query's best k.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chalkline.llm.common import store

PIVOTS = 48
# Vectors, and queries, that one task holds at a time.
BLOCK = 8192
# Candidates evaluated between two looks at the stopping rule.
STEP = 512


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """floor(scale * x) of each component, as integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """True for vectors with components that are all finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def pivots(vectors: DataFrame, count: int = PIVOTS, sample: int = 2000) -> np.ndarray:
    """Pivots far from each other, chosen greedily from at most ``sample`` vectors.

    Any choice gives exact results; a spread-out one gives tighter bounds.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").collect()
    points = np.unique(np.array([r.v for r in rows], np.float64), axis=0)
    chosen = [0]
    far = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(points)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, query_table: np.ndarray,
                  points: np.ndarray, ids: np.ndarray, table: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's best k among these candidates, itself left out.

    ``*_table`` hold the distances to the pivots. Ties go to the smaller id.
    """
    found = []
    lengths = (points ** 2).sum(1)
    for q, q_id, q_row in zip(queries, query_ids, query_table, strict=True):
        nearest = np.abs(table - q_row).max(1)  # a lower bound of the distance
        # Rounding may err by a few units in the last place; scores are whole numbers.
        bound = ((q @ q) + lengths - nearest ** 2) / 2 * (1 + 1e-12) + 1e-3
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != q_id]
        best_scores, best_ids = np.empty(0), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best_scores) == k and bound[order[at]] < best_scores[-1]:
                break
            part = order[at:at + STEP]
            scores = np.concatenate([best_scores, points[part] @ q])
            named = np.concatenate([best_ids, ids[part]])
            top = np.lexsort((named, -scores))[:k]
            best_scores, best_ids = scores[top], named[top]
        found += [(int(q_id), int(i), int(s)) for i, s in zip(best_ids, best_scores, strict=True)]
    return found


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if len(vectors) and len(queries):
            pack = [np.array(x[c].tolist(), np.float64) for x in (queries, vectors) for c in ("v", "far")]
            found = best_in_block(pack[0], queries.vec_id.to_numpy(), pack[1], pack[2], vectors.vec_id.to_numpy(), pack[3], k)
        else:
            found = []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Components
    are whole numbers after :func:`quantize`. Vectors that are null, empty or not finite take no part, nor
    do rows without an id or of another length than the longest run of vectors. Rows that repeat an id
    count once. With fewer than ``k`` candidates all are returned; an empty table gives an empty one.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    good = store(good.select("vec_id", quantize(F.col("embedding")).alias("v")).dropDuplicates(["vec_id"]), "vectors")
    shape = good.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, rows = (shape["width"], shape["count"]) if shape else (0, 0)
    good = good.where(F.size("v") == width)
    marks = pivots(good) if rows else np.zeros((1, 1))

    @F.pandas_udf("array<double>")
    def to_pivots(v: pd.Series) -> pd.Series:
        if not len(v):
            return pd.Series([], dtype=object)
        x = np.array(v.tolist(), np.float64)
        square = (x ** 2).sum(1)[:, None] + (marks ** 2).sum(1) - 2 * x @ marks.T
        return pd.Series(list(np.sqrt(np.maximum(square, 0))))

    table = store(good.withColumn("far", to_pivots("v")), "pivot-table")
    blocks = max(1, -(-rows // BLOCK))
    asked = table.where(is_query)
    query_blocks = max(1, -(-asked.count() // BLOCK))
    # Every block of queries meets every block of vectors once.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    left = table.select("vec_id", "v", "far", block.alias("block"), _every(query_blocks).alias("query_block"))
    right = asked.select("vec_id", "v", "far", query_block.alias("query_block"), _every(blocks).alias("block"))
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
