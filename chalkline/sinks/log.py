"""A table kept as a log: each batch is a segment of its own, readers merge, and a compaction folds the log.

Writing a batch costs what the batch holds, not what the table holds. A pointer table lists the
segments; one written by :func:`compact` stands for all up to the one it covers. A segment counts
once its pointer is written, and nothing written before is changed, so readers and writers don't wait for each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import path_exists
from chalkline.sinks.warehouse import new_version

SEGMENTS = "segment string, covers string"


def _add(df: DataFrame, root: str, covers: str | None) -> str:
    segment = new_version()
    while path_exists(df.sparkSession, f"{root}/segments/{segment}"):
        segment = new_version()
    df.write.parquet(f"{root}/segments/{segment}")
    df.sparkSession.createDataFrame([(segment, covers)], SEGMENTS).coalesce(1).write.mode("append").parquet(f"{root}/pointers")
    return segment


def append(df: DataFrame, root: str) -> str:
    """Add a batch to the log."""
    return _add(df, root, None)


def live_segments(spark: SparkSession, root: str) -> list[str]:
    """Segments that a reader needs now, oldest first: one short name per batch since the last compaction."""
    if not path_exists(spark, f"{root}/pointers"):
        return []
    rows = spark.read.schema(SEGMENTS).parquet(f"{root}/pointers").collect()
    folded = max((r["covers"] for r in rows if r["covers"]), default="")
    newest = max((r["segment"] for r in rows if r["covers"] == folded), default=None)
    return sorted(r["segment"] for r in rows if r["segment"] == newest or r["covers"] is None and r["segment"] > folded)


def read(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The table as of its last segment, or None. ``merge`` brings rows of several segments together."""
    live = live_segments(spark, root)
    if not live:
        return None
    rows = spark.read.parquet(*[f"{root}/segments/{s}" for s in live])
    return merge(rows) if len(live) > 1 else rows


def compact(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Fold the log into one segment. Batches that arrive meanwhile stay segments of their own."""
    live = live_segments(spark, root)
    if len(live) > 1:
        rows = spark.read.parquet(*[f"{root}/segments/{s}" for s in live])
        _add(merge(rows), root, live[-1])
