"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.session import new_work_dir

T = TypeVar("T")

# White space that separates words: space and the control characters 0x09 to 0x0D.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(c, UPPER, LOWER)


def word_count(c: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    padded = F.concat(F.lit("x "), F.coalesce(c, F.lit("")), F.lit(" x"))
    return (F.size(F.split(padded, WORD_BREAK)) - 2).cast("long")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage, survives the loss of executors, and gives the planner the
    true size of the table, so that it broadcasts only what is really small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_held: dict[str, object] = {}


def hold(name: str, make: Callable[[], T]) -> T:
    """What the tasks of one step share in a Python worker process, made by the first of them."""
    if name not in _held:
        free_worker()
        _held[name] = make()
    return _held[name]


def free_worker() -> None:
    """Free what earlier steps left in this Python worker process.

    Spark reuses these processes, so that the memory of all steps would add up. Arrow, too, keeps freed memory until told.
    """
    _held.clear()
    pa.default_memory_pool().release_unused()


def freeing(batches: Iterator[T]) -> Iterator[T]:
    """The batches of a task; memory is freed before the first and after the last."""
    free_worker()
    yield from batches
    free_worker()


def slices(batch: pa.RecordBatch, texts: list[str], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a few MB in the columns ``texts`` each."""
    lengths = [pc.binary_length(batch.column(batch.schema.get_field_index(t))).fill_null(0).to_pylist() for t in texts]
    at, held = 0, 0
    for i, n in enumerate(map(sum, zip(*lengths, strict=True))):
        if held and held + n > most:
            yield batch.slice(at, i - at)
            at, held = i, 0
        held += n
    if at < batch.num_rows:
        yield batch.slice(at)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
