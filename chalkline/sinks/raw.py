"""Raw, quarantine and staged tables written from landed envelope rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.documents import json_object
from chalkline.functions.naming import snake_case_text
from chalkline.session import path_exists

KEY = ["filename", "file_row_number"]


def read_partitioned(spark, path: str, depth: int) -> DataFrame:
    """A table partitioned ``depth`` levels deep, reading only its leaf partition folders.

    Folders of empty tables created for required resources sit one level up
    and are skipped.
    """
    return spark.read.option("basePath", path).parquet(path.rstrip("/") + "/*" * depth)


def existing_keys(spark, path: str, tenant_years: DataFrame | None = None, depth: int = 2) -> DataFrame | None:
    """Row keys already stored under ``path`` (pruned to some tenant-years), or None."""
    if not path_exists(spark, path):
        return None
    t = read_partitioned(spark, path, depth)
    if tenant_years is not None:
        t = t.join(F.broadcast(tenant_years), ["tenant_code", "api_year"], "left_semi")
    return t.select(*[c for c in ("table_name", *KEY) if c in t.columns])


def append_new_rows(df: DataFrame, path: str, partition_by: list[str], key: list[str]) -> DataFrame:
    """Append rows whose key is not stored yet, so loading the same rows twice changes nothing.

    Only the tenant-years present in the new rows are read back (one row per
    tenant-year, broadcast), which prunes the stored partitions to compare.
    """
    spark = df.sparkSession
    df = df.dropDuplicates(key)
    tys = df.select("tenant_code", "api_year").distinct()
    old = existing_keys(spark, path, tys, len(partition_by))
    if old is not None:
        df = df.join(old, [k for k in key if k in old.columns], "left_anti")
    # Rebalance on the partition columns: each folder is written by few tasks,
    # and adaptive execution splits a folder that holds a large share of rows.
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return df


def append_files(df: DataFrame, path: str, manifest: str, partition_by: list[str]) -> None:
    """Append rows of landed files once each, comparing them only with stored rows of the same files.

    ``manifest`` lists the files that may have rows under ``path``. It is written before the rows, so that a
    batch that stopped halfway is compared when it comes again. Files that are new need no comparison at all.
    """
    spark = df.sparkSession
    df = df.dropDuplicates(KEY)
    files = df.select("filename").distinct()
    if path_exists(spark, manifest):
        known = spark.read.schema("filename string").parquet(manifest)
        again = files.join(known, "filename", "left_semi")
        if path_exists(spark, path) and not again.isEmpty():
            places = df.join(again, "filename", "left_semi").select(*partition_by).distinct()
            stored = read_partitioned(spark, path, len(partition_by)).join(places, partition_by, "left_semi").join(again, "filename", "left_semi")
            df = df.join(stored.select(*KEY), KEY, "left_anti")
        files = files.join(known, "filename", "left_anti")
    files.coalesce(1).write.mode("append").parquet(manifest)
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append invalid documents, with their source file and row, to a side table."""
    append_new_rows(bad, path, ["source_table"], ["source_table", *KEY])


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose document is one JSON object, the others)."""
    ok = F.coalesce(json_object("v"), F.lit(False))
    return raw.where(ok), raw.where(~ok)


def write_empty_tables(spark, out_dir: str, names, schema: str) -> list[str]:
    """Create an empty table for each resource that has no stored rows yet."""
    made = []
    for n in names:
        path = f"{out_dir.rstrip('/')}/table_name={snake_case_text(n)}"
        if path_exists(spark, path):
            continue
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        made.append(path)
    return made
