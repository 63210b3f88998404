"""Loading jobs: landing files, ingesting raw tables, and streaming current state.

Each job writes into a fresh folder under the session's shared checkpoint
root and returns what it reads back, so the write itself is part of the job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators import landing as L
from chalkline.operators.rules import small_rows
from chalkline.plans.context import Deployment
from chalkline.rules import REQUIRED_RESOURCES
from chalkline.session import new_work_dir
from chalkline.sinks import raw as RW
from chalkline.sinks.landing import land_json, read_landed
from chalkline.sources.tables import ENVELOPE_SCHEMA, RECORD_TABLES, table_path
from chalkline.streaming.landing import start_raw_stream
from chalkline.streaming.state import (
    current_from_state, merge_into, pull_state, read_latest_state, start_current_state,
)

ATTENDANCE_RESOURCES = ("studentSchoolAttendanceEvents", "studentSectionAttendanceEvents")


def land_json_files(spark: SparkSession, root: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Write outcome documents as JSON-lines files by tenant, year and resource, then read them back."""
    dep = Deployment(spark, root)
    out = new_work_dir(spark, "landing")
    land_json(dep.table("outcome_records"), out, max_records_per_file)
    return read_landed(spark, out).select("filename", "file_row_number", "tenant_code", "api_year", "name", "v")


def _enabled(dep: Deployment) -> dict[str, list[str]]:
    """Endpoint names to load: enabled resources, their tombstones, enabled code lists.

    Settings hold one row per endpoint and namespace, bounded by the API's
    endpoint list, so they are read on the driver.
    """
    rows = small_rows(dep.table("endpoint_settings"))
    res = sorted({r["name"] for r in rows if r["kind"] == "resource" and r["enabled"] is True})
    dels = sorted({r["name"] for r in rows if r["kind"] == "resource" and r["enabled"] is True
                   and r["fetch_deletes"] is True})
    desc = sorted({r["name"] for r in rows if r["kind"] == "descriptor" and r["enabled"] is True})
    return {"resources": res, "deletes": dels, "descriptors": desc}


def ingest(dep: Deployment, out_dir: str) -> dict[str, DataFrame]:
    """Load landed rows of enabled endpoints into raw tables under ``out_dir``.

    Resource rows go to one table per resource (``table_name=<snake_case>``,
    partitioned by tenant and year), tombstones to ``_deletes`` and code lists
    to ``_descriptors``; invalid documents are set aside in ``_quarantine``
    with their file and row; exact repeats load once, and loading the same
    files again adds nothing.  Required resources without rows get an empty
    table.
    """
    en = _enabled(dep)
    recs = L.union_tables({t: dep.table(t) for t in RECORD_TABLES}).where(F.col("name").isin(en["resources"]))
    _, table = L.route()
    recs = recs.withColumn("table_name", table)
    dels = dep.table("delete_records").where(F.col("name").isin(en["deletes"])).withColumn(
        "table_name", F.lit("_deletes"))
    desc = dep.table("descriptor_records").where(F.col("name").isin(en["descriptors"])).withColumn(
        "table_name", F.lit("_descriptors"))
    rows = recs.unionByName(dels).unionByName(desc)
    good, bad = RW.split_valid(rows)
    raw_path = f"{out_dir}/raw"
    RW.append_new_rows(good, raw_path, ["table_name", "tenant_code", "api_year"],
                       ["table_name", "filename", "file_row_number"])
    RW.write_quarantine(
        bad.withColumnRenamed("table_name", "source_table").select(
            "source_table", "filename", "file_row_number", "tenant_code", "api_year", "name",
            F.when(F.col("v").isNull(), "missing").otherwise("malformed").alias("reason"),
        ),
        f"{out_dir}/_quarantine",
    )
    stored = RW.read_partitioned(dep.spark, raw_path, 3)
    have = {r["name"] for r in small_rows(stored.select("name").distinct())}
    RW.write_empty_tables(dep.spark, raw_path, [n for n in REQUIRED_RESOURCES if n not in have], ENVELOPE_SCHEMA)
    return {"raw": RW.read_partitioned(dep.spark, raw_path, 3),
            "quarantine": RW.read_partitioned(dep.spark, f"{out_dir}/_quarantine", 1)}


def ingest_landed_records(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Rows loaded per tenant, year and target table after ingesting the landed envelope tables."""
    dep = dep or Deployment(spark, root)
    out = new_work_dir(spark, "ingest")
    raw = ingest(dep, out)["raw"].where(F.col("tenant_code").isNotNull())
    return raw.groupBy("tenant_code", "api_year", "table_name").agg(
        F.count_distinct("filename", "file_row_number").alias("rows_loaded")
    )


def stream_landed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attendance rows loaded once each by a restartable stream, read back from its raw table."""
    out = new_work_dir(spark, "raw-stream")
    for _ in range(2):  # a second run resumes from the checkpoint and adds nothing
        q = start_raw_stream(spark, table_path(root, "attendance_records"), f"{out}/raw", f"{out}/checkpoint",
                             max_files_per_trigger)
        q.awaitTermination()
    return RW.read_partitioned(spark, f"{out}/raw", 2).select(
        "filename", "file_row_number", "tenant_code", "api_year", "name", "pull_timestamp", "v"
    )


def stream_current_state(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current attendance records kept by a stream of pulls and tombstones, restart included."""
    out = new_work_dir(spark, "state-stream")
    for _ in range(2):  # a restart from the checkpoint must lose and repeat nothing
        q = start_current_state(
            spark, table_path(root, "attendance_records"), table_path(root, "delete_records"),
            ATTENDANCE_RESOURCES, f"{out}/state", f"{out}/checkpoint", max_files_per_trigger,
        )
        q.awaitTermination()
    return current_from_state(read_latest_state(spark, f"{out}/state"))


def merge_new_pulls(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00",
                    batch_bounds: tuple[str, ...] = ("2025-01-01 00:00:00",)) -> DataFrame:
    """Current attendance records from a staged state plus later pulls merged in batches.

    The state before ``cutoff`` is staged and written; rows pulled at or
    after it are merged batch by batch (split at ``batch_bounds``), each merge
    writing new versions of the tenant-years it touches, and the last batch
    is merged twice to show that a repeated merge changes nothing.
    """
    dep = Deployment(spark, root)
    out = new_work_dir(spark, "merge")
    recs = dep.table("attendance_records").where(F.col("name").isin(list(ATTENDANCE_RESOURCES)))
    dels = dep.table("delete_records").where(F.col("name").isin(list(ATTENDANCE_RESOURCES)))
    ts = F.col("pull_timestamp")
    edges = [F.lit(cutoff).cast("timestamp_ntz")] + [F.lit(b).cast("timestamp_ntz") for b in batch_bounds]
    merge_into(out, pull_state(recs.where(ts < edges[0]), dels.where(ts < edges[0])))
    windows = [(edges[i], edges[i + 1] if i + 1 < len(edges) else None) for i in range(len(edges))]
    windows.append(windows[-1])
    for lo, hi in windows:
        cond = (ts >= lo) & (ts < hi) if hi is not None else (ts >= lo)
        merge_into(out, pull_state(recs.where(cond), dels.where(cond)))
    return current_from_state(read_latest_state(spark, out))
