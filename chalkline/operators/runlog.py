"""Reports over the load and build run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TY = ["tenant_code", "api_year"]


def change_version_marks(run_log: DataFrame) -> DataFrame:
    """Highest successfully loaded change version per tenant, year, resource and mode.

    Failed and running loads never move a mark.
    """
    ok = run_log.where(
        (F.col("stage") == "load") & (F.col("status") == "success") & F.col("change_version").isNotNull()
    )
    return ok.groupBy(*TY, "name", "mode").agg(
        F.max("change_version").alias("mark"),
        F.max("finished_at").alias("loaded_at"),
        F.count("*").alias("loads"),
    )


def changed_partitions(run_log: DataFrame, build_mode: str = "prod") -> DataFrame:
    """Tenant-years whose last successful load is newer than their last successful build."""
    success = F.col("status") == "success"
    g = run_log.groupBy(*TY).agg(
        F.max(F.when((F.col("stage") == "load") & success, F.col("finished_at"))).alias("last_load"),
        F.max(
            F.when((F.col("stage") == "build") & success & (F.col("mode") == build_mode), F.col("finished_at"))
        ).alias("last_build"),
    )
    return g.where(
        F.col("last_load").isNotNull()
        & (F.col("last_build").isNull() | (F.col("last_load") > F.col("last_build")))
    )


def audit_build_results(run_log: DataFrame) -> DataFrame:
    """Per tenant, year and target: builds, outcomes, last success and longest duration."""
    b = run_log.where(F.col("stage") == "build")
    seconds = F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at"))
    return b.groupBy(*TY, "mode").agg(
        F.count("*").alias("builds"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
        F.max(F.when(F.col("finished_at").isNotNull(), seconds)).cast("bigint").alias("longest_seconds"),
    )


def expiry_cutoff(as_of: datetime, days: int) -> datetime:
    return as_of - timedelta(days=days)


def kept_runs(run_log: DataFrame, as_of: datetime, days: int = 90, ts_col: str = "started_at") -> DataFrame:
    """Rows inside the retention window; a row expires when started before ``as_of - days``."""
    return run_log.where(F.col(ts_col) >= ntz(expiry_cutoff(as_of, days)))


def ntz(moment: datetime):
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
