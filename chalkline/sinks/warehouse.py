"""Versioned model tables: materialize, publish as one switch, audit, expire.

Parquet has no atomic multi-file update, so every write goes to a new version
folder and a pointer table says which version readers see, of a warehouse as
a whole or of each tenant-year of a model.  A version is appended to the pointer only after all of its files are
written, which makes the switch atomic for readers and keeps the old version
readable until then.  Nothing outside the new version folder is modified.
"""

from __future__ import annotations

import json
import time
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.operators.runlog import kept_runs
from chalkline.session import path_exists, run_together

TY = ["tenant_code", "api_year"]
POINTER = "_published"
MARKS = "tenant_code string, api_year int, version string, layout string"


def new_version() -> str:
    return f"{int(time.time() * 1000):013d}"


def published_version(spark: SparkSession, root: str) -> str | None:
    """Latest published version under ``root``, or None."""
    if not path_exists(spark, f"{root}/{POINTER}"):
        return None
    return spark.read.parquet(f"{root}/{POINTER}").agg(F.max("version")).first()[0]


def _publish(spark: SparkSession, root: str, version: str) -> None:
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at")).write.mode(
        "append"
    ).parquet(f"{root}/{POINTER}")


def read_published(spark: SparkSession, root: str, model: str) -> DataFrame:
    """A model as of the latest published version."""
    v = published_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root}/version={v}/{model}")


def stored_layout(spark: SparkSession, root: str) -> StructType | None:
    """Columns of a model as last stored; None before the first time."""
    if not path_exists(spark, f"{root}/{POINTER}"):
        return None
    marks = spark.read.schema(MARKS).parquet(f"{root}/{POINTER}")
    return StructType.fromJson(json.loads(marks.agg(F.max_by("layout", "version")).first()[0]))


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """A model as :func:`materialize` last stored it, each tenant-year in its newest version; None before the first.

    The newest versions are one short text per tenant-year. Only folders of versions that hold one of them
    are listed, and a filter keeps older tenant-years in these from being read. The column ``stored_version`` tells them.
    """
    if not path_exists(spark, f"{root}/{POINTER}"):
        return None
    marks = spark.read.schema(MARKS).parquet(f"{root}/{POINTER}")
    newest = marks.groupBy(*TY).agg(F.max("version").alias("version")).where(F.col("tenant_code").isNotNull())
    keys = [r[0] for r in newest.select(F.concat_ws("/", "version", "api_year", "tenant_code")).collect()]
    rows = spark.read.schema(stored_layout(spark, root).add("stored_version", "string")).option("basePath", f"{root}/data").parquet(
        *sorted({f"{root}/data/stored_version={k.split('/')[0]}" for k in keys} or {f"{root}/data"}))
    return rows.where(F.concat_ws("/", "stored_version", "api_year", "tenant_code").isin(keys))


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions of a model that no reader of its newest state needs: what an expiry may delete, oldest first."""
    marks = spark.read.schema(MARKS).parquet(f"{root}/{POINTER}")
    live = marks.where(F.col("tenant_code").isNotNull()).groupBy(*TY).agg(F.max("version").alias("version")).select("version")
    newest = marks.agg(F.max("version").alias("version"))
    return [r[0] for r in marks.select("version").distinct().join(live.union(newest), "version", "left_anti").orderBy("version").collect()]


def materialize(df: DataFrame, root: str, changed: DataFrame | None = None, full_refresh: bool = False) -> str:
    """Store a model by tenant and year, and return the version that was written.

    With ``changed`` (tenant-years to rebuild) and no full refresh, only these are computed and
    written; one without rows any more is thereby cleared. Versions are kept per tenant-year, so
    all others stay as they are. Readers see the new rows once the pointer is written.
    """
    spark = df.sparkSession
    stored = read_stored(spark, root)
    if full_refresh or changed is None or stored is None:
        rebuilt = stored.select(*TY) if stored is not None else None
    else:
        rebuilt = changed.select(*TY).distinct()
        df = df.join(rebuilt, TY, "left_semi")
    version = new_version()
    out = f"{root}/data/stored_version={version}"
    df.hint("rebalance", *TY).write.mode("errorifexists").partitionBy(*TY).parquet(out)
    written = spark.read.schema(df.schema).parquet(out).select(*TY)
    marks = (written if rebuilt is None else written.unionByName(rebuilt)).distinct()
    # One row without a tenant keeps the layout of a model that has no rows.
    marks = marks.unionByName(spark.range(1).select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in TY]))
    marks.select(*TY, F.lit(version).alias("version"), F.lit(df.schema.json()).alias("layout")).coalesce(1).write.mode(
        "append").parquet(f"{root}/{POINTER}")
    return version


def publish_swap(spark: SparkSession, models: dict[str, DataFrame], root: str) -> str:
    """Build every model into a new version folder, then expose them together.

    Readers of :func:`read_published` keep seeing the old version until the
    pointer row is appended after the last model is written.  The session's
    temporary views are switched to the new version at the same moment.
    """
    version = new_version()
    for name, df in models.items():
        df.write.mode("errorifexists").parquet(f"{root}/version={version}/{name}")
    _publish(spark, root, version)
    for name in models:
        spark.read.parquet(f"{root}/version={version}/{name}").createOrReplaceTempView(name)
    return version


def audited_write(df: DataFrame, path: str, model: str, target: str = "prod") -> tuple[DataFrame, Exception | None]:
    """Write a model; return its audit row (row count and outcome) and what went wrong, if anything.

    The count is observed while writing (``Observation``), so the model is computed once.
    """
    spark = df.sparkSession
    obs = Observation(f"audit_{model}")
    status, rows, failure = "success", None, None
    started = datetime.now()
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows = obs.get["rows"]
    except Exception as e:
        status, failure = "failed", e
    return spark.range(1).select(
        F.lit(model).alias("model"), F.lit(target).alias("target"), F.lit(status).alias("status"),
        F.lit(rows).cast("bigint").alias("rows"),
        F.lit(started.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("started_at"),
        F.lit(datetime.now().strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("finished_at"),
    ), failure


def write_with_audit(models: dict[str, tuple[DataFrame, str]], audit_path: str, target: str = "prod") -> DataFrame:
    """Write independent models (name: frame and path) together, and append an audit row for each.

    The audit table is written for the ``prod`` target only. A failure is raised again once it is on
    record and the other models are written.
    """
    spark = next(iter(models.values()))[0].sparkSession
    done = run_together(spark, [partial(audited_write, df, path, name, target) for name, (df, path) in models.items()])
    audit = reduce(DataFrame.unionByName, [row for row, _ in done])
    if target == "prod":
        audit.coalesce(1).write.mode("append").parquet(audit_path)
    for _, failure in done:
        if failure is not None:
            raise failure
    return audit


def append_build_audit(report: DataFrame, audit_path: str) -> DataFrame:
    """Append build-audit rows of the ``prod`` target only."""
    prod = report.where(F.col("mode") == "prod")
    prod.write.mode("append").parquet(audit_path)
    return prod


def expire_runs(run_log: DataFrame, out_path: str, as_of: datetime, days: int = 90,
                dry_run: bool = True) -> tuple[DataFrame, int]:
    """Kept run-log rows and the number expired; unless a dry run, the kept rows are
    written as the new log at ``out_path`` (a new table, never the one being read)."""
    kept = kept_runs(run_log, as_of, days)
    expired = run_log.count() - kept.count()
    if not dry_run:
        kept.write.mode("errorifexists").parquet(out_path)
    return kept, expired
