"""Staging jobs: routing and checking landed rows, resolving current records,
and reports over the load/build run log and access grants."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.descriptors import split_descriptor
from chalkline.functions.naming import snake_case_text
from chalkline.operators import landing as L
from chalkline.operators import resources as RS
from chalkline.operators import runlog as RL
from chalkline.operators import typed as TD
from chalkline.operators.current import drop_deleted, last_per, latest_versions, tombstones
from chalkline.operators.rules import small_rows
from chalkline.plans.context import Deployment
from chalkline.rules import PROGRAM_RESOURCES, REQUIRED_RESOURCES
from chalkline.session import new_work_dir, path_exists, run_together
from chalkline.sinks import warehouse as W
from chalkline.sources.crosswalk import write_accepted_crosswalks
from chalkline.sources.tables import ENVELOPE_TABLES, RECORD_TABLES

TY = ["tenant_code", "api_year"]
GROWING_TABLES = ("student_records", "attendance_records", "outcome_records", "delete_records")


def _frames(dep: Deployment, tables) -> dict[str, DataFrame]:
    return {t: dep.table(t) for t in tables}


def apply_deletes(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Records that tombstones remove: latest version not newer than a tombstone."""
    dep = dep or Deployment(spark, root)
    raw = L.union_tables(_frames(dep, ("attendance_records", "student_records", "outcome_records")))
    latest = latest_versions(raw)
    t = tombstones(dep.table("delete_records"))
    j = latest.join(t, ["tenant_code", "api_year", "name", "record_id"])
    return j.where(F.col("deleted_at") >= F.col("pull_timestamp")).select(
        "tenant_code", "api_year", "name", "record_id", "deleted_at"
    )


def latest_records(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Newest pulled version of each attendance record and whether its content ever changed."""
    dep = dep or Deployment(spark, root)
    return latest_versions(dep.table("attendance_records"), count_versions=True).select(
        "tenant_code", "api_year", "name", "record_id", "filename", "file_row_number",
        "pull_timestamp", F.col("versions").cast("bigint").alias("versions"), "changed",
    )


def stage_typed_tables(current: DataFrame, out_dir: str, changed: DataFrame | None = None) -> None:
    """Store one typed table per resource under ``out_dir``, with the fields of its documents as columns.

    ``current`` has all current records with their text. With ``changed`` (tenant-years) only theirs are
    written, and the others stay as stored. New fields appear without any setting. If a stored column
    gets another type, its resource is written anew as a whole. Fields that no document has any more
    stay as empty columns until tables are stored without ``changed``.
    """
    spark, types = current.sparkSession, f"{out_dir}/_types"
    known, new = {}, current
    if changed is not None and path_exists(spark, types):
        stored = spark.read.schema("name string, fields string, run string").parquet(types)
        known = {r["name"]: StructType.fromJson(json.loads(r["fields"])) for r in small_rows(
            stored.groupBy("name").agg(F.max_by("fields", "run").alias("fields")))}
        new = current.join(changed.select(*TY).distinct(), TY, "left_semi")
    fields = dict(known)
    for name, found in TD.document_types(new).items():
        fields[name] = TD.merge_types(known[name], found) if name in known else found

    def write(name: str) -> None:
        table = TD.typed_columns(current.where(F.col("name") == name), fields[name])
        keeps = name in known and TD.columns(known[name]).items() <= TD.columns(fields[name]).items()
        W.materialize(table, f"{out_dir}/{snake_case_text(name)}", changed=changed if keeps else None)

    run_together(spark, [partial(write, name) for name in fields])
    spark.createDataFrame([(n, t.json()) for n, t in fields.items()], "name string, fields string").withColumn(
        "run", F.lit(W.new_version())).coalesce(1).write.mode("append").parquet(types)


def stage_current_records(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Current state of every record of every resource, with its number of landed versions.

    The records are stored, and again as one typed table per resource.
    """
    dep = dep or Deployment(spark, root)
    raw = L.union_tables(_frames(dep, RECORD_TABLES))
    latest = latest_versions(raw, count_versions=True, keep_text=True)
    current = drop_deleted(latest, dep.tombstones()).withColumn("versions", F.col("versions").cast("bigint"))
    out = new_work_dir(spark, "staged")
    current.write.partitionBy("name").parquet(f"{out}/current_records")
    current = spark.read.schema(current.schema).parquet(f"{out}/current_records")
    stage_typed_tables(current, f"{out}/typed")
    return current.select("tenant_code", "api_year", "name", "record_id", "pull_timestamp", "versions")


def route_records(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Target table of each resource or code list in the landed data."""
    dep = dep or Deployment(spark, root)
    tables = ("edorg_records", "student_records", "attendance_records", "outcome_records", "descriptor_records")
    raw = L.union_tables({t: dep.table(t).select("name") for t in tables})
    return L.route_records(raw)


def quarantine_bad_payloads(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Landed rows whose document is missing or not valid JSON, for repair and reload."""
    dep = dep or Deployment(spark, root)
    bad = L.quarantine(L.union_tables(_frames(dep, ENVELOPE_TABLES), tag="source_table"))
    out = new_work_dir(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def check_landing_paths(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Whether tenant, year and pull time in each landed file's path agree with its rows."""
    dep = dep or Deployment(spark, root)
    cols = ["filename", "file_row_number", "tenant_code", "api_year", "pull_timestamp"]
    raw = L.union_tables({t: dep.table(t).select(*cols) for t in GROWING_TABLES})
    return L.check_landing_paths(raw)


def resource_coverage(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Rows per tenant-year for each required resource, with zeros for missing ones."""
    dep = dep or Deployment(spark, root)
    cols = ["tenant_code", "api_year", "name"]
    raw = L.union_tables({t: dep.table(t).select(*cols) for t in RECORD_TABLES})
    counts = raw.groupBy(*cols).agg(F.count("*").alias("rows"))
    # Every tenant-year present gets every required name: a generator, not a cross join.
    grid = counts.select("tenant_code", "api_year").distinct().select(
        "tenant_code", "api_year", F.explode(F.array(*[F.lit(n) for n in REQUIRED_RESOURCES])).alias("name")
    )
    return grid.join(counts, cols, "left").select(
        *cols, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def _resource_domains(dep: Deployment) -> DataFrame:
    s = dep.table("endpoint_settings")
    return s.where((F.col("kind") == "resource") & (F.col("namespace") == "ed-fi")).select("name", "domain")


def domain_volume(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Record counts by domain and resource, with domain subtotals and a grand total."""
    dep = dep or Deployment(spark, root)
    raw = L.union_tables({t: dep.table(t).select("name") for t in RECORD_TABLES})
    counts = raw.groupBy("name").agg(F.count("*").alias("rows"))
    # Settings list each endpoint once per namespace: one row per endpoint, bounded by the API.
    domains = (_resource_domains(dep).dropDuplicates(["name"]))
    joined = counts.join(domains, "name", "left")
    r = joined.rollup("domain", "name").agg(F.sum("rows").alias("rows"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return r.select("domain", "name", level.cast("int").alias("level"), F.col("rows").cast("bigint").alias("rows"))


def profile_payloads(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Top-level fields and JSON types seen per resource and data model version."""
    dep = dep or Deployment(spark, root)
    cols = ["name", "data_model_version", "v"]
    raw = L.union_tables({t: dep.table(t).select(*cols) for t in RECORD_TABLES})
    return L.profile_payloads(raw)


def change_version_marks(spark: SparkSession, root: str) -> DataFrame:
    """Cursor of the next incremental pull per tenant, year, resource and mode."""
    return RL.change_version_marks(Deployment(spark, root).table("run_log"))


def changed_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-years loaded since their last successful production build."""
    return RL.changed_partitions(Deployment(spark, root).table("run_log"))


def audit_build_results(spark: SparkSession, root: str) -> DataFrame:
    """Builds, outcomes, last success and longest duration per tenant, year and target."""
    return RL.audit_build_results(Deployment(spark, root).table("run_log"))


def expire_old_runs(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Run-log rows inside the retention window (the dry-run view of the cleanup)."""
    dep = dep or Deployment(spark, root)
    return RL.kept_runs(dep.table("run_log"), dep.params.retention_as_of, dep.params.retention_days)


def scope_to_tenants(spark: SparkSession, root: str, principal: str = "researcher_a",
                     as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Student record counts of the tenants a principal is granted at a time; a filter, not security."""
    dep = Deployment(spark, root)
    t = F.lit(as_of).cast("timestamp_ntz")
    g = dep.table("access_grants")
    granted = g.where(
        (F.col("principal") == principal) & (F.col("granted_at") <= t)
        & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t))
    ).select("tenant_code").distinct()
    rows = dep.table("student_records").select("tenant_code", "api_year")
    # Granted tenants: at most one row per tenant, so the semi join is broadcast.
    return rows.join(F.broadcast(granted), "tenant_code", "left_semi").groupBy("tenant_code", "api_year").agg(
        F.count("*").alias("rows")
    )


def gate_domains(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Current record counts of resources whose domain and program are enabled."""
    dep = dep or Deployment(spark, root)
    p = dep.params
    disabled = [
        r["name"] for r in small_rows(_resource_domains(dep).where(F.col("domain").isin(list(p.disabled_domains))))
    ]
    disabled += [name for name, program in PROGRAM_RESOURCES if program in p.disabled_programs]
    raw = L.union_tables(_frames(dep, ("outcome_records", "student_records")))
    raw = raw.where(~F.col("name").isin(disabled)) if disabled else raw
    cur = drop_deleted(latest_versions(raw), tombstones(dep.table("delete_records")))
    return cur.groupBy("tenant_code", "api_year", "name").agg(F.count("*").alias("records"))


def load_crosswalks(spark: SparkSession, root: str) -> DataFrame:
    """Per rule file: data rows, null cells, duplicate keys and whether it is accepted."""
    return write_accepted_crosswalks(spark, Deployment(spark, root).table("seed_files"), new_work_dir(spark, "rule-tables"))


def resolve_descriptors(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Attendance event codes with the description of their code-list entry."""
    dep = dep or Deployment(spark, root)
    ev = dep.current("attendance_records", "studentSchoolAttendanceEvents", RS.SCHOOL_ATTENDANCE_EVENTS)
    counts = ev.groupBy("tenant_code", "api_year", F.col("descriptor")).agg(F.count("*").alias("events"))
    ns, code = split_descriptor("descriptor")
    counts = counts.withColumns({"_ns": ns, "_code": code})
    desc = dep.table("descriptor_records").where(F.col("v").isNotNull())
    from chalkline.functions.documents import jget, parse_document

    d = desc.select(
        "tenant_code", "api_year", "pull_timestamp", "filename", "file_row_number",
        parse_document("v").alias("doc"),
    ).select(
        "tenant_code", "api_year", "pull_timestamp", "filename", "file_row_number",
        jget("doc", "$.namespace").alias("_ns"), jget("doc", "$.codeValue").alias("_code"),
        jget("doc", "$.shortDescription").alias("short_description"),
        jget("doc", "$.description").alias("description"),
    )
    d = last_per(d, ["tenant_code", "api_year", "_ns", "_code"], ["pull_timestamp", "filename", "file_row_number"])
    out = counts.join(d, ["tenant_code", "api_year", "_ns", "_code"], "left")
    return out.select("tenant_code", "api_year", "descriptor", "events", "short_description", "description")
