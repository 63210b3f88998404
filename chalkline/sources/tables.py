"""The stored tables a deployment reads: one Parquet table per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import prepare

# Tables in the raw envelope layout.
ENVELOPE_TABLES = (
    "edorg_records", "student_records", "attendance_records",
    "outcome_records", "delete_records", "descriptor_records",
)
# Envelope tables that hold resource records (not tombstones or code lists).
RECORD_TABLES = ("edorg_records", "student_records", "attendance_records", "outcome_records")

ENVELOPE_SCHEMA = (
    "filename string, file_row_number bigint, tenant_code string, api_year int, "
    "pull_date date, pull_timestamp timestamp_ntz, name string, ods_version string, "
    "data_model_version string, v string"
)
ENVELOPE_COLUMNS = [c.strip().split(" ")[0] for c in ENVELOPE_SCHEMA.split(",")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Known layouts; reading with them skips schema discovery on every read.
KNOWN_SCHEMAS = {
    **{t: ENVELOPE_SCHEMA for t in ENVELOPE_TABLES},
    "endpoint_settings": "name string, namespace string, kind string, enabled boolean, page_size int, "
                         "fetch_deletes boolean, domain string",
    "seed_files": "file_name string, line_no int, line string",
    "access_grants": "principal string, tenant_code string, granted_at timestamp_ntz, revoked_at timestamp_ntz",
    "run_log": "run_id bigint, stage string, tenant_code string, api_year int, name string, mode string, "
               "started_at timestamp_ntz, finished_at timestamp_ntz, status string, change_version bigint, "
               "record_count bigint",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; the scan prunes columns and pushes filters itself."""
    prepare(spark)
    r = spark.read
    if name in KNOWN_SCHEMAS:
        r = r.schema(KNOWN_SCHEMAS[name])
    return r.parquet(table_path(root, name))
