"""Landing pulled documents as JSON-lines files and reading them back as the envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A document that holds line breaks, or that could be taken for such a one, is written as a JSON string.
QUOTE = '"'
# Readers drop this mark at the start of a file, so a document that begins with it is written that way too.
BYTE_ORDER_MARK = "\ufeff"
LANDED_SCHEMA = "value string, tenant_code string, api_year int, name string"


def land_json(df: DataFrame, out_dir: str, max_records_per_file: int = 100_000) -> None:
    """Write each row's document ``v`` as one line under ``tenant_code=/api_year=/name=`` folders.

    A document with line breaks becomes one line as a JSON string, which :func:`read_landed` undoes.
    ``maxRecordsPerFile`` caps every file.
    """
    listed = F.to_json(F.array("v"))
    quoted = F.col("v").contains("\n") | F.col("v").startswith(QUOTE) | F.col("v").startswith(BYTE_ORDER_MARK)
    line = F.when(quoted, listed.substr(F.lit(2), F.length(listed) - 2)).otherwise(F.col("v"))
    (df.where(F.col("v").isNotNull()).select("tenant_code", "api_year", "name", line.alias("v"))
       .write.mode("errorifexists")
       .partitionBy("tenant_code", "api_year", "name")
       .option("maxRecordsPerFile", max_records_per_file)
       .text(out_dir))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed files as envelope rows: one row per line, numbered from 1 within its file.

    Large files are read in blocks by several tasks. Within a block, rows come in the order of their lines,
    so the start of the block and that order number the lines of a file, however long it is.
    """
    lines = spark.read.schema(LANDED_SCHEMA).text(root, lineSep="\n").select(
        F.col("_metadata.file_path").alias("filename"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"), "tenant_code", "api_year", "name", F.col("value").alias("v"))
    number = F.row_number().over(Window.partitionBy("filename").orderBy("_block", "_order"))
    unquoted = F.from_json(F.concat(F.lit("["), "v", F.lit("]")), "array<string>")[0]
    return lines.select(
        "filename", number.cast("bigint").alias("file_row_number"), "tenant_code", "api_year", "name",
        F.when(F.col("v").startswith(QUOTE), unquoted).otherwise(F.col("v")).alias("v"),
    )
