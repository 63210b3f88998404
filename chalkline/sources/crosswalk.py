"""Rule tables (crosswalks) supplied by the deployment as CSV text.

Rule files arrive either as CSV files or as stored text lines
(``file_name, line_no, line``).  Values are trimmed; blank cells and the word
``null`` in any case are null; ``true``/``false`` in any case are booleans;
columns are typed by name (see :data:`chalkline.rules.RULE_COLUMN_TYPES`).
A file whose key repeats is rejected, since a repeated key would multiply the
rows of every model that looks it up.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.rules import RULE_COLUMN_TYPES, RULE_KEY_WIDTH, local_frame, typed_value

# A rule table is configuration, not data; anything larger is a mistake.


class DuplicateRuleKey(ValueError):
    """A rule table holds the same key on more than one row."""


def base_name(file_name: str) -> str:
    return file_name.rsplit("/", 1)[-1].removesuffix(".csv")


def key_width(file_name: str) -> int:
    return RULE_KEY_WIDTH.get(base_name(file_name), 1)


def parse_rule_text(text: str, file_name: str = "") -> tuple[list[str], list[list[str | None]]]:
    """Header and normalized rows of one CSV rule file."""
    reader = csv.reader(io.StringIO(text))
    try:
        header = [h.strip() for h in next(reader)]
    except StopIteration:
        return [], []
    rows = []
    for r in reader:
        if not r or all(c.strip() == "" for c in r):
            continue
        cells = [c.strip() for c in r] + [""] * (len(header) - len(r))
        rows.append([None if c == "" or c.lower() == "null" else c for c in cells[: len(header)]])
    return header, rows


def rule_table_from_text(
    spark: SparkSession, text: str, file_name: str = "", on_duplicate: str = "error"
) -> DataFrame:
    """Typed DataFrame of one rule file.

    ``on_duplicate`` is ``"error"`` (reject the file) or ``"first"`` (keep the
    first row of each key, for callers that report the rejection separately).
    """
    header, rows = parse_rule_text(text, file_name)
    width = key_width(file_name)
    seen: dict = {}
    kept = []
    for r in rows:
        k = tuple(r[:width])
        if k in seen:
            if on_duplicate == "error" and seen[k] != r:
                raise DuplicateRuleKey(f"{file_name}: key {k} appears more than once")
            continue
        seen[k] = r
        kept.append(r)
    return local_frame(spark, header, kept)


def rule_rows_from_text(text: str, file_name: str = "", on_duplicate: str = "error") -> list[dict]:
    """Typed rows of one rule file as Python dicts, with the same checks as the table."""
    header, rows = parse_rule_text(text, file_name)
    width = key_width(file_name)
    seen: dict = {}
    out = []
    for r in rows:
        k = tuple(r[:width])
        if k in seen:
            if on_duplicate == "error" and seen[k] != r:
                raise DuplicateRuleKey(f"{file_name}: key {k} appears more than once")
            continue
        seen[k] = r
        out.append({h: typed_value(v, RULE_COLUMN_TYPES.get(h, "string")) for h, v in zip(header, r)})
    return out


def seed_texts(seed_files: DataFrame) -> dict[str, str]:
    """Text of every stored rule file; they are the deployment's configuration."""
    rows = seed_files.select("file_name", "line_no", "line").collect()
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: "\n".join(line for _, line in sorted(lines)) + "\n" for f, lines in files.items()}


def seed_file_text(seed_files: DataFrame, file_name: str) -> str | None:
    """Text of one stored rule file, or None when the deployment has none.

    Rule files are the deployment's configuration, written by hand.
    """
    lines = seed_files.where(F.col("file_name") == file_name).select("line_no", "line")
    rows = sorted(lines.collect(), key=lambda r: r["line_no"])
    return "\n".join(r["line"] for r in rows) + "\n" if rows else None


def crosswalk_report(seed_files: DataFrame) -> DataFrame:
    """Per rule file: data rows, null cells, duplicate keys and acceptance.

    Runs on Spark over all stored rule lines: cells come from splitting each
    line at commas, and a duplicate is a data row whose trimmed key equals
    that of an earlier row (case-sensitive), so a key on n rows adds n - 1.
    """
    width = F.coalesce(
        F.element_at(
            F.create_map(*[x for k, v in RULE_KEY_WIDTH.items() for x in (F.lit(k), F.lit(v))]),
            F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.csv$", ""),
        ),
        F.lit(1),
    )
    data = seed_files.where(F.col("line_no") > 1).select(
        "file_name",
        F.transform(F.split("line", ",", -1), lambda c: F.trim(c)).alias("cells"),
    ).select(
        "file_name",
        F.size(F.filter("cells", lambda c: (c == "") | (F.lower(c) == "null"))).alias("nulls"),
        F.array_join(F.slice("cells", 1, width), "\u0001").alias("k"),
    )
    per_key = data.groupBy("file_name", "k").agg(
        F.count("*").alias("n"), F.sum("nulls").alias("nulls")
    )
    per_file = per_key.groupBy("file_name").agg(
        F.sum("n").alias("data_rows"),
        F.sum("nulls").alias("null_values"),
        F.sum(F.col("n") - 1).alias("duplicate_keys"),
    )
    files = seed_files.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )
    return out.withColumn("accepted", F.col("duplicate_keys") == 0)


def write_accepted_crosswalks(spark: SparkSession, seed_files: DataFrame, out_dir: str) -> DataFrame:
    """Write every accepted rule file as a typed Parquet table under ``out_dir``.

    Returns the report; rejected files are those with ``accepted`` false.
    """
    report = crosswalk_report(seed_files)
    for row in report.collect():
        if not row["accepted"]:
            continue
        text = seed_file_text(seed_files, row["file_name"])
        table = rule_table_from_text(spark, text or "", row["file_name"])
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{base_name(row['file_name'])}")
    return report
