"""How records change from pull to pull."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chalkline.functions.descriptors import code_of
from chalkline.functions.documents import jget, parse_document
from chalkline.operators.current import KEY, ORDER_COLUMNS


def _pulls(raw: DataFrame) -> DataFrame:
    """Pulled rows that hold a document with an id."""
    rows = raw.where(F.col("v").isNotNull()).select(*KEY[:3], *ORDER_COLUMNS, "v", parse_document("v").alias("doc"))
    return rows.withColumn("record_id", jget("doc", "$.id")).where(F.col("record_id").isNotNull())


def record_history(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """Each unbroken stretch of time in which a record had the same document.

    Pulls of one time are reduced to the one that stands before the history is put in order. A
    tombstone is an event without a document that beats pulls of its own time.
    """
    events = _pulls(records).select(*KEY, *ORDER_COLUMNS, "v").unionByName(
        _pulls(deletes).select(*KEY, *ORDER_COLUMNS, F.lit(None).cast("string").alias("v")))
    events = events.groupBy(*KEY, "pull_timestamp").agg(
        F.max_by("v", F.struct(F.col("v").isNull(), "filename", "file_row_number")).alias("v"))
    in_time = Window.partitionBy(*KEY).orderBy("pull_timestamp")
    changes = events.withColumn("before", F.lag("v").over(in_time)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("pull_timestamp").over(in_time)).where(F.col("v").isNotNull()).select(
        *KEY, F.col("pull_timestamp").alias("valid_from"), "valid_to", "v")


def _letter(c: str) -> Column:
    """A letter grade as it is compared: upper case without outer spaces, null if blank."""
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def grade_changes(grades: DataFrame) -> DataFrame:
    """Versions of a grade whose letter differs from that of the version before.

    A row that landed twice follows itself with the same letter, so it adds nothing.
    """
    link = "$.studentSectionAssociationReference"
    versions = _pulls(grades).select(
        *KEY, *ORDER_COLUMNS,
        jget("doc", f"{link}.studentUniqueId").alias("student_unique_id"),
        jget("doc", f"{link}.sectionIdentifier").alias("section_identifier"),
        code_of(jget("doc", "$.gradeTypeDescriptor")).alias("grade_type"),
        jget("doc", "$.letterGradeEarned").alias("new_letter"))
    in_time = Window.partitionBy(*KEY).orderBy(*ORDER_COLUMNS)
    compared = versions.withColumns({
        "old_letter": F.lag("new_letter").over(in_time), "previous_at": F.lag("pull_timestamp").over(in_time)})
    changed = F.col("previous_at").isNotNull() & ~_letter("new_letter").eqNullSafe(_letter("old_letter"))
    return compared.where(changed).select(
        "tenant_code", "api_year", "record_id", "filename", "file_row_number", "student_unique_id", "section_identifier",
        "grade_type", "old_letter", "new_letter", "previous_at", F.col("pull_timestamp").alias("changed_at"))
