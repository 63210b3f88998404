"""Data-quality jobs: coded values that no rule table maps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of, descriptor_namespace
from chalkline.operators import resources as RS
from chalkline.operators.outcomes import letter_key
from chalkline.plans.context import Deployment

TY = ["tenant_code", "api_year"]


def _unmapped_descriptors(values: DataFrame, rules: DataFrame, code_col: str, namespace: str, rule: str) -> DataFrame:
    """Descriptor values whose (namespace, code) has no rule row, with occurrence counts."""
    counts = values.groupBy(*TY, "value").agg(F.count("*").alias("occurrences"))
    r = (rules.select(F.col("namespace").alias("_ns"), F.col(code_col).alias("_code")).distinct()
                    if "namespace" in rules.columns else
                    rules.select(F.lit(namespace).alias("_ns"), F.col(code_col).alias("_code")).distinct())
    c = counts.withColumns({"_ns": descriptor_namespace("value"), "_code": code_of("value")})
    out = c.join(r, (c["_ns"] == r["_ns"]) & (c["_code"] == r["_code"]), "left_anti")
    return out.select(F.lit(rule).alias("rule"), *TY, "value", "occurrences")


def unmapped_codes_report(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Attendance, calendar, discipline and letter-grade values that no rule maps.

    Values are counted first (a map-side combined aggregate), so only distinct
    values per tenant-year meet the small rule tables.
    """
    dep = dep or Deployment(spark, root)
    ns = dep.params.ed_fi_namespace
    att = dep.current("attendance_records", ["studentSchoolAttendanceEvents", "studentSectionAttendanceEvents"],
                      {"value": ("$.attendanceEventCategoryDescriptor", "string")})
    att = att.where(F.col("value").isNotNull())
    cal = dep.current("edorg_records", "calendarDates", RS.CALENDAR_DATES).select(
        *TY, F.explode("events").alias("e")
    ).select(*TY, F.col("e.calendarEventDescriptor").alias("value")).where(F.col("value").isNotNull())
    dis = dep.current("outcome_records", "disciplineActions", RS.DISCIPLINE_ACTIONS).select(
        *TY, F.explode("disciplines").alias("d")
    ).select(*TY, F.col("d.disciplineDescriptor").alias("value")).where(F.col("value").isNotNull())
    parts = [
        _unmapped_descriptors(att, dep.rule("xwalk_attendance_events.csv"), "attendance_event_descriptor", ns, "attendance"),
        _unmapped_descriptors(cal, dep.rule("xwalk_calendar_events.csv"), "calendar_event_descriptor", ns, "calendar"),
        _unmapped_descriptors(dis, dep.rule("xwalk_discipline_actions.csv"), "discipline_action", ns, "discipline"),
    ]
    grades = dep.current("outcome_records", "grades", RS.GRADES).where(F.col("letter_grade").isNotNull())
    g = grades.groupBy(*TY, F.col("letter_grade").alias("value")).agg(F.count("*").alias("occurrences"))
    keys = (dep.rule("xwalk_letter_grades.csv").select(F.col("letter_grade").alias("_k")))
    g = g.join(keys, letter_key(g["value"]) == keys["_k"], "left_anti")
    parts.append(g.select(F.lit("letter_grade").alias("rule"), *TY, "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)
