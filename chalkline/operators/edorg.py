"""Organizations, calendars, sections, class periods and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of

TY = ["tenant_code", "api_year"]


def clock_seconds(t) -> F.Column:
    """Seconds since midnight of an ``HH:MM[:SS]`` text."""
    parts = F.split(t, ":")
    return (
        F.try_element_at(parts, F.lit(1)).try_cast("int") * 3600
        + F.try_element_at(parts, F.lit(2)).try_cast("int") * 60
        + F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    )


def calendar_dimension(days: DataFrame, sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """School days with running school-day number, session and grading period.

    The running number is a window over each calendar's dates; sessions and
    grading periods are matched by school, school year and date range, taking
    the smallest name when several cover a date.
    """
    w = Window.partitionBy(*TY, "calendar_code", "school_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = days.withColumn(
        "day_of_school_year",
        F.when(F.col("is_school_day"), F.sum(F.col("is_school_day").cast("int")).over(w).cast("int")),
    )

    def covering(d: DataFrame, spans: DataFrame, out: str) -> DataFrame:
        s = spans.select(
            F.col("tenant_code").alias("_t"), F.col("school_year").alias("_y"), F.col("school_id").alias("_s"),
            F.col("begin_date").alias("_b"), F.col("end_date").alias("_e"), F.col("label").alias("_l"),
        )
        cond = (
            (d["tenant_code"] == s["_t"]) & (d["api_year"] == s["_y"]) & (d["school_id"] == s["_s"])
            & (s["_b"] <= d["date"]) & (s["_e"] >= d["date"])
        )
        keys = [*TY, "calendar_code", "school_id", "date"]
        j = d.join(s, cond, "left")
        rest = [c for c in d.columns if c not in keys]
        return j.groupBy(*keys, *rest).agg(F.min("_l").alias(out))

    d = covering(d, sessions, "session_name")
    return covering(d, periods, "grading_period")


def class_periods(periods: DataFrame, bell_schedules: DataFrame) -> DataFrame:
    """Each class period meeting time with its length and the bell schedules that include it."""
    refs = bell_schedules.select(
        *TY, F.col("bell_schedule_name"), F.explode("class_periods").alias("p")
    ).select(
        *TY, "bell_schedule_name",
        F.col("p.classPeriodReference.classPeriodName").alias("class_period_name"),
        F.col("p.classPeriodReference.schoolId").alias("school_id"),
    )
    # One entry per bell schedule name: bounded by the schedules of one school.
    names = refs.groupBy(*TY, "school_id", "class_period_name").agg(
        F.array_sort(F.collect_set("bell_schedule_name")).alias("bell_schedules")
    )
    p = periods.select(*TY, "school_id", "class_period_name", F.explode("meeting_times").alias("m")).select(
        *TY, "school_id", "class_period_name",
        F.col("m.startTime").alias("start_time"), F.col("m.endTime").alias("end_time"),
    )
    p = p.withColumn("minutes", ((clock_seconds("end_time") - clock_seconds("start_time")) / 60).cast("int"))
    j = p.join(names, [*TY, "school_id", "class_period_name"], "left")
    return j.withColumn("bell_schedules", F.coalesce("bell_schedules", F.array().cast("array<string>")))


def staff_assignments(records: DataFrame) -> DataFrame:
    """Staff by employer, assignment organization, school and section, one row per record."""
    kind = (
        F.when(F.col("name") == "staffEducationOrganizationEmploymentAssociations", "employment")
        .when(F.col("name") == "staffEducationOrganizationAssignmentAssociations", "assignment")
        .when(F.col("name") == "staffSchoolAssociations", "school")
        .when(F.col("name") == "staffSectionAssociations", "section")
    )
    ed_org = (
        F.when(kind.isin("employment", "assignment"), F.col("eo_id"))
        .when(kind == "school", F.col("school_ref"))
        .otherwise(F.col("section_school"))
    )
    role = F.coalesce(
        F.when(kind == "employment", code_of("employment_status")),
        F.when(kind == "assignment", code_of("classification")),
        F.when(kind == "school", code_of("program_assignment")),
        F.when(kind == "section", code_of("classroom_position")),
    )
    return records.select(
        *TY, kind.alias("kind"), "record_id", "staff_unique_id", ed_org.alias("ed_org_id"),
        F.when(kind == "section", F.col("section_identifier")).alias("section_identifier"), role.alias("role"),
    )
