"""Attendance jobs: from landed calendar, enrollment and event records to
daily attendance, rates, chronic absence and absence bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators import attendance as A
from chalkline.operators import resources as RS
from chalkline.plans.context import Deployment, per_deployment
from chalkline.session import new_work_dir


def _dep(spark: SparkSession, root: str) -> Deployment:
    return Deployment(spark, root)


@per_deployment
def school_days_of(dep: Deployment) -> DataFrame:
    cal = dep.current("edorg_records", "calendarDates", RS.CALENDAR_DATES)
    return A.school_days(cal, dep.rule_rows("xwalk_calendar_events.csv"))


@per_deployment
def valid_enrollments_of(dep: Deployment) -> DataFrame:
    ssa = dep.current("student_records", "studentSchoolAssociations", RS.SCHOOL_ASSOCIATIONS)
    return A.valid_enrollments(ssa, dep.params)


@per_deployment
def classified_events_of(dep: Deployment) -> DataFrame:
    ev = dep.current("attendance_records", "studentSchoolAttendanceEvents", RS.SCHOOL_ATTENDANCE_EVENTS)
    return A.classify_events(ev, dep.rule("xwalk_attendance_events.csv"))


@per_deployment
def daily_attendance_of(dep: Deployment) -> DataFrame:
    days = A.enrolled_school_day_rows(valid_enrollments_of(dep), school_days_of(dep))
    return A.daily_attendance(days, classified_events_of(dep), dep.params)


@per_deployment
def rates_of(dep: Deployment) -> DataFrame:
    """Rates from the daily table where the deployment has stored it, else without any row per day."""
    if dep.remembers(daily_attendance_of):
        return A.attendance_rates(daily_attendance_of(dep))
    return A.rates_from_spans(valid_enrollments_of(dep), school_days_of(dep), classified_events_of(dep))


def school_days(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Whether each calendar date is a school day, from its calendar events."""
    return school_days_of(dep or Deployment(spark, root))


def classify_attendance_events(spark: SparkSession, root: str) -> DataFrame:
    """Absence weight and excusal status of each current school attendance event."""
    c = classified_events_of(_dep(spark, root))
    return c.select(
        "tenant_code", "api_year", "record_id", "student_unique_id", "school_id", "event_date",
        "code", "namespace", "is_absent", "excusal_status", "mapped",
    )


def unmapped_attendance_codes(spark: SparkSession, root: str) -> DataFrame:
    """Attendance codes no rule maps, with how often they occur."""
    c = classified_events_of(_dep(spark, root)).where(~F.col("mapped"))
    return c.groupBy("tenant_code", "api_year", "descriptor").agg(F.count("*").alias("occurrences"))


def valid_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Current school enrollments less no-shows and invalid enrollments."""
    e = valid_enrollments_of(_dep(spark, root))
    return e.select(
        "tenant_code", "api_year", "record_id", "student_unique_id", "school_id",
        "entry_date", "exit_date", "withdraw_code", "entry_grade_level",
    )


def daily_attendance(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One row per student, school and enrolled school day, present unless an event says otherwise.

    The table is stored, and later models of the same deployment read it.
    """
    dep = dep or Deployment(spark, root)
    daily, out = daily_attendance_of(dep), new_work_dir(spark, "daily-attendance")
    daily.write.parquet(out)
    return dep.remember(daily_attendance_of, spark.read.schema(daily.schema).parquet(out))


def attendance_rates(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Days enrolled, absent, excused, unexcused, attended and the attendance rate."""
    return rates_of(dep or Deployment(spark, root))


def chronic_absence(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Chronically absent students: rate at or below 90 with at least 20 enrolled days."""
    dep = dep or Deployment(spark, root)
    return A.chronic_absence(rates_of(dep), dep.params)


def absence_bands(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Absence level, label and colour of each student-school-year."""
    dep = dep or Deployment(spark, root)
    banded = A.band_metric(rates_of(dep), dep.rule("absentee_categories.csv"), "attendance_rate")
    return banded.select(
        "tenant_code", "api_year", "student_unique_id", "school_id", "attendance_rate",
        "level_numeric", "level_label", "level_color",
    )


def chronic_absence_bands(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Students per absence band and chronically absent students, per tenant and year."""
    dep = dep or Deployment(spark, root)
    rates = A.chronic_absence(rates_of(dep), dep.params)
    banded = A.band_metric(rates, dep.rule("absentee_categories.csv"), "attendance_rate")
    return banded.groupBy("tenant_code", "api_year", "level_numeric").agg(
        F.count("*").alias("students"),
        F.count_if("is_chronic").alias("chronic"),
    )


def cumulative_attendance(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Attendance rate and chronic flag as of each enrolled school day."""
    dep = dep or Deployment(spark, root)
    return A.cumulative_attendance(daily_attendance_of(dep), dep.params)


def school_attendance_summary(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Per school and year: students, eligible and chronic counts, mean rate, days enrolled."""
    dep = dep or Deployment(spark, root)
    c = A.chronic_absence(rates_of(dep), dep.params)
    g = c.groupBy("tenant_code", "api_year", "school_id").agg(
        F.count("*").alias("students"),
        F.count_if("is_eligible").alias("eligible"),
        F.count_if("is_chronic").alias("chronic"),
        F.avg("attendance_rate").alias("mean_rate"),
        F.sum("days_enrolled").alias("days_enrolled"),
    )
    return g.select(
        "tenant_code", "api_year", "school_id", "students", "eligible", "chronic",
        F.when(F.col("eligible") > 0, F.lit(100.0) * F.col("chronic") / F.col("eligible")).alias("chronic_rate"),
        "mean_rate", F.col("days_enrolled").cast("bigint").alias("days_enrolled"),
    )


def section_attendance(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Classified section attendance with whether the student was in the section that day."""
    dep = dep or Deployment(spark, root)
    ev = dep.current("attendance_records", "studentSectionAttendanceEvents", RS.SECTION_ATTENDANCE_EVENTS)
    ev = A.classify_events(ev, dep.rule("xwalk_attendance_events.csv")).select(
        "tenant_code", "api_year", "record_id", "student_unique_id", "school_id",
        "section_identifier", "event_date", "code", "is_absent", "excusal_status",
    )
    ssa = dep.current("student_records", "studentSectionAssociations", RS.SECTION_ASSOCIATIONS)
    out = A.section_attendance(ev, ssa)
    return out.select(
        "tenant_code", "api_year", "record_id", "student_unique_id", "school_id", "section_identifier",
        "event_date", "code", "is_absent", "excusal_status", "in_section",
    )


def monthly_attendance(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Attendance rate per school and calendar month, for trend dashboards."""
    return A.monthly_attendance(daily_attendance_of(dep or Deployment(spark, root)))
