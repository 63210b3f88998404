"""Attendance: school days, event weights, daily attendance and rates.

Reporting is absence-only: a student enrolled on a school day without an
event was present.  Daily rows are therefore built from enrollments and the
school calendar, and events are joined onto them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of, descriptor_namespace
from chalkline.operators.rules import small_rows
from chalkline.rules import DEFAULT_PARAMS, RuleParams

TY = ["tenant_code", "api_year"]
STUDENT_SCHOOL = [*TY, "student_unique_id", "school_id"]


def school_days(calendar_dates: DataFrame, calendar_rules) -> DataFrame:
    """One row per calendar and date: whether it is a school day, and its event count.

    A date is a school day when any event on any current record of that
    calendar and date maps to a school-day rule, so contradictory events
    still give a school day when one qualifies.  The rule table is a handful
    of rows; its school-day codes become a literal set tested with ``exists``
    on each record's event list, so no event is exploded or shuffled.
    ``calendar_rules`` is the rule table or its rows.
    """
    rows = small_rows(calendar_rules) if isinstance(calendar_rules, DataFrame) else calendar_rules
    codes = [f"{r['namespace'] or ''}#{r['calendar_event_descriptor']}" for r in rows if r["is_school_day"]]

    def qualifies(e):
        d = e["calendarEventDescriptor"]
        return F.concat(F.coalesce(descriptor_namespace(d), F.lit("")), F.lit("#"), code_of(d)).isin(codes)

    events = F.coalesce("events", F.array())
    per_record = calendar_dates.select(
        *TY, "calendar_code", "school_id", "date",
        F.size(events).alias("n_events"),
        F.coalesce(F.exists(events, qualifies), F.lit(False)).alias("school"),
    )
    return per_record.groupBy(*TY, "calendar_code", "school_id", "date").agg(
        F.bool_or("school").alias("is_school_day"),
        F.sum("n_events").cast("int").alias("events"),
    )


def classify_events(events: DataFrame, attendance_rules: DataFrame) -> DataFrame:
    """Absence weight and excusal status of each attendance event.

    Unmapped codes (including codes of a namespace no rule names) weigh 0,
    have no excusal status and are flagged ``mapped = false``.
    """
    ev = events.withColumns({
        "code": code_of("descriptor"),
        "namespace": descriptor_namespace("descriptor"),
    })
    rules = (
        attendance_rules.select(
            F.col("namespace").alias("r_ns"),
            F.col("attendance_event_descriptor").alias("r_code"),
            F.col("is_absent").cast("decimal(9,4)").alias("r_absent"),
            F.col("attendance_excusal_status").alias("r_excusal"),
        )
    )
    ev = ev.join(rules, (ev["namespace"] == rules["r_ns"]) & (ev["code"] == rules["r_code"]), "left")
    return ev.withColumns({
        "is_absent": F.coalesce("r_absent", F.lit(0).cast("decimal(9,4)")),
        "excusal_status": F.col("r_excusal"),
        "mapped": F.col("r_code").isNotNull(),
    }).drop("r_ns", "r_code", "r_absent", "r_excusal")


def valid_enrollments(school_associations: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """Enrollments less no-shows and invalid enrollments; a null withdraw code is kept."""
    withdraw = code_of("withdraw_descriptor")
    return school_associations.where(
        withdraw.isNull() | ~withdraw.isin(list(params.excluded_withdraw_codes))
    ).withColumns({
        "withdraw_code": withdraw,
        "entry_grade_level": code_of("grade_descriptor"),
    })


def enrolled_school_days(enrollments: DataFrame, days: DataFrame) -> DataFrame:
    """One row per student, school and school day inside an enrollment.

    Each enrollment is expanded to the dates of its span, clipped to the
    tenant-year's calendar range (an open exit runs to the last calendar
    date), and joined to the school days on tenant, year, school and date.
    The join key includes the date, so a school with a large share of all
    students still spreads over as many tasks as it has days.  Reversed spans
    add nothing; overlapping enrollments count a day once.
    """
    rows = enrolled_school_day_rows(enrollments, days)
    return rows.dropDuplicates([*TY, "school_id", "date", "student_unique_id"])


def enrolled_school_day_rows(enrollments: DataFrame, days: DataFrame) -> DataFrame:
    """As :func:`enrolled_school_days` but overlaps may repeat a day (deduplicated downstream)."""
    school_day = days.where("is_school_day").select(*TY, "school_id", "date").distinct()
    bounds = F.broadcast(
        school_day.groupBy(*TY).agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    )
    # ``greatest`` skips nulls, so an enrollment without an entry date would count from the first day.
    spans = enrollments.where(F.col("entry_date").isNotNull()).join(bounds, TY).select(
        *TY, "student_unique_id", "school_id",
        F.greatest("entry_date", "first_day").alias("start"),
        F.least(F.coalesce("exit_date", "last_day"), F.col("last_day")).alias("end"),
    ).where(F.col("start") <= F.col("end"))
    dates = spans.select(*TY, "student_unique_id", "school_id", F.explode(F.sequence("start", "end")).alias("date"))
    return dates.join(school_day, [*TY, "school_id", "date"])


def daily_attendance(
    enrolled_days: DataFrame, classified_events: DataFrame, params: RuleParams = DEFAULT_PARAMS
) -> DataFrame:
    """Enrolled school days with the day's event, or the present label when none.

    Days and events are stacked and grouped once per student, school and
    date: the group keeps the day if it is an enrolled school day, and picks
    the event of highest weight (ties: smallest code, none last).  The stack is hash
    partitioned by tenant, year, student and school, so this grouping, the
    per-student rates and the running window that follow need no further
    shuffle; no key holds more than one school year of days.
    """
    days = enrolled_days.select(
        *STUDENT_SCHOOL, "date", F.lit(True).alias("_day"),
        F.lit(None).cast("struct<code:string,is_absent:decimal(9,4),excusal_status:string>").alias("_ev"),
        F.lit(None).cast("struct<w:decimal(10,4),no_code:boolean,code:string>").alias("_ord"),
    )
    ev = classified_events.select(
        *STUDENT_SCHOOL, F.col("event_date").alias("date"), F.lit(False).alias("_day"),
        F.struct("code", F.col("is_absent").cast("decimal(9,4)").alias("is_absent"), "excusal_status").alias("_ev"),
        F.struct((-F.col("is_absent")).cast("decimal(10,4)").alias("w"), F.col("code").isNull().alias("no_code"), F.col("code")).alias("_ord"),
    )
    stacked = days.unionByName(ev).repartition(*STUDENT_SCHOOL)
    g = stacked.groupBy(*STUDENT_SCHOOL, "date").agg(
        F.bool_or("_day").alias("_day"), F.min_by("_ev", "_ord").alias("_ev")
    ).where("_day")
    return g.select(
        *STUDENT_SCHOOL, "date",
        F.coalesce("_ev.code", F.lit(params.in_attendance_code)).alias("code"),
        F.coalesce("_ev.is_absent", F.lit(0).cast("decimal(9,4)")).alias("is_absent"),
        F.col("_ev.excusal_status").alias("excusal_status"),
    )


def attendance_rates(daily: DataFrame) -> DataFrame:
    """Days enrolled, absent, excused, unexcused and attended, and the rate attended."""
    zero = F.lit(0).cast("decimal(9,4)")
    agg = daily.groupBy(*STUDENT_SCHOOL).agg(
        F.count("*").alias("days_enrolled"),
        F.sum("is_absent").alias("a"),
        F.sum(F.when(F.col("excusal_status") == "Excused", F.col("is_absent")).otherwise(zero)).alias("e"),
        F.sum(F.when(F.col("excusal_status") == "Unexcused", F.col("is_absent")).otherwise(zero)).alias("u"),
    )
    return _rates(agg)


def _rates(agg: DataFrame) -> DataFrame:
    attended = F.col("days_enrolled") - F.col("a")
    return agg.select(
        *STUDENT_SCHOOL,
        F.col("days_enrolled").cast("bigint").alias("days_enrolled"),
        F.col("a").cast("decimal(18,4)").alias("days_absent"),
        F.col("e").cast("decimal(18,4)").alias("days_excused"),
        F.col("u").cast("decimal(18,4)").alias("days_unexcused"),
        attended.cast("decimal(18,4)").alias("days_attended"),
        (F.lit(100.0) * attended.cast("double") / F.col("days_enrolled")).alias("attendance_rate"),
    )


def school_day_counts(days: DataFrame) -> DataFrame:
    """One row per school: its first school day, and for each date from there on the school days so far."""
    school_day = days.where("is_school_day").select(*TY, "school_id", "date").distinct()
    w = Window.partitionBy(*TY, "school_id").orderBy("date")
    steps = school_day.select(*TY, "school_id", "date", F.struct(
        F.col("date"), F.row_number().over(w).alias("n"),
        F.coalesce(F.datediff(F.lead("date").over(w), "date"), F.lit(1)).alias("dates")).alias("step"))
    return steps.groupBy(*TY, "school_id").agg(
        F.min("date").alias("first_day"),
        F.flatten(F.transform(F.array_sort(F.collect_list("step")), lambda s: F.array_repeat(s["n"], s["dates"]))).alias("so_far"))


def enrolled_spans(enrollments: DataFrame, days: DataFrame) -> DataFrame:
    """One row per student and school: the spans of its enrollments, and the number of school days in them.

    The school days of a span are the difference of two running counts, so no row per day is made.
    A school's counts are one short list; a student has few enrollments at a school.
    """
    spans = enrollments.where(F.col("entry_date").isNotNull()).join(school_day_counts(days), [*TY, "school_id"])
    end = F.coalesce("exit_date", F.date_add("first_day", F.size("so_far") - 1))
    spans = spans.select(*STUDENT_SCHOOL, "first_day", "so_far", F.struct(F.col("entry_date").alias("start"), end.alias("end")).alias("span"))
    grouped = spans.where("span.start <= span.end").groupBy(*STUDENT_SCHOOL).agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.any_value("first_day").alias("first_day"), F.any_value("so_far").alias("so_far"))

    def until(date: Column) -> Column:
        """School days up to a date."""
        place = F.least(F.datediff(date, F.col("first_day")) + 1, F.size("so_far"))
        return F.when(place > 0, F.get("so_far", place - 1)).otherwise(0)

    def add(total: Column, span: Column) -> Column:
        # Days up to ``covered`` are counted already by the spans before, which start no later.
        start = F.greatest(span["start"], F.date_add(total["covered"], 1))
        more = F.when(span["end"] >= start, until(span["end"]) - until(F.date_sub(start, 1))).otherwise(0)
        return F.struct(F.greatest(total["covered"], span["end"]).alias("covered"), (total["days"] + more).alias("days"))

    none = F.struct(F.lit(None).cast("date").alias("covered"), F.lit(0).alias("days"))
    return grouped.withColumn("days_enrolled", F.aggregate("spans", none, add)["days"].cast("long")).where("days_enrolled > 0")


def rates_from_spans(enrollments: DataFrame, days: DataFrame, classified_events: DataFrame) -> DataFrame:
    """:func:`attendance_rates` without daily rows: counted school days, less what the events of enrolled days weigh."""
    spans = enrolled_spans(enrollments, days)
    school_day = days.where("is_school_day").select(*TY, "school_id", "date").distinct()
    absences = classified_events.where(F.col("is_absent") != 0).select(
        *STUDENT_SCHOOL, F.col("event_date").alias("date"), "is_absent", "excusal_status", "code")
    # The heaviest event of each day counts (ties: smallest code, none last). Events without weight change no sum.
    order = F.struct(-F.col("is_absent"), F.col("code").isNull(), F.col("code"))
    per_day = absences.groupBy(*STUDENT_SCHOOL, "date").agg(F.min_by(F.struct("is_absent", "excusal_status"), order).alias("event"))
    per_day = per_day.join(school_day, [*TY, "school_id", "date"], "left_semi").join(spans.select(*STUDENT_SCHOOL, "spans"), STUDENT_SCHOOL)
    inside = per_day.where(F.exists("spans", lambda s: F.col("date").between(s["start"], s["end"])))
    absent, excusal = F.col("event.is_absent"), F.col("event.excusal_status")
    sums = inside.groupBy(*STUDENT_SCHOOL).agg(
        F.sum(absent).alias("a"), F.sum(F.when(excusal == "Excused", absent)).alias("e"), F.sum(F.when(excusal == "Unexcused", absent)).alias("u"))
    zero = F.lit(0).cast("decimal(9,4)")
    return _rates(spans.select(*STUDENT_SCHOOL, "days_enrolled").join(sums, STUDENT_SCHOOL, "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("a", "e", "u")}))


def is_chronic(params: RuleParams = DEFAULT_PARAMS) -> Column:
    """Rate at or below the threshold with at least the minimum days."""
    return (F.col("days_enrolled") >= params.chronic_min_days) & (F.col("attendance_rate") <= params.chronic_threshold)


def chronic_absence(rates: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """Chronic flag: rate at or below the threshold with at least the minimum days."""
    return rates.select(
        *STUDENT_SCHOOL, "days_enrolled", "attendance_rate",
        (F.col("days_enrolled") >= params.chronic_min_days).alias("is_eligible"),
        is_chronic(params).alias("is_chronic"),
    )


def band_metric(df: DataFrame, thresholds: DataFrame, value_col: str, metric: str = "absentee_category") -> DataFrame:
    """Level, label and colour of a value by range: lower bound exclusive, upper inclusive.

    The thresholds are a rule table of a handful of rows, broadcast into a
    range join; a value outside every band keeps null level columns.
    """
    t = (
        thresholds.where(F.col("metric_name") == metric).select(
            F.col("threshold_lower").cast("double").alias("_lo"),
            F.col("threshold_upper").cast("double").alias("_hi"),
            "level_numeric", "level_label", "level_color",
        )
    )
    cond = (df[value_col] > t["_lo"]) & (df[value_col] <= t["_hi"])
    return df.join(t, cond, "left").drop("_lo", "_hi")


def cumulative_attendance(daily: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """Rate and chronic flag as of each enrolled day, by a running window per student-school."""
    w = Window.partitionBy(*STUDENT_SCHOOL).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = daily.select(
        *STUDENT_SCHOOL, "date",
        F.count("*").over(w).alias("days_to_date"),
        F.sum("is_absent").over(w).cast("decimal(18,4)").alias("absent_to_date"),
    )
    rate = F.lit(100.0) * (F.col("days_to_date") - F.col("absent_to_date")).cast("double") / F.col("days_to_date")
    return d.withColumn("rate_to_date", rate).withColumn(
        "is_chronic_to_date",
        (F.col("rate_to_date") <= params.chronic_threshold) & (F.col("days_to_date") >= params.chronic_min_days),
    ).withColumn("days_to_date", F.col("days_to_date").cast("bigint"))


def section_attendance(events: DataFrame, section_associations: DataFrame) -> DataFrame:
    """Section events with whether the student was assigned to the section that day."""
    a = section_associations.select(
        *TY, "student_unique_id", "section_identifier", "school_id",
        F.col("begin_date").alias("_b"), F.col("end_date").alias("_e"),
    )
    keys = [*TY, "student_unique_id", "section_identifier", "school_id"]
    cond = [events[k] == a[k] for k in keys] + [
        a["_b"] <= events["event_date"],
        a["_e"].isNull() | (a["_e"] >= events["event_date"]),
    ]
    joined = events.join(a, cond, "left").select(events["*"], a["_b"].isNotNull().alias("_hit"))
    other = [c for c in events.columns if c not in keys]
    # Grouping on the join keys (plus the event's own columns) reuses the join's partitioning.
    return joined.groupBy(*keys, *other).agg(F.bool_or("_hit").alias("in_section"))


def monthly_attendance(daily: DataFrame) -> DataFrame:
    """Enrolled days, days absent and attendance rate per school and calendar month.

    Grouped on the school and month, pre-aggregated map-side, so a school with a
    large share of all students is combined in every task before the shuffle.
    """
    month = F.trunc("date", "month")
    g = daily.groupBy(*TY, "school_id", month.alias("month")).agg(
        F.count("*").alias("days_enrolled"),
        F.count_distinct("student_unique_id").alias("students"),
        F.sum("is_absent").cast("decimal(18,4)").alias("days_absent"),
    )
    return g.withColumn(
        "attendance_rate",
        F.lit(100.0) * (F.col("days_enrolled") - F.col("days_absent")).cast("double") / F.col("days_enrolled"),
    )
