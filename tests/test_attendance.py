from datetime import date, timedelta

from pyspark.sql import functions as F

from chalkline.operators import attendance as A
from chalkline.plans.context import DEFAULT_RULE_TEXT
from chalkline.rules import rule_frame
from tests.helpers import rows_of

TY = ("t1", 2024)


def school_day_rows(spark, n_days, start=date(2023, 9, 4), school=1):
    rows = [(*TY, "cal", school, start + timedelta(days=i), True, 1) for i in range(n_days)]
    return spark.createDataFrame(rows, "tenant_code string, api_year int, calendar_code string, school_id bigint, "
                                       "date date, is_school_day boolean, events int")


def enrollments(spark, rows):
    return spark.createDataFrame(
        [(*TY, s, sc, e, x) for s, sc, e, x in rows],
        "tenant_code string, api_year int, student_unique_id string, school_id bigint, entry_date date, exit_date date",
    )


def events(spark, spark_rows):
    df = spark.createDataFrame(
        [(*TY, f"r{i}", s, sc, d, desc) for i, (s, sc, d, desc) in enumerate(spark_rows)],
        "tenant_code string, api_year int, record_id string, student_unique_id string, school_id bigint, "
        "event_date date, descriptor string",
    )
    return A.classify_events(df, rule_frame(spark, DEFAULT_RULE_TEXT["xwalk_attendance_events.csv"]))


ED = "uri://ed-fi.org/AttendanceEventCategoryDescriptor#"
START = date(2023, 9, 4)


def rates_for(spark, n_days, absences, enr=None):
    days = school_day_rows(spark, n_days)
    enr = enrollments(spark, enr or [("s1", 1, START, None)])
    evs = events(spark, [("s1", 1, START + timedelta(days=i), ED + code) for i, code in absences])
    if not absences:
        evs = evs.limit(0)
    daily = A.daily_attendance(A.enrolled_school_days(enr, days), evs)
    return A.chronic_absence(A.attendance_rates(daily))


def test_rates_at_band_edges(spark):
    cases = {0: 20, 80: 4, 90: 2, 95: 1, 100: 0}
    bands = rule_frame(spark, DEFAULT_RULE_TEXT["absentee_categories.csv"])
    for rate, absent_days in cases.items():
        r = rates_for(spark, 20, [(i, "Unexcused Absence") for i in range(absent_days)])
        row = A.band_metric(r, bands, "attendance_rate").collect()[0]
        assert row.attendance_rate == rate
        expected = {0: 4, 80: 4, 90: 3, 95: 2, 100: 1}[rate]
        assert row.level_numeric == expected
        assert row.is_chronic == (rate <= 90)


def test_minimum_days(spark):
    r19 = rates_for(spark, 19, [(i, "Excused Absence") for i in range(5)]).collect()[0]
    r20 = rates_for(spark, 20, [(i, "Excused Absence") for i in range(5)]).collect()[0]
    assert (r19.days_enrolled, r19.is_eligible, r19.is_chronic) == (19, False, False)
    assert (r20.days_enrolled, r20.is_eligible, r20.is_chronic) == (20, True, True)


def test_two_events_one_day_highest_weight_wins(spark):
    days = school_day_rows(spark, 5)
    enr = enrollments(spark, [("s1", 1, START, None)])
    evs = events(spark, [("s1", 1, START, ED + "Tardy"), ("s1", 1, START, ED + "Excused Absence"),
                         ("s1", 1, START + timedelta(days=1), ED + "Tardy"),
                         ("s1", 1, START + timedelta(days=1), ED + "Early departure"),
                         ("s1", 1, START + timedelta(days=1), None)])  # an event without a code comes last
    daily = A.daily_attendance(A.enrolled_school_days(enr, days), evs)
    got = rows_of(daily.where(F.col("date") <= START + timedelta(days=1)), ["date", "code", "is_absent", "excusal_status"])
    assert got == [(START, "Excused Absence", 1.0, "Excused"), (START + timedelta(days=1), "Early departure", 0.0, None)]
    r = A.attendance_rates(daily).collect()[0]
    assert (r.days_enrolled, float(r.days_absent), float(r.days_excused), float(r.days_unexcused)) == (5, 1.0, 1.0, 0.0)


def test_enrollment_spans(spark):
    days = school_day_rows(spark, 10)
    enr = enrollments(spark, [
        ("over", 1, START, START + timedelta(days=5)), ("over", 1, START + timedelta(days=3), None),  # overlap
        ("open", 1, START + timedelta(days=8), None),                                               # open exit
        ("rev", 1, START + timedelta(days=5), START + timedelta(days=2)),                           # reversed
        ("edge", 1, START + timedelta(days=2), START + timedelta(days=2)),                          # one day
    ])
    d = A.enrolled_school_days(enr, days)
    counts = dict(rows_of(d.groupBy("student_unique_id").count()))
    assert counts == {"over": 10, "open": 2, "edge": 1}


def test_absence_on_holiday_and_unmapped_codes(spark):
    days = school_day_rows(spark, 3)
    enr = enrollments(spark, [("s1", 1, START, None)])
    evs = events(spark, [
        ("s1", 1, START + timedelta(days=10), ED + "Unexcused Absence"),                 # not a school day
        ("s1", 1, START, "uri://state.example.org/AttendanceEventCategoryDescriptor#Unexcused Absence"),
    ])
    daily = A.daily_attendance(A.enrolled_school_days(enr, days), evs)
    got = rows_of(daily, ["date", "code", "is_absent"])
    assert got[0] == (START, "Unexcused Absence", 0.0)
    assert len(got) == 3
    assert rows_of(evs, ["mapped"]) == [(False,), (True,)]


def test_school_day_rules(spark):
    cal = spark.createDataFrame([
        (*TY, "c", 1, date(2023, 9, 4), "r1", [("uri://ed-fi.org/CalendarEventDescriptor#Holiday",),
                                               ("uri://ed-fi.org/CalendarEventDescriptor#Instructional day",)]),
        (*TY, "c", 1, date(2023, 9, 5), "r2", [("uri://ed-fi.org/CalendarEventDescriptor#Holiday",)]),
        (*TY, "c", 1, date(2023, 9, 6), "r3", [("uri://other.org/CalendarEventDescriptor#Instructional day",)]),
        (*TY, "c", 1, date(2023, 9, 7), "r4", []),
        (*TY, "c", 1, date(2023, 9, 5), "r5", [("uri://ed-fi.org/CalendarEventDescriptor#Make-up day",)]),
    ], "tenant_code string, api_year int, calendar_code string, school_id bigint, date date, record_id string, "
       "events array<struct<calendarEventDescriptor:string>>")
    d = A.school_days(cal, rule_frame(spark, DEFAULT_RULE_TEXT["xwalk_calendar_events.csv"]))
    assert rows_of(d, ["date", "is_school_day", "events"]) == [
        (date(2023, 9, 4), True, 2), (date(2023, 9, 5), True, 2), (date(2023, 9, 6), False, 1), (date(2023, 9, 7), False, 0)
    ]


def test_cumulative_matches_final_rate(spark):
    days = school_day_rows(spark, 25)
    enr = enrollments(spark, [("s1", 1, START, None)])
    evs = events(spark, [("s1", 1, START + timedelta(days=i), ED + "Unexcused Absence") for i in (1, 3, 20)])
    daily = A.daily_attendance(A.enrolled_school_days(enr, days), evs)
    last = A.cumulative_attendance(daily).orderBy(F.desc("date")).first()
    final = A.chronic_absence(A.attendance_rates(daily)).first()
    assert last.days_to_date == final.days_enrolled and abs(last.rate_to_date - final.attendance_rate) < 1e-9
    assert last.is_chronic_to_date == final.is_chronic


def test_monthly_attendance_matches_daily_rows(spark):
    days = school_day_rows(spark, 40, start=date(2023, 9, 20))
    enr = enrollments(spark, [("s1", 1, date(2023, 9, 20), None), ("s2", 1, date(2023, 10, 5), None)])
    evs = events(spark, [("s1", 1, date(2023, 9, 21), ED + "Unexcused Absence"),
                         ("s2", 1, date(2023, 10, 6), ED + "Excused Absence")])
    daily = A.daily_attendance(A.enrolled_school_days(enr, days), evs)
    want = {}
    for r in daily.collect():
        k = r.date.replace(day=1)
        n, a, st = want.get(k, (0, 0.0, set()))
        want[k] = (n + 1, a + float(r.is_absent), st | {r.student_unique_id})
    got = {r.month: (r.days_enrolled, float(r.days_absent), r.students) for r in A.monthly_attendance(daily).collect()}
    assert got == {k: (n, a, len(st)) for k, (n, a, st) in want.items()}


def test_enrollment_without_entry_date_has_no_days(spark):
    days = school_day_rows(spark, 3)
    enr = enrollments(spark, [("s1", 1, None, None), ("s2", 1, START, None)])
    assert rows_of(A.enrolled_school_days(enr, days), ["student_unique_id"]) == [("s2",)] * 3


def test_event_without_descriptor_is_no_school_day(spark):
    dates = spark.createDataFrame(
        [(*TY, "cal", 1, START, [(None,)])],
        "tenant_code string, api_year int, calendar_code string, school_id bigint, date date, "
        "events array<struct<calendarEventDescriptor:string>>")
    rules = rule_frame(spark, DEFAULT_RULE_TEXT["xwalk_calendar_events.csv"])
    assert rows_of(A.school_days(dates, rules), ["is_school_day", "events"]) == [(False, 1)]
