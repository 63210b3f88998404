"""Reports per subgroup and the student dimension, against the tables they bring together."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from chalkline.operators.students import per_subgroup
from chalkline.plans import attendance, outcomes, students
from tests.helpers import envelope, rows_of

STUDENT = ["tenant_code", "api_year", "student_unique_id"]


def test_each_category_is_grouped_by_itself(spark):
    rows = [("t", 2024, "a", "all_students", "F", "Ninth grade", None, "x", 1), ("t", 2024, "b", "all_students", "M", "Ninth grade", "r", "x", 2),
            ("t", 2025, "a", "all_students", None, None, None, None, 4)]
    df = spark.createDataFrame(rows, "tenant_code string, api_year int, student_unique_id string, all_students string, gender string, "
                                     "grade_level string, race_ethnicity string, lep_code string, n int")
    got = rows_of(per_subgroup(df, total=F.sum("n")).where("api_year = 2024"), ["subgroup_category", "subgroup_value", "total"])
    assert got == sorted([("all_students", "all_students", 3), ("gender", "F", 1), ("gender", "M", 2), ("grade_level", "Ninth grade", 3),
                          ("race_ethnicity", None, 1), ("race_ethnicity", "r", 2), ("lep_code", "x", 3)], key=repr)
    assert per_subgroup(df, total=F.sum("n")).where("api_year = 2025").count() == 5


@pytest.fixture(scope="module")
def groups(spark, data_root):
    found = defaultdict(set)
    for r in students.student_subgroups(spark, data_root).collect():
        found[r.tenant_code, r.api_year, r.subgroup_category, r.subgroup_value].add(r.student_unique_id)
    return found


def by_student(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.tenant_code, r.api_year, r.student_unique_id].append(r)
    return found


def report(df, *figures):
    return {tuple(r)[:4]: tuple(r[f] for f in figures) for r in df.collect()}


def test_chronic_absence_by_subgroup(spark, data_root, groups):
    rows = by_student(attendance.chronic_absence(spark, data_root).where("is_eligible"))
    want = {}
    for g, ids in groups.items():
        own = [rows[(*g[:2], i)] for i in ids if (*g[:2], i) in rows]
        if own:
            want[g] = len(own), sum(any(r.is_chronic for r in x) for x in own)
    assert report(students.chronic_absence_by_subgroup(spark, data_root), "students", "chronic") == want


def test_gpa_by_subgroup(spark, data_root, groups):
    rows = by_student(outcomes.unweighted_gpa(spark, data_root))
    want = {}
    for g, ids in groups.items():
        own = [rows[(*g[:2], i)][0] for i in ids if (*g[:2], i) in rows]
        if own:
            want[g] = len(own), sum(r.dorf_grades > 0 for r in own)
    assert report(outcomes.gpa_by_subgroup(spark, data_root), "students", "dorf_students") == want


def test_suspension_rate_by_subgroup(spark, data_root, groups):
    rows = by_student(outcomes.discipline_summary(spark, data_root))
    want = {g: (len(ids), sum(rows[(*g[:2], i)][0].oss_actions > 0 for i in ids if (*g[:2], i) in rows)) for g, ids in groups.items()}
    assert report(outcomes.suspension_rate_by_subgroup(spark, data_root), "students", "oss_students") == want


def test_student_dimension_agrees_with_subgroups(spark, data_root, groups):
    for r in students.dim_student(spark, data_root).collect():
        for c in ("gender", "lep_code", "grade_level", "race_ethnicity"):
            assert r[c] is None or r.student_unique_id in groups[r.tenant_code, r.api_year, c, r[c]]


def test_expulsions_and_grade_13_have_rules(spark):
    from chalkline.plans.context import DEFAULT_RULE_TEXT
    from chalkline.sources.crosswalk import rule_rows_from_text

    def rules(name):
        return rule_rows_from_text(DEFAULT_RULE_TEXT[name], name)

    expelled = {r["discipline_action"]: r["severity_order"] for r in rules("xwalk_discipline_actions.csv") if r["is_exp"]}
    assert expelled == {"Expulsion": 300, "Expulsion with Services": 301, "Expulsion under Guns Free School Act": 302,
                        "Expulsion under Guns Free School Act with Services": 303}
    names = {r["subgroup_value"]: r["subgroup_value_display_name"] for r in rules("xwalk_subgroup_value_display_names.csv")}
    assert names["Grade 13"] == "13"
