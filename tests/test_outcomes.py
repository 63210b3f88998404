from decimal import Decimal

from chalkline.operators import outcomes as O
from chalkline.plans.context import DEFAULT_RULE_TEXT
from chalkline.rules import rule_frame
from tests.helpers import rows_of

TY = ("t1", 2024)


def letters(spark):
    return rule_frame(spark, DEFAULT_RULE_TEXT["xwalk_letter_grades.csv"])


def grades(spark, rows):
    return spark.createDataFrame([(*TY, f"g{i}", s, l) for i, (s, l) in enumerate(rows)],
                                 "tenant_code string, api_year int, record_id string, student_unique_id string, "
                                 "letter_grade string")


def test_letter_case_and_spaces_and_special_grades(spark):
    g = O.score_letter_grades(grades(spark, [("s", " B+ "), ("s", "cr"), ("s", "NC"), ("s", "i"), ("s", "Z"),
                                             ("s", None)]), letters(spark))
    got = rows_of(g, ["letter_grade", "letter_key", "points", "exclude_from_gpa", "is_dorf"])
    assert (" B+ ", "b+", 3.3, False, False) in got
    assert ("cr", "cr", 0.0, True, False) in got
    assert ("NC", "nc", None, True, True) in got
    assert ("i", "i", 0.0, False, True) in got
    assert ("Z", "z", None, None, None) in got


def test_gpa_excludes_flags_not_points(spark):
    g = O.score_letter_grades(grades(spark, [
        ("a", "A"), ("a", "C"), ("a", "cr"), ("a", "i"),   # i counts as 0, cr is excluded
        ("b", "cr"), ("b", "p"),                           # only excluded grades
        ("c", "Q"),                                        # unmapped counts in graded only
    ]), letters(spark))
    got = {r.student_unique_id: (r.graded, r.gpa_grades, r.gpa, r.dorf_grades) for r in O.unweighted_gpa(g).collect()}
    assert got["a"] == (4, 3, 2.0, 1)
    assert got["b"] == (2, 0, None, 0)
    assert got["c"] == (1, 0, None, 0)


def actions(spark, rows):
    return spark.createDataFrame(
        [(*TY, f"r{i}", s, aid, inc, None, [(d,)]) for i, (s, aid, inc, d) in enumerate(rows)],
        "tenant_code string, api_year int, record_id string, student_unique_id string, action_id string, "
        "incident_id string, discipline_date date, disciplines array<struct<disciplineDescriptor:string>>")


ED = "uri://ed-fi.org/DisciplineDescriptor#"


def test_discipline_flags_severity_and_ties(spark):
    rules = rule_frame(spark, DEFAULT_RULE_TEXT["xwalk_discipline_actions.csv"])
    a = O.classify_discipline_actions(actions(spark, [
        ("s", "A1", "I1", ED + "Out of School Suspension"),
        ("s", "A2", "I1", ED + "In School Suspension"),
        ("s", "A3", "I2", ED + "Other"),
        ("s", "A4", "I2", ED + "Removal from Classroom"),
        ("s", "A5", None, "uri://state.example.org/DisciplineDescriptor#Expulsion"),   # other namespace
        ("s", "A6", "I3", ED + "Detention"),                                          # unmapped
    ]), rules)
    by = {r.action_id: r for r in a.collect()}
    assert (by["A1"].severity_order, by["A1"].is_oss, by["A1"].is_iss) == (201, True, False)
    assert by["A5"].severity_order is None and by["A5"].is_exp is None
    s = O.discipline_summary(a).collect()[0]
    assert (s.incidents, s.actions, s.oss_actions, s.iss_actions, s.exp_actions, s.minor_actions) == (3, 6, 1, 1, 0, 2)
    assert s.most_severe == "Out of School Suspension"
    worst = {r.incident_id: (r.action, r.actions) for r in O.most_severe_action(a).collect()}
    assert worst == {"I1": ("Out of School Suspension", 2), "I2": ("Other", 2), "I3": ("Detention", 1)}


def test_participants(spark):
    p = "uri://ed-fi.org/DisciplineIncidentParticipationCodeDescriptor#"
    b = spark.createDataFrame([
        (*TY, "s1", "I1", [(p + "Victim",), (p + "Witness",)]),
        (*TY, "s2", "I1", [(p + "Perpetrator",), (p + "Victim",)]),
        (*TY, "s3", "I1", []),
        (*TY, "s4", "I1", [(p + "victim",)]),
    ], "tenant_code string, api_year int, student_unique_id string, incident_id string, "
       "participation array<struct<disciplineIncidentParticipationCodeDescriptor:string>>")
    got = {r.student_unique_id: (tuple(r.codes), r.is_offender) for r in O.classify_participants(b).collect()}
    assert got == {"s1": (("Victim", "Witness"), False), "s2": (("Perpetrator", "Victim"), True),
                   "s3": ((), True), "s4": (("victim",), True)}


def test_points_are_exact_decimals(spark):
    g = O.score_letter_grades(grades(spark, [("s", "b-")]), letters(spark)).collect()[0]
    assert g.points == Decimal("2.7000")
