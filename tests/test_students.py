from datetime import date

from chalkline.operators import students as S
from tests.helpers import rows_of

TY = ("t1", 2024)
R = "uri://ed-fi.org/RaceDescriptor#"


def assoc(spark, rows):
    return spark.createDataFrame(
        [(*TY, s, h, [(R + x,) for x in races]) for s, h, races in rows],
        "tenant_code string, api_year int, student_unique_id string, is_hispanic boolean, "
        "races array<struct<raceDescriptor:string>>")


def test_race_ethnicity_precedence(spark):
    a = assoc(spark, [("none", False, []), ("one", False, ["White"]), ("two", None, ["White", "Asian"]),
                      ("hisp", True, ["White"]), ("dup", False, ["Asian", "Asian"]), ("hisp0", True, [])])
    got = {r.student_unique_id: (tuple(r.races), r.is_hispanic, r.race_ethnicity)
           for r in S.race_ethnicity(a).collect()}
    assert got["none"] == ((), False, "Unknown")
    assert got["one"] == (("White",), False, "White")
    assert got["two"] == (("Asian", "White"), None, "Multiple")
    assert got["hisp"][2] == "Latinx" and got["hisp0"][2] == "Latinx"
    assert got["dup"] == (("Asian",), False, "Asian")


def test_identifier_pivot_takes_greatest_and_keeps_spaces(spark):
    sys = "uri://ed-fi.org/StudentIdentificationSystemDescriptor#"
    df = spark.createDataFrame([(*TY, "s1", [(sys + "State", "SEA", "B1"), (sys + "State", "SEA", "A9"),
                                             (sys + "Local", "X", " L 1 ")])],
                               "tenant_code string, api_year int, student_unique_id string, identification_codes "
                               "array<struct<studentIdentificationSystemDescriptor:string,"
                               "assigningOrganizationIdentificationCode:string,identificationCode:string>>")
    rules = [{"id_system": "State", "id_name": "state_id"}, {"id_system": "Local", "id_name": "local_id"},
             {"id_system": "District", "id_name": "district_id"}]
    r = S.pivot_identifiers(df, ["tenant_code", "api_year", "student_unique_id"], "identification_codes",
                            "studentIdentificationSystemDescriptor", rules).collect()[0]
    assert (r.state_id, r.local_id, r.district_id) == ("B1", " L 1 ", None)


def test_special_ed_and_program_flags(spark):
    progs = spark.createDataFrame([
        ("t1", 2024, "s1", "Special Education", date(2023, 9, 1), None),
        ("t1", 2025, "s1", "Special Education", date(2024, 9, 1), date(2024, 10, 1)),
        ("t1", 2025, "s2", "Special Education", date(2025, 4, 1), None),
        ("t1", 2025, "s3", "Special Education", date(2022, 1, 1), date(2023, 1, 1)),
    ], "tenant_code string, api_year int, student_unique_id string, program_name string, begin_date date, end_date date")
    as_of = date(2025, 3, 1)
    from pyspark.sql import functions as F

    st = {(r.api_year, r.student_unique_id): (r.is_special_education_active, r.is_special_education_annual)
          for r in S.special_ed_status(progs, F.lit(as_of)).collect()}
    assert st == {(2024, "s1"): (True, True), (2025, "s1"): (False, True), (2025, "s2"): (False, True),
                  (2025, "s3"): (False, False)}
    rules = spark.createDataFrame([("Special Education", "special_ed", True, True, True)],
                                  "program_name string, indicator_name string, is_active boolean, is_annual boolean, "
                                  "is_ever boolean")
    flags = {(r.api_year, r.student_unique_id, r.flag): r.value
             for r in S.program_flags(progs, rules, F.lit(as_of)).collect()}
    assert flags[(2025, "s1", "special_ed_ever")] is True
    assert flags[(2025, "s1", "special_ed_active")] is False
    assert flags[(2025, "s2", "special_ed_ever")] is False


def test_contacts_later_pull_wins_ties_go_to_contacts(spark):
    from datetime import datetime

    c = spark.createDataFrame([
        ("t1", 2024, "C1", "parents", datetime(2024, 1, 1), "old", "r9"),
        ("t1", 2024, "C1", "contacts", datetime(2024, 2, 1), "new", "r1"),
        ("t1", 2024, "C2", "parents", datetime(2024, 3, 1), "p", "r9"),
        ("t1", 2024, "C2", "contacts", datetime(2024, 3, 1), "c", "r1"),
        ("t1", 2024, "C3", "contacts", datetime(2024, 3, 1), "second", "r2"),  # both pulled at once: the greater record id
        ("t1", 2024, "C3", "contacts", datetime(2024, 3, 1), "first", "r1"),
    ], "tenant_code string, api_year int, contact_unique_id string, name string, pull_timestamp timestamp, first_name string, record_id string")
    got = rows_of(S.pick_contacts(c), ["contact_unique_id", "name", "first_name"])
    assert got == [("C1", "contacts", "new"), ("C2", "contacts", "c"), ("C3", "contacts", "second")]
