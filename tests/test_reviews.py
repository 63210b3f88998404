"""Changes over time, references between records and student risks, on rows worked out by hand."""

from datetime import datetime

import pytest

from chalkline.operators.current import current_records
from chalkline.operators.history import record_history
from chalkline.operators.references import references, unresolved
from tests.helpers import env_row, envelope, rows_of


def day(n):
    return f"2023-09-{n:02d} 02:00:00"


def at(n):
    return datetime.fromisoformat(day(n))


def test_history_has_one_row_per_stretch_of_equal_documents(spark):
    a, b = {"id": "A", "x": 1}, {"id": "A", "x": 2}
    pulls = [env_row("grades", d, pulled=day(n)) for n, d in ((1, a), (2, a), (3, b), (3, b), (6, b), (8, a))]
    pulls += [env_row("grades", "made-up broken text", pulled=day(4)), env_row("grades", {"id": "B"}, pulled=day(5))]
    ends = [env_row("grades", {"id": "A"}, pulled=day(5)), env_row("grades", {"id": "B"}, pulled=day(5))]
    got = rows_of(record_history(envelope(spark, pulls), envelope(spark, ends)), ["record_id", "valid_from", "valid_to", "v"])
    one, two = '{"id": "A", "x": 1}', '{"id": "A", "x": 2}'
    # B came and went at the same moment, so it never was.
    assert got == sorted([("A", at(1), at(3), one), ("A", at(3), at(5), two), ("A", at(6), at(8), two), ("A", at(8), None, one)], key=repr)


def test_reference_needs_one_record_with_all_its_values(spark):
    section = {"sectionIdentifier": "S1", "courseOfferingReference": {"schoolId": 1, "sessionName": "Fall"}, "locationReference": {"schoolId": 2}}
    rows = [
        env_row("sections", {"id": "s1", **section}),
        env_row("sections", {"id": "s2", "sectionIdentifier": "S2", "courseOfferingReference": {"schoolId": 3, "sessionName": "Fall"}}),
        *[env_row("grades", {"id": f"g{i}", "sectionReference": ref}) for i, ref in enumerate([
            {"sectionIdentifier": "S1", "schoolId": 1, "link": {"rel": "x"}},  # the link is not compared
            {"sectionIdentifier": "S1", "schoolId": 2},
            {"sectionIdentifier": "S1", "schoolId": 3},  # each value exists, but not in one section
            {"sectionIdentifier": "s1", "schoolId": 1},
            {"sectionIdentifier": "S1", "schoolId": None},
            {},
        ])],
        env_row("grades", {"id": "g9", "sectionReference": "no object"}),
        env_row("grades", {"id": "g8", "sectionReference": {"sectionIdentifier": "S1"}}, tenant="t2"),
    ]
    current = current_records(envelope(spark, rows), envelope(spark, []), keep_text=True)
    found = references(current)
    assert found.where("name = 'grades'").count() == 7
    missing = unresolved(found, current).where("name = 'grades'")
    assert [r[0] for r in rows_of(missing, ["record_id"])] == ["g2", "g3", "g4", "g5", "g8"]


def test_definitions_are_not_dealt_out_by_kind_of_record(spark):
    """Else one task would hold all records of the largest resource."""
    current = current_records(
        envelope(spark, [env_row("students", {"id": "s", "studentUniqueId": "1"}), env_row("grades", {"id": "g", "studentReference": {"studentUniqueId": "1"}})]),
        envelope(spark, []), keep_text=True)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        missing = unresolved(references(current), current)
        plan = missing._jdf.queryExecution().executedPlan().toString()
        assert missing.count() == 0
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(tenant_code" in plan and "hashpartitioning(name#" not in plan
