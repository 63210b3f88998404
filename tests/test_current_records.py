from chalkline.operators.current import current_records, latest_versions, tombstones
from tests.helpers import env_row, envelope, rows_of

NAME = "studentSchoolAttendanceEvents"
FIELDS = {"code": ("$.code", "string")}


def doc(i, code):
    return {"id": i, "code": code}


def test_update_delete_recreate_replay(spark):
    recs = envelope(spark, [
        env_row(NAME, doc("A", "v1"), pulled="2023-09-01 02:00:00"),
        env_row(NAME, doc("A", "v2"), pulled="2023-09-05 02:00:00"),            # update
        env_row(NAME, doc("B", "b1"), pulled="2023-09-01 02:00:00"),            # deleted later
        env_row(NAME, doc("C", "c1"), pulled="2023-09-01 02:00:00"),            # deleted, then pulled again
        env_row(NAME, doc("C", "c2"), pulled="2023-10-01 02:00:00"),
        env_row(NAME, doc("D", "d1"), pulled="2023-09-01 02:00:00", row=2),     # file landed twice
        env_row(NAME, doc("D", "d1"), pulled="2023-09-01 02:00:00", row=2),
        env_row(NAME, doc("a", "lower"), pulled="2023-09-01 02:00:00", row=3),  # id case matters
        env_row(NAME, doc("A", "other tenant"), tenant="t2"),                   # same id, other tenant
        env_row(NAME, '{"id": "E", "code": "trunc', pulled="2023-12-01 02:00:00"),  # made-up truncated text
        env_row(NAME, doc("E", "e1"), pulled="2023-09-01 02:00:00", row=4),
        env_row(NAME, None, pulled="2023-12-01 02:00:00", row=5),
    ])
    dels = envelope(spark, [
        env_row(NAME, {"id": "B", "changeVersion": 5}, pulled="2023-09-10 02:00:00"),
        env_row(NAME, {"id": "B", "changeVersion": 5}, pulled="2023-09-10 02:00:00"),  # repeated tombstone
        env_row(NAME, {"id": "C", "changeVersion": 6}, pulled="2023-09-10 02:00:00"),
        env_row(NAME, {"id": "Z", "changeVersion": 7}, pulled="2023-09-10 02:00:00"),  # never pulled
        env_row(NAME, {"id": "A", "changeVersion": 8}, pulled="2023-09-03 02:00:00"),  # older than A's update
    ])
    cur = current_records(recs, dels, FIELDS)
    got = rows_of(cur, ["tenant_code", "record_id", "code"])
    assert got == sorted([
        ("t1", "A", "v2"), ("t1", "C", "c2"), ("t1", "D", "d1"), ("t1", "E", "e1"),
        ("t1", "a", "lower"), ("t2", "A", "other tenant"),
    ], key=repr)


def test_tombstone_at_same_time_deletes(spark):
    recs = envelope(spark, [env_row(NAME, doc("A", "v1"), pulled="2023-09-01 02:00:00")])
    dels = envelope(spark, [env_row(NAME, {"id": "A"}, pulled="2023-09-01 02:00:00")])
    assert current_records(recs, dels, FIELDS).count() == 0


def test_late_old_version_never_wins(spark):
    recs = envelope(spark, [
        env_row(NAME, doc("A", "new"), pulled="2023-10-01 02:00:00", file="f2"),
        env_row(NAME, doc("A", "old"), pulled="2023-09-01 02:00:00", file="f9"),
    ])
    dels = envelope(spark, [])
    assert rows_of(current_records(recs, dels, FIELDS), ["code"]) == [("new",)]


def test_ties_break_by_file_then_row(spark):
    recs = envelope(spark, [
        env_row(NAME, doc("A", "f1r9"), file="f1", row=9),
        env_row(NAME, doc("A", "f2r1"), file="f2", row=1),
        env_row(NAME, doc("B", "r1"), file="f3", row=1),
        env_row(NAME, doc("B", "r2"), file="f3", row=2),
    ])
    got = rows_of(latest_versions(recs, FIELDS, count_versions=True), ["record_id", "code", "versions", "changed"])
    assert got == [("A", "f2r1", 2, True), ("B", "r2", 2, True)]


def test_empty_inputs(spark):
    empty = envelope(spark, [])
    assert current_records(empty, empty, FIELDS).count() == 0
    assert tombstones(empty).count() == 0
