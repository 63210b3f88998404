import os

from pyspark.sql import functions as F

from chalkline.operators.current import current_records
from chalkline.sinks import log
from chalkline.sinks.landing import land_json, read_landed
from chalkline.sinks.raw import append_files
from chalkline.streaming import state
from chalkline.streaming.landing import start_raw_stream
from chalkline.streaming.state import (
    current_from_state, merge_state, pull_state, read_latest_state, start_current_state,
)
from tests.helpers import env_row, envelope, rows_of

NAME = "studentSchoolAttendanceEvents"


def doc(i, code):
    return {"id": i, "code": code}


def batches(spark):
    """Pulls and tombstones in three arrival batches, with a late old version in the last one."""
    recs = [
        [env_row(NAME, doc("A", "a2"), pulled="2023-09-05 02:00:00", file="f2"),
         env_row(NAME, doc("B", "b1"), pulled="2023-09-01 02:00:00", file="f1")],
        [env_row(NAME, doc("C", "c1"), pulled="2023-09-02 02:00:00", file="f3"),
         env_row(NAME, doc("B", "b1"), pulled="2023-09-01 02:00:00", file="f1")],          # replayed file
        [env_row(NAME, doc("A", "a1"), pulled="2023-09-01 02:00:00", file="f0"),          # late, older
         env_row(NAME, doc("C", "c0"), pulled="2023-08-01 02:00:00", file="f00"),         # late, before tombstone
         env_row(NAME, '{"id": "D", "code": "tr', pulled="2023-09-09 02:00:00", file="f9")],  # made-up broken text
    ]
    dels = [
        [],
        [env_row(NAME, {"id": "C"}, pulled="2023-09-03 02:00:00", file="d1")],
        [env_row(NAME, {"id": "B"}, pulled="2023-08-01 02:00:00", file="d0")],            # older than B's pull
    ]
    return [envelope(spark, b) for b in recs], [envelope(spark, b) for b in dels]


def expected(spark, recs, dels):
    from functools import reduce

    r = reduce(lambda a, b: a.unionByName(b), recs)
    d = reduce(lambda a, b: a.unionByName(b), dels)
    cur = current_records(r, d, keep_text=True)
    return rows_of(cur, ["tenant_code", "api_year", "name", "record_id", "pull_timestamp", "v"])


def test_merge_in_batches_equals_full_rebuild_and_is_idempotent(spark):
    recs, dels = batches(spark)
    merged = pull_state(recs[0], dels[0])
    for r, d in zip(recs[1:], dels[1:]):
        merged = merge_state(merged, r, d)
    again = merge_state(merged, recs[2], dels[2])
    cols = ["tenant_code", "api_year", "name", "record_id", "pull_timestamp", "v"]
    want = expected(spark, recs, dels)
    assert rows_of(current_from_state(merged), cols) == want
    assert rows_of(current_from_state(again), cols) == want
    assert [r[3] for r in want] == ["A", "B"]


def test_stream_with_restarts_equals_batch(spark, scratch):
    recs, dels = batches(spark)
    rec_dir, del_dir = f"{scratch}/records", f"{scratch}/deletes"
    out, ck = f"{scratch}/state", f"{scratch}/ck"
    for i, (r, d) in enumerate(zip(recs, dels)):
        r.coalesce(1).write.mode("append").parquet(rec_dir)
        d.coalesce(1).write.mode("append").parquet(del_dir)
        # each arrival is processed by a fresh run that resumes from the checkpoint
        q = start_current_state(spark, rec_dir, del_dir, [NAME], out, ck, max_files_per_trigger=1)
        q.awaitTermination()
    cols = ["tenant_code", "api_year", "name", "record_id", "pull_timestamp", "v"]
    got = rows_of(current_from_state(read_latest_state(spark, out)), cols)
    assert got == expected(spark, recs, dels)


def test_log_writes_each_batch_once_and_folds(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    recs, dels = batches(spark)
    cols = ["tenant_code", "api_year", "name", "record_id", "pull_timestamp", "v"]
    sizes = []
    for r, d in [*zip(recs, dels), (recs[0], dels[0])]:  # the first batch comes again at the end
        state.merge_into(scratch, pull_state(r, d))
        sizes.append(len(log.live_segments(spark, scratch)))
    assert sizes == [1, 2, 1, 2]
    assert rows_of(current_from_state(read_latest_state(spark, scratch)), cols) == expected(spark, recs, dels)
    newest = log.live_segments(spark, scratch)[-1]
    assert spark.read.parquet(f"{scratch}/segments/{newest}").count() == 2  # the batch's own keys


def test_files_are_compared_with_themselves_only(spark, scratch):
    def load(*rows):
        append_files(envelope(spark, [env_row(NAME, doc(f, n), file=f, row=n) for f, n in rows]), f"{scratch}/raw", f"{scratch}/files", ["tenant_code", "api_year"])
        return rows_of(spark.read.parquet(f"{scratch}/raw"), ["filename", "file_row_number"])

    assert load(("a", 1), ("a", 2)) == [("a", 1), ("a", 2)]
    assert load(("a", 1), ("a", 3), ("b", 1)) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    # A batch that stopped after the manifest was written, and comes again.
    spark.createDataFrame([("c",)], "filename string").write.mode("append").parquet(f"{scratch}/files")
    assert ("c", 1) in load(("c", 1)) and load(("c", 1)).count(("c", 1)) == 1


def test_raw_stream_loads_each_row_once(spark, scratch):
    recs, _ = batches(spark)
    src, target, ck = f"{scratch}/landed", f"{scratch}/raw", f"{scratch}/ck"
    for r in recs:
        r.coalesce(1).write.mode("append").parquet(src)
        start_raw_stream(spark, src, target, ck, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new adds nothing
    start_raw_stream(spark, src, target, ck).awaitTermination()
    stored = spark.read.parquet(target)
    keys = stored.select("filename", "file_row_number")
    assert keys.count() == keys.distinct().count()
    from functools import reduce

    batch = reduce(lambda a, b: a.unionByName(b), recs).dropDuplicates(["filename", "file_row_number"])
    assert rows_of(stored, ["filename", "file_row_number", "v"]) == rows_of(batch, ["filename", "file_row_number", "v"])


def test_landing_round_trip(spark, scratch):
    rows = [
        env_row("grades", {"id": "1", "name": "Zoë d'Arc"}, row=1),
        env_row("grades", {"id": "1", "name": "Zoë d'Arc"}, row=1),          # repeated row
        env_row("grades", '{"id": "2", "note": "日本語 ✓"}', row=2),
        env_row("grades", '{"id": "3", "cut": "tr', row=3),                  # made-up truncated text
        env_row("grades", '{"id": "5",\r\n "path": "a\\\\b\\n"}\n', row=4),            # line breaks between values
        env_row("grades", '"made-up text, no object"', row=5),
        env_row("courses", {"id": "4"}, tenant="t2", row=1),
    ] + [env_row("grades", {"id": f"n{i}"}, row=10 + i) for i in range(7)]
    src = envelope(spark, rows)
    land_json(src, f"{scratch}/landing", max_records_per_file=3)
    back = read_landed(spark, f"{scratch}/landing")
    assert rows_of(back, ["tenant_code", "api_year", "name", "v"]) == rows_of(src, ["tenant_code", "api_year", "name", "v"])
    keys = back.select("filename", "file_row_number")
    assert keys.count() == keys.distinct().count()
    per_file = back.groupBy("filename").agg(F.max("file_row_number").alias("m"), F.count("*").alias("n"))
    assert all(r.m == r.n and r.n <= 3 for r in per_file.collect())
    assert all("tenant_code=" in r.filename and "api_year=" in r.filename for r in back.collect())


def test_landed_files_are_read_in_blocks(spark, scratch):
    texts = ["\ufeff{\"id\": \"first\"}", "", *[f'{{"id": "{i}", "note": "{"é" * (i % 50)}"}}' for i in range(3000)], "carriage\rreturn", ""]
    land_json(envelope(spark, [env_row("grades", t, row=i) for i, t in enumerate(texts)]).coalesce(1), f"{scratch}/landing")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        back = read_landed(spark, f"{scratch}/landing")
        blocks = spark.read.text(f"{scratch}/landing").rdd.getNumPartitions()
        got = [r.v for r in back.orderBy("file_row_number").collect()]
        numbers = [r.file_row_number for r in back.orderBy("file_row_number").collect()]
    finally:
        spark.conf.set(size, before)
    assert blocks > 4 and got == texts and numbers == list(range(1, len(texts) + 1))
    # No row ever holds more than one line.
    assert "Generate" not in back._jdf.queryExecution().executedPlan().toString()
