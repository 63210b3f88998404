"""Every stage of the corpus pipeline on odd rows, made up for the tests: repeated and missing ids, nulls, and columns of any name."""

import os
import weakref

import pytest

import corpus_pipeline as cp
from chalkline.llm import bpe, shingles

SAME = " ".join(f"w{i}" for i in range(60))
NEAR = SAME.replace("w59", "other")
ROWS = [
    (1, SAME, "a"), (1, "an unrelated text under the same id", "a"), (2, SAME.upper(), "b"), (3, NEAR, None), (3, None, None), (None, "", "b"),
    (None, "a text without an id", None), (4, "repeated row", "b"), (4, "repeated row", "b"),
]
# Names that the operators use for their own results.
EXTRA = ["score", "own_score", "kept_text", "kept_id", "row", "key", "times", "mixed_id", "name", "keep_id", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(*r, *[f"{i}{c}" for c in EXTRA]) for i, r in enumerate(ROWS)], schema)


def texts(df):
    return sorted(r.text or "" for r in df.collect())


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES[1:4]])
def test_columns_stay_and_empty_tables_stay_empty(spark, docs, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.where("false"), "").count() == 0


def test_toxic_documents_go_and_others_stay(spark, docs, data_root):
    found = cp.drop_toxic(spark, docs, data_root)
    assert found.columns == docs.columns and texts(found) == texts(docs)
    assert cp.drop_toxic(spark, docs.where("false"), data_root).count() == 0
    stored = spark.read.parquet(f"{data_root}/documents.parquet").join(
        spark.read.parquet(f"{data_root}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    kept = {r.toxic: r["count"] for r in cp.drop_toxic(spark, stored, data_root).groupBy("toxic").count().collect()}
    whole = {r.toxic: r["count"] for r in stored.groupBy("toxic").count().collect()}
    assert kept[0] >= 0.97 * whole[0] and kept.get(1, 0) <= 0.3 * whole[1]


def test_one_of_equal_texts_stays(spark, docs):
    found = texts(cp.drop_copies(spark, docs, ""))
    assert sorted(t.lower() for t in found) == sorted({(t or "").lower() for _, t, _ in ROWS})


def test_one_of_similar_texts_stays_whatever_shares_its_id(spark, docs):
    found = texts(cp.drop_near_copies(spark, docs, ""))
    assert sum(t.lower().startswith("w0 w1") for t in found) == 1
    assert {"an unrelated text under the same id", "a text without an id", ""} <= set(found)


def test_mix_takes_each_row_for_itself(spark, docs):
    words = {s: sum(len(t.split()) for _, t, o in ROWS if o == s and t) for s in ("a", "b", None)}
    taken = {s: sum(len(t.split()) for t in texts(cp.mix(spark, docs, "").where(f"source <=> {repr(s) if s else 'NULL'}"))) for s in words}
    assert taken["a"] > 0 and all(taken[s] <= 3 * words[s] for s in words)


def test_every_row_is_encoded(spark, docs):
    found = cp.encode(spark, docs, "").collect()
    assert len(found) == len(ROWS) and sum(r.n_tokens == 0 for r in found) == 2
    assert cp.encode(spark, docs.where("false"), "").count() == 0


def test_few_copies_are_dropped_without_moving_texts(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', greatest(id, 1)) AS text", "'a' AS source")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4000")
    try:
        found = cp.drop_copies(spark, docs, "")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 2999
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("step", [shingles._sign, shingles._check, shingles._compare(True)])
def test_steps_free_what_earlier_ones_left_in_a_python_worker(monkeypatch, step):
    monkeypatch.setattr(bpe.SparkFiles, "get", lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name))
    left = weakref.ref(bpe._shared(bpe.RANK_FILE))
    assert left() is bpe._shared(bpe.RANK_FILE)  # tasks of one step share it
    list(step(iter([])))
    assert left() is None
