"""Corpus operators against brute-force versions, on small documents made up for the tests."""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chalkline.llm import bpe, insults, licences, mixing, naming, nearest, shingles

ODD = [None, "", " \n ", "one", "One two", "a b c d", "A b c d", "x" * 9000, "é ß 日本 😀 don't  stop\x1c\x85", "word " * 5000]
DOCUMENTS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    """Texts with exact copies, near copies that chain, and a passage that unrelated ones share."""
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = r.choices(vocabulary, k=40)
    out = list(ODD)
    for _ in range(12):
        base = r.choices(vocabulary, k=r.randint(30, 120))
        out.append(" ".join(base))
        for _ in range(r.choice([0, 1, 6])):
            base = [r.choice(vocabulary) if r.random() < 0.015 else w for w in base]
            out.append(" ".join(base).upper() if r.random() < 0.3 else " ".join(base))
    return out + [" ".join(r.choices(vocabulary, k=80) + passage) for _ in range(60)]


def table(spark, texts):
    return spark.createDataFrame([(i * 3, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)], DOCUMENTS)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_components_equal_those_of_all_pairs(spark, texts):
    def grams(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [grams(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:  # the smallest label spreads along links until nothing changes
        before = list(parent)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if before == parent:
            break
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in shingles.link_documents(table(spark, texts)).collect()}
    assert {i: c for i, (c, _) in found.items()} == {3 * i: 3 * p for i, p in enumerate(parent)}
    assert all(found[3 * i][1] == len(s) for i, s in enumerate(sets))


def test_tree_walk_loses_no_similar_pair():
    r = np.random.default_rng(1)
    pool = [r.integers(0, 1 << 40, 200, dtype=np.uint64) for _ in range(12)]
    sets = [np.unique(np.append(r.choice(p, 170, replace=False), r.integers(0, 1 << 40, 12, dtype=np.uint64))) for p in pool for _ in range(10)]
    sets.sort(key=len)
    bits = np.array([np.frombuffer(shingles._signature(s)[1], np.uint64) for s in sets])
    size = np.array([len(s) for s in sets])
    tree = shingles.Tree(bits, size, size - np.bitwise_count(bits).sum(1, dtype=np.int64))
    found = set(zip(*(x.tolist() for x in shingles.walk(tree, tree)), strict=True))
    similar = {(i, j) for i in range(len(sets)) for j in range(len(sets)) if 7 * len(np.intersect1d(sets[i], sets[j])) >= 3 * (size[i] + size[j])}
    assert similar <= found and len(found) < len(sets) ** 2 / 2


def test_copies_are_found_by_naming_blocks(spark, texts):
    texts = [*texts, *texts[::4], "ab" * 20_000, "AB" * 20_000, "ab" * 19_999 + "ac"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(3 * i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in naming.find_copies(table(spark, texts)).collect()} == expected
    assert naming.find_copies(table(spark, texts).where("false")).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = naming.find_copies(spark.createDataFrame([(5, "a", "s")] * 3 + [(None, "a", "s")], DOCUMENTS)).collect()
    assert sum(r.kept for r in rows) == 1 and {r.keep_id for r in rows} == {5}


def test_mix_meets_targets_and_repeats_are_limited(spark):
    rows = [(i, "w " * (i % 9 + 1), s) for i, s in enumerate(["b"] * 300 + ["a"] * 2000 + [None] * 900)] + [(9999, None, "b")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    size = {s: sum(r.size for r in mixed if r.source == s) for s in ("a", "b", None)}
    target = {r.source: r.target for r in mixed}
    total = sum(size.values())
    # Weights 5, 2, 1: b would get a quarter, which is over three times its size; the excess goes 5 to 1.
    limit = min(3 * size["b"], total / 4)
    assert target["b"] == pytest.approx(limit) and target["a"] == pytest.approx((total - limit) * 5 / 6)
    for s in size:
        assert abs(sum(r.taken for r in mixed if r.source == s) - target[s]) <= 20
    assert all(r.taken == r.size * r.times and r.times <= 3 for r in mixed)
    assert mixing.mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_tokens_equal_those_of_another_library_and_decode_to_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    coder = bpe.ByteBpe.from_file(path)
    ranks = {t: i for i, t in coder.token_bytes.items()}
    other = tiktoken.Encoding("same", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.encode(table(spark, texts), path, offsets=True).collect()}
    for i, t in enumerate(texts):
        assert np.frombuffer(found[3 * i].ids, "<u4").tolist() == other.encode_ordinary(t or "")
        assert bytes(found[3 * i].decoded) == (t or "").encode()
        assert all((t or "")[a:b] for a, b in found[3 * i].offsets)


def test_nearest_vectors_equal_those_of_all_pairs(spark):
    r = np.random.default_rng(5)
    v = r.normal(size=(400, 8)).round(2)
    v[50:90] = v[50]  # ties
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1010, [1.0] * 7 + [float("nan")]), (1020, [None] * 8)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(v * 256).astype(int)
    expected = set()
    for q in range(0, 400, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected |= {(q, k, int(i), int(score[i])) for k, i in enumerate(best, 1)}
    assert {tuple(x) for x in found} == expected


def test_licences_match_in_other_spelling_and_with_other_owners(spark):
    known = {"X": ["X License\nCopyright (c) <year> <owner>\nYou may use this work; the organization favors it."], "Y": ["Released under the Y License."]}
    rows = [
        (1, "x LICENCE\n(C) 2019 Ann\n\nYou may use this work - the organisation favours it"), (2, "Text.\nReleased under the Y licence\nMore."),
        (3, "You may use this work"), (4, None), (5, "Released under the Y License.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_digests(spark, known)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [(1, 0, "X"), (2, 2, "Y"), (5, 0, "Y")]


def test_full_texts_of_long_licences_match_in_capitals_and_with_other_line_breaks(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    folder = Path(licences.__file__).parent / "licence_texts"
    rows = [(i, (folder / f"{x}.txt").read_text().upper().replace("\n", "\r\n\r\n")) for i, x in enumerate(names)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).where("line = 0").collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate(names))


def test_insults_are_learnt_and_known_again_with_other_letters(spark):
    r = random.Random(2)
    plain = ["".join(r.choices(["ta", "ri", "no", "ke", "su", "lo", "me"], k=r.randint(1, 4))) for _ in range(400)]
    # Insults made up for the test.
    rows = [(i, " ".join(r.choices(plain, k=30) + ([r.choice(["blaggard", "wuzzock"])] if i % 4 == 0 else [])), "s") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic")).where(~insults.held_out())
    machine = insults.learn(docs, labels)
    scored = insults.toxicity(docs, machine).where(insults.held_out()).collect()
    assert all((s.score >= insults.TOXIC_FROM) == (s.doc_id % 4 == 0) for s in scored)
    score = machine.score(machine.measure(["you bl-agg.ard", "w u z z o c k", "blagggard", "tari", ""]))
    assert (score[:3] > 0.5).all() and (score[3:] < 0.5).all()
    nothing = insults.learn(docs, labels.where("false"))
    assert insults.toxicity(docs, nothing).where("score >= 0.7").count() == 0


def test_an_insult_that_a_clean_document_quotes_is_still_learnt(spark):
    r = random.Random(4)
    plain = ["".join(r.choices(["ta", "ri", "no", "ke", "su", "lo", "me"], k=r.randint(1, 4))) for _ in range(400)]
    # Insults made up for the test. Document 1 is clean and quotes both.
    rows = [(i, " ".join(r.choices(plain, k=30) + ([r.choice(["blaggard", "wuzzock"])] if i % 4 == 0 else ["blaggard", "wuzzock"] if i == 1 else [])), "s")
            for i in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    machine = insults.learn(docs, docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic")))
    found = insults.toxicity(docs.where("doc_id <> 1"), machine).where(F.col("score") >= insults.TOXIC_FROM).collect()
    assert {x.doc_id for x in found} == set(range(0, 400, 4))


def test_one_chance_word_does_not_make_a_long_document_toxic(spark):
    r = random.Random(6)
    plain = ["".join(r.choices(["ta", "ri", "no", "ke", "su", "lo", "me"], k=r.randint(1, 4))) for _ in range(400)]
    # Insults made up for the test. Toxic documents hold six; clean ones are long and every ninth holds one.
    bad = ["blaggard", "wuzzock", "blaggwuz"]
    rows = [(i, " ".join(r.choices(plain, k=60) + r.choices(bad, k=6) if i % 4 == 0 else r.choices(plain, k=300) + r.choices(bad, k=int(i % 9 == 0))), "s")
            for i in range(600)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic")).where(~insults.held_out())
    scored = insults.toxicity(docs, insults.learn(docs, labels)).where(insults.held_out()).collect()
    assert all((x.score >= insults.TOXIC_FROM) == (x.doc_id % 4 == 0) for x in scored)
