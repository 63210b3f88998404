"""Repeated passages, ranked search and collocations against brute-force versions, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from chalkline.llm import grams, phrases, ranking, repeats

ODD = [None, "", " \n ", "one", "One, two; TWO", "a b c d e f g h i j k l m", "é ß 日本 😀 don't  stop\x1c\x85 2nd", "word " * 3000, "x" * 9000]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, lang, text): copies, shared passages at any offset, very frequent phrases, repeated and missing ids."""
    r = random.Random(7)
    vocabulary = [f"w{int(r.paretovariate(0.7))}" for _ in range(4000)]
    passages = [r.choices(vocabulary, k=k) for k in (12, 13, 14, 30, 60)]
    texts = list(ODD)
    for i in range(150):
        words = r.choices(vocabulary, k=r.randint(0, 120))
        for passage in r.sample(passages, r.randint(0, 3)):
            at = r.randint(0, len(words))
            words[at:at] = passage
        texts.append(r.choice([" ", "  ", "\t"]).join(words).replace("w3 ", "w3. ") if i % 5 else texts[-1])
    ids = [*range(5, 5 + len(texts) - 3), 50, 50, None]
    r.shuffle(ids)
    return [(i, r.choice(["en", "en", "de", None]), t) for i, t in zip(ids, texts, strict=True)]


def table(spark, rows):
    return spark.createDataFrame([(*x, "own", 1.5) for x in rows], "doc_id long, lang string, text string, windows string, n double")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_words_of_earlier_documents_are_cut(spark, rows):
    first, expected = {}, []
    cut = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows]
    for i, w in cut:
        for k in range(len(w) - 12) if i is not None else ():
            g = tuple(w[k:k + 13])
            first[g] = min(first.get(g, i), i)
    for i, w in cut:
        gone = {k + j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    found = [tuple(r) for r in repeats.remove_repeats(table(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(x[2] for x in found) > 1000


def test_anchors_hold_across_tasks_and_buckets():
    """Documents that never meet in one task still find each other, whatever the offset of their passage."""
    passage = " ".join(f"p{i}" for i in range(13))
    texts = {i: " ".join(f"d{i}_{k}" for k in range(i)) + " " + passage for i in range(14)}
    asked = pd.concat(part for i, t in texts.items() for part in repeats._ask(3)(iter([pd.DataFrame({"doc_id": [i], "text": [t]})])))
    answers = pd.concat(repeats._answer(own) for _, own in asked.groupby("bucket"))
    assert set(repeats._collect(answers).doc_id) == set(texts)


def test_runs_have_equal_hashes_only_if_their_words_are_equal():
    words = grams.Words([b"a b c", b"", b"  a\tb  cc ", b"ab c a b c"])
    assert words.lengths.tolist() == [3, 0, 3, 5]
    assert words.place().tolist() == [0, 1, 2, 0, 1, 2, 0, 1, 2, 3, 4]
    own = [(words.data[s:e]) for s, e in zip(words.start, words.end, strict=True)]
    pairs = list(zip(own, own[1:], strict=False))
    assert [len(set(pairs[:k + 1])) for k in range(len(pairs))] == [len(np.unique(words.runs(2)[:k + 1])) for k in range(len(pairs))]


def scores(rows, items):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    docs = [(i, Counter(re.findall(pattern, lower(t)))) for i, _, t in rows]
    n_docs, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in df.items()}
    for item, text in items:
        own = set(re.findall(pattern, lower(text)))
        found = []
        for i, c in docs:
            m = 10 + (90 * c.total() * n_docs) // total
            s = sum(weight[w] * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in own if w in c)
            if s > 0 and i is not None:
                found.append((-s, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:10]))


def test_best_documents_equal_those_of_full_scoring(spark, rows, monkeypatch):
    monkeypatch.setattr(ranking, "ITEMS", 7)  # items in several blocks
    items = [(k, t[:200] if t else t) for k, (_, _, t) in enumerate(rows[::8])] + [(900, "w1 w2 W3 zzz"), (901, "...")]
    found = ranking.rank_documents(table(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(scores(rows, items))


def test_search_stops_early_and_keeps_ties():
    """3,000 documents hold a common term once, ten of them a rare one as well."""
    n, rare = 3000, range(0, 3000, 300)
    block = pd.DataFrame({
        "doc_id": range(n), "n": 10,
        "terms": [np.array([0, 1] if i in rare else [0], np.int32).tobytes() for i in range(n)],
        "counts": [np.array([1, 1] if i in rare else [1], np.int64).tobytes() for i in range(n)]})
    lists = ranking.Lists(block, np.array([5, 5000]), n, 10 * n)
    docs, found = lists.search(np.array([0, 1]), 5, 0)
    assert sorted(docs.tolist()) == list(rare) and len(set(found.tolist())) == 1
    assert not lists.seen.any()


def collocations(rows, returned, least):
    f, n, out = defaultdict(Counter), Counter(), []
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, c in f.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= c[q[i:i + k]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                s, k = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-s, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(best)[:returned])]
    return sorted(out)


@pytest.mark.parametrize(("returned", "least"), [(8, 6), (1000, 12)])
def test_collocations_equal_those_of_full_counts(spark, rows, returned, least):
    found = sorted(tuple(r) for r in phrases.collocations(table(spark, rows), returned, least).collect())
    expected = collocations(rows, returned, least)
    assert found == expected and len(found) > 16


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3 * 10**12 + 7, 9 * 10**15 + 1, 4 * 10**12 + 3, 5 * 10**12 + 9
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(phrases.score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert phrases.collocations(none).count() == 0
    assert ranking.rank_documents(none, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    one = spark.createDataFrame([(1, "en", "a b")], none.schema)
    assert ranking.rank_documents(one, spark.createDataFrame([], "item_id long, text string")).count() == 0
