"""Ranked lexical search with the Best Position Algorithm.

Every term has an impact list: the documents that hold it, highest contribution to a score first.
A search reads the lists of its terms side by side. It looks each new document up in all of them,
which gives its full score and marks its positions. Up to its best position a list is seen without
a gap; what follows there bounds the score of every document not yet seen. The search
ends once that bound lies strictly below the lowest score that would be returned.

Each task has the lists of its own documents, block after block, and carries the best
scores found so far into the next block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.common import LOWER, UPPER, documents, store

RANKS = 10
# Items whose terms one pass over the documents looks for.
ITEMS = 2000
# Entries of the impact lists that a task holds at a time, about.
ENTRIES = 1_000_000
STEP = 32

# Terms are made of digits, letters and all characters beyond ASCII; only A-Z is lower-cased.
TERM_BYTES = bytearray(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
for _upper, _lower in zip(UPPER, LOWER, strict=True):
    TERM_BYTES[ord(_upper)] = ord(_lower)

POSTINGS = "doc_id long, n long, terms binary, counts binary"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(bytes(TERM_BYTES)).split()


def _postings(number: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Number of terms of each document, and those with a number with their occurrences."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch.doc_id, batch.text, strict=True):
                words = terms(text)
                found = Counter(map(number.get, words))
                found.pop(None, None)
                rows.append((i, len(words), np.fromiter(found, np.int32, len(found)).tobytes(),
                             np.fromiter(found.values(), np.int64, len(found)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])
    return run


def _holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per term of each batch."""
    for batch in batches:
        df = np.bincount(np.frombuffer(b"".join(batch.terms), np.int32))
        yield pd.DataFrame({"term": np.flatnonzero(df), "df": df[df > 0]})


class Lists:
    """Impact lists of one block of documents. Documents are numbered in order of doc_id."""

    def __init__(self, block: pd.DataFrame, weight: np.ndarray, n_docs: int, total: int):
        block = block.sort_values("doc_id")
        self.ids = block.doc_id.to_numpy(np.int64)
        term = np.frombuffer(b"".join(block.terms), np.int32).astype(np.int64)
        tf = np.frombuffer(b"".join(block.counts), np.int64)
        doc = np.repeat(np.arange(len(block)), block.terms.str.len() // 4)
        m = 10 + (90 * block.n.to_numpy(np.int64) * n_docs) // total
        impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[doc]))
        term, doc, impact = (x[impact > 0] for x in (term, doc, impact))
        by_impact = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.bounds = np.searchsorted(term[by_impact], np.arange(len(weight) + 1))
        key = term[by_impact] * len(block) + self.doc
        self.place = np.argsort(key)  # where the entry of a term and document is, for direct access
        self.key = key[self.place]
        self.seen = np.zeros(len(key), bool)

    def search(self, wanted: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and score of all documents that may be among the best ``k``, and score at least ``least``."""
        start, end = self.bounds[wanted], self.bounds[wanted + 1]
        wanted, start, end = (x[end > start] for x in (wanted, start, end))
        best = start.copy()
        known, touched = np.zeros(len(self.ids), bool), []
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, STEP
        while True:
            new = np.unique(np.concatenate([self.doc[min(s + depth, e):min(s + depth + step, e)] for s, e in zip(start, end, strict=True)] or [docs]))
            new = new[~known[new]]
            known[new] = True
            keys = wanted[:, None] * len(self.ids) + new
            at = np.minimum(np.searchsorted(self.key, keys), max(0, len(self.key) - 1))
            places = self.place[at] if len(self.key) else at
            there = self.key[at] == keys if len(self.key) else np.zeros(keys.shape, bool)
            docs = np.append(docs, new)
            scores = np.append(scores, np.where(there, self.impact[places], 0).sum(0) if len(new) else new)
            self.seen[places[there]] = True
            touched.append(places[there])
            bound = 0
            for i, e in enumerate(end):
                while best[i] < e and self.seen[best[i]]:
                    gap = self.seen[best[i]:min(e, best[i] + 4 * step)]
                    best[i] += len(gap) if gap.all() else gap.argmin()
                bound += self.impact[best[i]] if best[i] < e else 0
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
            if bound < max(least, 1):
                break
            depth, step = depth + step, 2 * step
        self.seen[np.concatenate(touched)] = False
        good = scores >= max(least, 1)
        return self.ids[docs[good]], scores[good]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch.terms.str.len().sum()) // 4
        if size >= ENTRIES:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _search(items: dict[int, np.ndarray], weight: np.ndarray, n_docs: int, total: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in items}
        for block in _blocks(batches):
            lists = Lists(block, weight, n_docs, total)
            for item, wanted in items.items():
                docs, scores = best[item]
                found = lists.search(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                docs, scores = np.append(docs, found[0]), np.append(scores, found[1])
                order = np.lexsort((docs, -scores))[:k]
                best[item] = docs[order], scores[order]
        for item, (docs, scores) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": docs, "score": scores})
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RANKS) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id and score.

    Documents without text or terms, and those that share no term with an item, aren't found. Equal
    scores go by ascending doc_id; rows that repeat a doc_id are documents of their own. An item without terms has no rows,
    and rows that repeat an item_id are one item with the terms of all. Rows without doc_id or item_id take no
    part in the result. Other columns are ignored. Items are taken in blocks, each against all documents.
    """
    spark = docs.sparkSession
    queries = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, math.ceil(queries.count() / ITEMS))
    found = []
    for b in range(blocks):
        texts: dict[int, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toLocalIterator():
            texts.setdefault(row.item_id, set()).update(terms(row.text))
        number = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
        postings = store(docs.select("doc_id", "text").mapInPandas(_postings(number), POSTINGS), "postings")
        n_docs, total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = postings.mapInPandas(_holders, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
        weight = np.zeros(len(number), np.int64)
        for row in holders.toLocalIterator():
            weight[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.df + 1)))
        wanted = {item: np.array(sorted(number[t] for t in own), np.int64) for item, own in texts.items() if own}
        found.append(postings.where("doc_id IS NOT NULL AND n > 0").mapInPandas(
            _search(wanted, weight, n_docs, total or 1, k), "item_id long, doc_id long, score long"))
    best = found[0]
    for part in found[1:]:
        best = best.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that come closest to each benchmark item."""
    return rank_documents(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
