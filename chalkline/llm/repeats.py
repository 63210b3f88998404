"""Removal of passages that repeat across documents, found by fixed-block anchors.

A passage counts from 13 words on. Documents are cut into blocks of 7 words that don't overlap;
wherever a passage of 13 words starts, it holds one of them whole. So these blocks are the index,
and every run of 7 words of every document probes it. Hits are extended to windows of 13 words,
and windows in a row to the longest exact repeat.

Runs travel as 31-bit marks, packed by bucket. Of a run that a task meets more than once it sends
one mark, whatever the number of documents, so that no bucket grows with a popular passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.common import documents
from chalkline.llm.grams import Words, portions

WINDOW = 13
# The longest block that every window of 13 words holds whole.
BLOCK = (WINDOW + 1) // 2
# Runs that one task compares at a time, about.
BUCKET_RUNS = 4_000_000
CHARACTERS_PER_WORD = 5

# Marks of many documents; a portion is named by its first doc_id.
PACKED = "portion long, docs binary, counts binary, marks binary"


def _encoded(texts: pd.Series) -> Iterator[bytes]:
    return ((t or "").encode("utf-8", "surrogatepass") for t in texts)


def _mark(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(0xFFFFFFFF)).astype(np.uint32) >> np.uint32(1)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a row of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _by_document(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Documents, marks per document, and marks, packed. ``ids`` has equal ones in a row."""
    at = _starts(ids)
    return ids[at].tobytes(), np.diff(np.append(at, len(ids))).astype(np.int32).tobytes(), marks.tobytes()


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Document and mark of every entry."""
    docs, counts, marks = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("docs", np.int64), ("counts", np.int32), ("marks", np.uint32)))
    return np.repeat(docs, counts), marks


def _ask(buckets: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Marks of all runs of 7 words by bucket, with the documents that ask whether others have them.

    The lowest bit of a mark tells a block of the index. Runs that occur twice in a portion are hits
    already: a row without marks of other kinds has them, and a bucket gets their mark once, with no document behind it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            words = Words(_encoded(part.text))
            start = words.inside(BLOCK)
            runs, block = words.runs(BLOCK)[start], words.place()[start] % BLOCK == 0
            ids = part.doc_id.to_numpy(np.int64)[words.text[start]]
            order = np.argsort(runs)
            first = _starts(runs[order])
            many = np.diff(np.append(first, len(runs))) > 1
            known = np.zeros(len(runs), bool)
            known[order] = np.repeat(many, np.diff(np.append(first, len(runs))))
            portion = part.doc_id[0]
            rows = [(portion % buckets, portion, *_by_document(ids[known], _mark(runs[known])), None)]
            marks = (_mark(runs) << np.uint32(1)) | block.astype(np.uint32)
            bucket = ((runs >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            told = order[first[many]]
            if len(told):
                marks[told] |= np.maximum.reduceat(block[order], first)[many]
            asking = np.flatnonzero(~known)
            asking, told = (x[np.argsort(bucket[x], kind="stable")] for x in (asking, told))
            for b in np.unique(bucket):
                own, others = (x[slice(*np.searchsorted(bucket[x], [b, b + 1]))] for x in (asking, told))
                rows.append((b, portion, *_by_document(ids[own], marks[own]), marks[others].tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "portion", "docs", "counts", "marks", "silent"])
    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Marks of a bucket that occur twice, once of these as a block of the index, for the portions that asked.
    Rows that are hits already stay as they are."""
    asked = rows[rows.silent.notna()]
    _, marks = _unpacked(asked)
    everything = np.sort(np.concatenate([marks, np.frombuffer(b"".join(asked.silent), np.uint32)]))
    mark = everything >> np.uint32(1)
    first = _starts(mark)
    last = np.append(first[1:], len(mark)) - 1
    shared = mark[first][(last > first) & (everything[last] & 1 == 1)]
    hit, at, found = np.isin(marks >> np.uint32(1), shared), 0, []
    for k in range(len(asked)):
        ids, own = _unpacked(asked.iloc[k:k + 1])
        good = hit[at:at + len(own)]
        found.append((asked.portion.iat[k], *_by_document(ids[good], own[good] >> np.uint32(1))))
        at += len(own)
    columns = ["portion", "docs", "counts", "marks"]
    return pd.concat([rows.loc[rows.silent.isna(), columns], pd.DataFrame(found, columns=columns)])


def _collect(rows: pd.DataFrame) -> pd.DataFrame:
    """All hits of each document of a portion."""
    ids, marks = _unpacked(rows)
    order = np.argsort(ids, kind="stable")
    ids, marks = ids[order], marks[order]
    at = _starts(ids)
    return pd.DataFrame({"doc_id": ids[at], "marks": [m.tobytes() for m in np.split(marks, at[1:])][:len(at)]})


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows of 13 words around hits. Of equal ones in a portion only that of the smallest document is open;
    those of other documents are known to repeat."""
    for part in portions(batches):
        words = Words(_encoded(part.text))
        start = words.inside(WINDOW)
        hits = [np.frombuffer(b"".join(h), np.uint32).astype(np.uint64) | np.uint64(i << 32) for i, h in enumerate(part.hits)]
        runs = _mark(words.runs(BLOCK)).astype(np.uint64)
        runs |= words.text[:len(runs)].astype(np.uint64) << np.uint64(32)
        hit = np.append(0, np.cumsum(np.isin(runs, np.concatenate(hits))))
        start = start[hit[start + WINDOW - BLOCK + 1] > hit[start]]
        window = words.runs(WINDOW)[start].view(np.int64)
        ids = part.doc_id.to_numpy(np.int64)[words.text[start]]
        order = np.lexsort((ids, window))
        window, ids = window[order], ids[order]
        first = np.append(True, window[1:] != window[:-1])[:len(window)]
        new = first | np.append(True, ids[1:] != ids[:-1])[:len(window)]
        least = ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(ids) else ids
        keep = new & (first | (ids > least))
        yield pd.DataFrame({"window": window[keep], "doc_id": ids[keep], "repeats": ~first[keep]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the words that a repeated window covers."""
    for part in portions(batches):
        rows = []
        for i, text, repeated in zip(part.doc_id, part.text, part.windows, strict=True):
            text = (text or "").encode("utf-8", "surrogatepass")
            kept = words = text.split()  # bytes: only ASCII white space separates
            if repeated is not None:
                start = np.flatnonzero(np.isin(Words([text]).runs(WINDOW).view(np.int64), repeated))
                ends = np.zeros(len(words) + 1, np.int64)
                np.add.at(ends, start, 1)
                np.add.at(ends, start + WINDOW, -1)
                kept = [words[k] for k in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
            rest = b" ".join(kept)
            rows.append((i, len(words), len(words) - len(kept), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]).astype({"doc_id": part.doc_id.dtype})


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id and the hashes of its 13-word windows that also start in a document with a smaller doc_id."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + size // (CHARACTERS_PER_WORD * BUCKET_RUNS)
    asked = texts.mapInPandas(_ask(buckets), f"bucket int, {PACKED}, silent binary")
    answers = asked.groupBy("bucket").applyInPandas(_answer, PACKED).groupBy("portion").applyInPandas(_collect, "doc_id long, marks binary")
    hits = answers.groupBy("doc_id").agg(F.collect_list("marks").alias("hits"))
    windows = texts.join(hits, "doc_id").mapInPandas(_windows, "window long, doc_id long, repeats boolean")
    # Windows known to repeat stay out of the group of their hash, which so has a row per portion at most.
    group = Window.partitionBy("window", F.when(F.col("repeats"), F.col("doc_id")))
    found = windows.withColumn("first", F.min("doc_id").over(group)).where("repeats OR doc_id > first")
    return found.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, n_removed, kept_sha256 and the kept text.

    A word goes if a window of 13 words covers it whose words also start in a document with a smaller
    doc_id. Null and empty texts have no words. Rows that repeat a doc_id are judged alike, against
    smaller ids only. A row without doc_id keeps its words, and no other row loses any by it. An empty
    table gives an empty one; other columns are ignored. Windows are compared by 64-bit hashes.
    """
    # Both joins read the same texts, so that Spark shuffles them once.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    rows = texts.join(repeated_windows(texts), "doc_id", "left").unionByName(
        docs.where("doc_id IS NULL").select("doc_id", "text"), allowMissingColumns=True)
    return rows.mapInPandas(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every stored document once passages of earlier ones are cut out."""
    return remove_repeats(documents(spark, root)).drop("kept")
