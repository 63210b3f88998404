"""Join of documents whose sets of word n-grams are similar, with signature trees.

Every document has a bitmap of its n-grams. Documents that may be similar meet in buckets by
min-hash. In a bucket they form a tree whose nodes hold the OR of the bitmaps and
the range of set sizes below them; two trees, or a tree and itself, are walked together, and a
pair of nodes is left as soon as the largest overlap possible is too small. What remains is
compared exactly, n-gram by n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import documents, freeing, slices, store

N_WORDS = 5
# Documents link from a Jaccard similarity of 3/4 on: 7 times the overlap is at least 3 times the sizes' sum.
OVERLAP, SIZES = 7, 3
# A pair at the least similarity shares one of BANDS buckets but for one in 40 million pairs.
BANDS, ROWS = 32, 3
BITS = 2048
# Members that one task compares with as many others at a time.
BLOCK = 500
FAN_OUT = 8
SMALL = 48

_rng = np.random.default_rng(20)
_MIX = _rng.integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**62, N_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams, A-Z lower-cased; of all words if there are fewer."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and white space count
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if len(h) < N_WORDS:
        return _scramble(np.array([(h * _PLACE[:len(h)]).sum() + np.uint64(len(h))], np.uint64))
    total = np.zeros(len(h) - N_WORDS + 1, np.uint64)
    for k in range(N_WORDS):
        total += h[k:len(total) + k] * _PLACE[k]
    return np.unique(_scramble(total))


def _signature(s: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bucket keys and bitmap of a set."""
    least = np.full(len(_MIX), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(s), 4096):
        least = np.minimum(least, (s[at:at + 4096] * _MIX[:, None]).min(1))
    least = _scramble(least).reshape(BANDS, ROWS)
    keys = _scramble((least * _PLACE[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64))
    bits = np.zeros(BITS, np.uint8)
    bits[(s >> np.uint64(20)) % np.uint64(BITS)] = 1
    return keys.view(np.int64), np.packbits(bits).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"n_shingles": pa.int64(), "content": pa.binary(), "keys": pa.list_(pa.int64()), "bits": pa.binary()}
    for batch in freeing(batches):
        for part in slices(batch, ["text"]):
            out = []
            for text in part.column("text"):
                s = shingle_set(text.as_py())
                out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), *_signature(s)) if len(s) else (0, None, None, None))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *kinds])


def largest_overlap(bits_a: np.ndarray, spare_a: np.ndarray, bits_b: np.ndarray, spare_b: np.ndarray) -> np.ndarray:
    """Bound of the n-grams that two sets, or any two sets under two nodes, share.

    They share a bit for each, but for n-grams that fell on the same bit: ``spare`` is size less bits.
    """
    return np.bitwise_count(bits_a & bits_b).sum(-1, dtype=np.int64) + np.minimum(spare_a, spare_b)


class Tree:
    """Levels of nodes over sets in order of size, from the sets up; each node covers FAN_OUT below it."""

    def __init__(self, bits: np.ndarray, size: np.ndarray, spare: np.ndarray):
        self.levels = [(bits, size, size, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))


def walk(a: Tree, b: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, one of each tree, that may be similar. Both trees have the same number of levels or differ at the top only."""
    top = max(len(a.levels), len(b.levels)) - 1
    i = j = np.zeros(1, np.int64)
    for level in range(top, -1, -1):
        if level < top:
            i, j = (_children(x, t, level) for x, t in ((i, a), (j, b)))
            i, j = np.repeat(i, FAN_OUT, axis=1).ravel(), np.tile(j, FAN_OUT).ravel()
            real = (i >= 0) & (j >= 0)
            i, j = i[real], j[real]
        (bits_a, low_a, high_a, spare_a), (bits_b, low_b, high_b, spare_b) = (t.levels[min(level, len(t.levels) - 1)] for t in (a, b))
        keep = np.empty(len(i), bool)
        for at in range(0, len(i), 50_000):
            x, y = i[at:at + 50_000], j[at:at + 50_000]
            most = np.minimum(largest_overlap(bits_a[x], spare_a[x], bits_b[y], spare_b[y]), np.minimum(high_a[x], high_b[y]))
            keep[at:at + 50_000] = OVERLAP * most >= SIZES * (low_a[x] + low_b[y])
        i, j = i[keep], j[keep]
    return i, j


def _children(nodes: np.ndarray, tree: Tree, level: int) -> np.ndarray:
    """Numbers of each node's children on the level below, -1 where there is none."""
    if level >= len(tree.levels) - 1:  # this tree is lower: its root stands in for the levels above it
        return np.where(np.arange(FAN_OUT) == 0, nodes[:, None], -1)
    below = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
    return np.where(below < len(tree.levels[level][0]), below, -1)


def _pairs_in(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of the same cell that may be similar and aren't known to be linked. Rows are sorted by cell."""
    bits = np.frombuffer(b"".join(cells.bits), np.uint64).reshape(len(cells), -1)
    size, label = cells["size"].to_numpy(np.int64), cells.label.to_numpy()
    spare = size - np.bitwise_count(bits).sum(1, dtype=np.int64)
    cell = cells.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    counts = np.diff(np.append(starts, len(cell)))
    found_i, found_j = [], []
    few = np.repeat(counts <= SMALL, counts)
    for step in range(1, min(SMALL, int(counts.max()))):  # all pairs of small cells at once
        i = np.flatnonzero(few[:-step] & (cell[:-step] == cell[step:]) & (label[:-step] != label[step:]))
        j = i + step
        good = OVERLAP * np.minimum(largest_overlap(bits[i], spare[i], bits[j], spare[j]), np.minimum(size[i], size[j])) >= SIZES * (size[i] + size[j])
        found_i.append(i[good])
        found_j.append(j[good])
    block = cells.block.to_numpy()
    for at, n in zip(starts[counts > SMALL], counts[counts > SMALL], strict=True):
        rows = np.arange(at, at + n)
        rows = rows[np.lexsort((label[rows], size[rows]))]
        one, other = rows[block[rows] == cells.low.iat[at]], rows[block[rows] == cells.high.iat[at]]
        if len(one) and len(other):
            i, j = walk(*(Tree(bits[r], size[r], spare[r]) for r in (one, other)))
            i, j = one[i], other[j]
            new = (label[i] != label[j]) & ((i < j) | (cells.low.iat[at] != cells.high.iat[at]))
            found_i.append(i[new])
            found_j.append(j[new])
    return (np.concatenate(x) if x else np.empty(0, np.int64) for x in (found_i, found_j))


def _hubs_only(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row only the pair with the partner that has most partners: the likely origin of its copies."""
    a, b = np.concatenate([i, j]), np.concatenate([j, i])
    partners = np.bincount(a, minlength=n)
    order = np.lexsort((b, -partners[b], a))
    first = order[np.flatnonzero(np.diff(a[order], prepend=-1))]
    return a[first], b[first]


def _compare(hubs: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last cell of a batch may go on in the next
        for batch in _and_none(freeing(batches)):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            if batch is None:
                cut = len(rows)
            else:
                last = rows.iloc[-1]
                cut = int(np.flatnonzero(~((rows.key == last.key) & (rows.low == last.low) & (rows.high == last.high)).to_numpy()).max(initial=-1)) + 1
            held = rows.iloc[cut:].reset_index(drop=True)
            if cut:
                i, j = _pairs_in(rows.iloc[:cut])
                if hubs:
                    i, j = _hubs_only(i, j, cut)
                ids = rows.doc_id.to_numpy()
                yield pd.DataFrame({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])}).drop_duplicates()
    return run


def _and_none(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _candidates(members: DataFrame, signatures: DataFrame, hubs: bool) -> DataFrame:
    """Pairs a < b of documents in the same bucket that may be similar. ``members`` has key, doc_id and label."""
    mixed = members.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("l"), F.max("label").alias("m")).where("l <> m")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = members.join(mixed.select("key", blocks.alias("blocks")), "key").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Each block of a large bucket meets each other one in a cell of its own.
    rows = rows.select("key", "doc_id", "label", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.join(signatures.select("doc_id", F.col("n_shingles").alias("size"), "bits"), "doc_id")
    cell = ["key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    rows = rows.select(*cell, "block", "doc_id", "label", "size", "bits").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return rows.mapInPandas(_compare(hubs), "a long, b long").distinct()


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are really similar."""
    last, there = None, None
    for batch in freeing(batches):
        keep = np.zeros(batch.num_rows, bool)
        for k, (b, text_a, text_b) in enumerate(zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True)):
            if b != last:
                last, there = b, shingle_set(text_b.as_py())
            one = shingle_set(text_a.as_py())
            shared = len(one) + len(there) - len(np.union1d(one, there))
            keep[k] = OVERLAP * shared >= SIZES * (len(one) + len(there))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    first, second = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return store(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(_check, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """doc_id and component, the smallest id reachable, for all ids in ``links`` (a, b).

    Every id hooks onto its smallest neighbour, twice over; then links are drawn between what is left,
    until none are. Each round works on the smaller graph of the one before.
    """
    edges = links.where("a <> b").select("a", "b")
    label = None
    while True:
        edges = store(edges.distinct(), "edges")
        if not edges.limit(1).count():
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = store(both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("to")).select("v", F.least("v", "to").alias("to")), "hooks")
        again = hook.select(F.col("v").alias("to"), F.col("to").alias("top"))
        hook = store(hook.join(again, "to").select("v", "top"), "hooks")
        label = hook.withColumnsRenamed({"v": "doc_id", "top": "component"}) if label is None else label.join(
            hook.withColumnRenamed("v", "component"), "component", "left").select("doc_id", F.coalesce("top", "component").alias("component"))
        label = store(label, "components")
        ends = [hook.select(F.col("v").alias(x), F.col("top").alias(f"top_{x}")) for x in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").where("top_a <> top_b").select(F.col("top_a").alias("a"), F.col("top_b").alias("b"))
    return links.sparkSession.createDataFrame([], "doc_id long, component long") if label is None else label


def link_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links, itself included.

    A null or empty text has no n-grams and no links. Rows that repeat a doc_id count as one document
    with the links of each. A row without doc_id has no component. An empty table gives an empty one.
    """
    signed = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, content binary, keys array<long>, bits binary"), "signatures")
    # Documents with the same n-grams are one from here on, under their smallest id.
    same = store(signed.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = signed.join(same.select(F.col("first").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi").dropDuplicates(["doc_id"])
    firsts = store(firsts, "distinct-sets")
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = store(keyed.join(shared, "key"), "buckets")
    near = members.select("doc_id").distinct()
    texts = store(docs.select("doc_id", "text").join(near, "doc_id").dropDuplicates(["doc_id"]), "bucketed-texts")
    links = _verified(_candidates(members.withColumn("label", F.col("doc_id")), firsts, hubs=True), texts)
    # Most copies are linked to their origin now. What is left are pairs of different components.
    known = components(links)
    labelled = members.join(known, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    links = links.union(_verified(_candidates(store(labelled, "labelled-buckets"), firsts, hubs=False), texts))
    # Rows join their set's first document, and so its component.
    found = components(links).withColumnRenamed("doc_id", "first")
    by_set = same.join(found, "first", "left").select("content", F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "content").join(by_set, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents over the whole table."""
    return link_documents(documents(spark, root))
