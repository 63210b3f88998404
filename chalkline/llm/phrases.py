"""Collocations per language, found by best-first branch-and-bound growth.

Phrases grow from pairs of words, and only frequent ones grow on. No phrase scores higher than
1000 * n / f, where f counts its first word or its last: these bounds follow from counts that
are known before a phrase is grown. So words with the highest bounds are grown first. The last score that their best phrases
need to be returned is the least that others must reach; words whose bound lies below it are never grown.

What is known to be frequent goes to the tasks as a filter of bits of limited size. Where it is too small
for a corpus it lets more phrases through to be counted, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.common import LOWER, UPPER, documents, store
from chalkline.llm.grams import Words, portions

LONGEST = 5
LEAST_COUNT = 100
RETURNED = 2000
# Share of all words that is grown first.
FIRST_SHARE = 1 / 16
MOST_BITS, BITS_EACH = 1 << 28, 16
PORTION = 4 << 20

# Punctuation and line ends cut a text into pieces; a byte that UTF-8 never uses marks the cuts.
CUT = b"\xff"
_CLEAN = bytes.maketrans((UPPER + ".,;:!?\n\v\f\r").encode(), LOWER.encode() + CUT * 10)
_SPACE = b" \t"

COUNTS = "lang string, phrase string, a long"


class Pieces(Words):
    """Words of texts in lower case, with marks where pieces end."""

    def __init__(self, texts: Iterator[str | None]):
        super().__init__(((CUT + (t or "").encode("utf-8", "surrogatepass").translate(_CLEAN)).replace(CUT, b" " + CUT + b" ") for t in texts), _SPACE)
        self.cut = np.frombuffer(self.data, np.uint8)[self.start] == CUT[0]
        self.piece = np.cumsum(self.cut)

    def within(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece."""
        last = max(0, len(self) - n + 1)
        return (self.piece[n - 1:] == self.piece[:last]) & ~self.cut[:last]

    def counted(self, start: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
        """The distinct phrases of ``n`` words that begin at ``start``, and how often each does."""
        _, first, count = np.unique(self.runs(n)[start], return_index=True, return_counts=True)
        at = start[first]
        spans = zip(self.start[at].tolist(), self.end[at + n - 1].tolist(), strict=True)
        return [b" ".join(self.data[s:e].split()).decode("utf-8", "surrogatepass") for s, e in spans], count


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Pieces]]:
    for part in portions(batches, PORTION):
        for lang, own in part.groupby("lang"):
            yield lang, Pieces(own.text)


def _rows(lang: str, phrases: list[str], counts: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"lang": pd.Series([lang] * len(phrases), dtype=object), "phrase": pd.Series(phrases, dtype=object), "a": counts})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words in _by_language(batches):
        phrase, a = words.counted(np.flatnonzero(~words.cut), 1)
        yield _rows(lang, phrase, a)


class Filter:
    """Bits that tell which phrases of ``n`` words of a language may be in a table."""

    def __init__(self, phrases: DataFrame, n: int):
        size = 1 << 16
        while size < min(MOST_BITS, BITS_EACH * phrases.count()):
            size *= 2

        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, own in batch.groupby("lang"):
                    words = Words((p.encode("utf-8", "surrogatepass") for p in own.phrase), _SPACE)
                    bit = Filter.bits(lang, words.runs(n)[words.inside(n)], size)
                    yield pd.DataFrame({"cell": bit >> 3, "bits": 1 << (bit & 7)})

        filled = phrases.mapInPandas(cells, "cell int, bits int").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
        table = np.zeros(size // 8, np.uint8)
        table[filled.cell] = filled.bits
        self.n, self.size, self.table = n, size, phrases.sparkSession.sparkContext.broadcast(table)

    @staticmethod
    def bits(lang: str, runs: np.ndarray, size: int) -> np.ndarray:
        own = np.uint64(sum(b << (8 * (i % 7)) for i, b in enumerate(lang.encode("utf-8", "surrogatepass"))) % 2**62)
        return ((runs ^ own) & np.uint64(size - 1)).astype(np.int64)

    def passes(self, lang: str, words: Words) -> np.ndarray:
        """Whether the phrase from each word on may be in the table."""
        bit = self.bits(lang, words.runs(self.n), self.size)
        return (self.table.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _grow(lengths: range, frequent: Filter, grown: Filter, pairs: Filter | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Count phrases that begin or end with a word to grow, if their words are frequent, and their pairs as far as counted."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _by_language(batches):
            known, to_grow = (f.passes(lang, words) for f in (frequent, grown))
            rare = ~(known[:-1] & known[1:])
            if pairs is not None:
                rare |= (to_grow[:-1] | to_grow[1:]) & ~pairs.passes(lang, words)
            rare = np.append(0, np.cumsum(rare))
            for n in lengths:
                good = words.within(n)
                last = len(good)
                good &= (to_grow[:last] | to_grow[n - 1:]) & (rare[n - 1:last + n - 1] == rare[:last])
                phrase, a = words.counted(np.flatnonzero(good), n)
                yield _rows(lang, phrase, a)
    return run


def _total(counts: DataFrame, least: int) -> DataFrame:
    return store(counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")


def score(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 * a * n / (l * r)), exact beyond 64 bits."""
    a, n, l, r = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, n, l, r))
    return F.expr(f"(1000 * ({a} * {n})) div ({l} * {r})")


def _grown_phrases(texts: DataFrame, frequent: DataFrame, grown: DataFrame, longest: int, least: int) -> DataFrame:
    """Frequent phrases of 2 to ``longest`` words that begin or end with a word in ``grown``."""
    words, ends = Filter(frequent, 1), Filter(grown, 1)
    pairs = _total(texts.mapInPandas(_grow(range(2, 3), words, ends, None), COUNTS), least)
    return pairs.unionByName(_total(texts.mapInPandas(_grow(range(3, longest + 1), words, ends, Filter(pairs, 2)), COUNTS), least))


def _survivors(phrases: DataFrame, frequent: DataFrame, grown: DataFrame, longest: int) -> DataFrame:
    """Scored phrases with both ends in ``grown`` that no longer phrase contains each time they occur."""
    parts = F.split("phrase", " ")
    longer = phrases.select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.array_join(F.slice(parts, F.lit(2), F.size(parts) - 1), " "), F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    ends = grown.select("lang", F.col("phrase").alias("end"))
    open_ended = phrases.where(F.size(parts) <= longest).withColumn("words", parts)
    for place in (1, -1):
        open_ended = open_ended.withColumn("end", F.element_at("words", place)).join(ends, ["lang", "end"], "left_semi").drop("end")
    alone = open_ended.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 100 * a")
    cuts = alone.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("rest"))
    counts = frequent.select("lang", "phrase", "a").unionByName(phrases)
    sizes = frequent.select("lang", "n").distinct()
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(sizes, "lang")
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score("a", "n", "l", "r").alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, returned: int = RETURNED, least: int = LEAST_COUNT) -> DataFrame:
    """The ``returned`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Null and empty texts have no words; a null language is ``und``. Equal scores go by higher count,
    then by phrase. Rows that repeat count each time. An empty table gives an empty one; other columns
    are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = store(texts.mapInPandas(_count_words, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = words.where(F.col("a") >= least).join(sizes, "lang")
    frequent = store(frequent.withColumn("bound", F.expr("1000 * n div a")), "frequent-words")
    # Words in order of their bounds, until they make up the first share.
    by_count = frequent.groupBy("lang", "n", "bound").agg(F.sum("a").alias("a"))
    so_far = F.sum("a").over(Window.partitionBy("lang").orderBy(F.desc("bound")))
    first = by_count.withColumn("share", so_far / F.col("n")).where(F.col("share") <= FIRST_SHARE).groupBy("lang").agg(F.min("bound").alias("least"))
    grown = store(frequent.join(first, "lang").where("bound >= least").drop("least"), "first-words")
    # Phrases of two words need no longer ones than three to tell whether they stay.
    best = _survivors(_grown_phrases(texts, frequent, grown, 3, least), frequent, grown, 2)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    settled = best.withColumn("rank", rank).where(F.col("rank") == returned).select("lang", F.col("score").alias("least"))
    grown = store(frequent.join(settled, "lang", "left").where("least IS NULL OR bound >= least").drop("least"), "grown-words")
    best = _survivors(_grown_phrases(texts, frequent, grown, LONGEST, least), frequent, grown, LONGEST)
    return best.withColumn("rank", rank).where(F.col("rank") <= returned).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language of the stored documents."""
    return collocations(documents(spark, root))
