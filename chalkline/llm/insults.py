"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares words by the letter triples that they share in order, with gaps allowed
at a discount, so an insult is still recognized with letters inserted, left out or
replaced. The machine is trained on Nyström features of a set of landmark words. Its
decision is a sum over the triples of a word, so it collapses to one weight per triple.
A document is scored by its most toxic word and by how many and what share of its words are toxic.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import documents, freeing, store

# Letters of a word that a triple may span, and its discount per letter spanned.
SPAN, DECAY = 6, 0.7
# Longest piece of a word that is compared at once; longer words go in overlapping pieces.
PIECE = 24
SYMBOLS = 29
LANDMARKS = 256
# Labelled documents of each class from which the machine learns, at most.
SAMPLE_DOCUMENTS = 8000
# Insults and other words of clean documents that the driver gets for training, at most.
TOXIC_WORDS, CLEAN_WORDS = 3000, 60_000
# Toxic documents in which a word must occur to be taken for an insult.
LEAST_TOXIC = 3
# So many times as large must be the share of toxic documents that use an insult as that of clean ones.
LEAST_RATIO = 10
# A document is called toxic from this score on.
TOXIC_FROM = 0.7
KEPT_WORDS = 500_000
# Decision values from which the words of a document are counted.
LEVELS = (-0.5, 0.0, 0.5, 1.0)
# Texts whose words are looked up at once.
TEXTS = 100

_GAPS = [(i, j, DECAY ** (j - 2)) for i, j in combinations(range(1, SPAN), 2)]


class _Letters(dict):
    """Translates characters to a-z: accents go, digits and signs become the letters they resemble.

    Letters of other scripts become ``{``, everything else is dropped. Each character is worked out once.
    """

    def __missing__(self, code: int) -> str:
        c = unicodedata.normalize("NFKD", chr(code))[0].lower()
        c = dict(zip("013457@$", "oieastas", strict=True)).get(c, c)
        self[code] = c if "a" <= c <= "z" else "{" if c.isalpha() else ""
        return self[code]


_LETTERS = _Letters()
_SPACED = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")


def words(text: str) -> list[str]:
    """Words in plain letters a-z, other signs dropped; letters spelled out one by one form one word."""
    text = text.lower()
    spaced = [re.sub(r"\s+", "", m) for m in _SPACED.findall(text)]
    return text.split() + spaced


def plain(word: str) -> bytes:
    """A word in plain letters between two marks for its ends."""
    return b"|" + word.translate(_LETTERS).encode() + b"|"


def pieces(plain_words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all pieces, one row each, and the word that each piece is from."""
    cut, of = [], []
    for k, w in enumerate(plain_words):
        for at in range(0, max(1, len(w) - SPAN), PIECE - SPAN):
            cut.append(w[at:at + PIECE])
            of.append(k)
    codes = np.array(cut, f"S{PIECE}").view(np.uint8).reshape(-1, PIECE).astype(np.int32)
    return np.where(codes > 0, codes - 96, 0), np.array(of, np.int64)


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the triples at every place, 0 where one is incomplete, with their discounts."""
    for i, j, discount in _GAPS:
        a, b, c = codes[:, :PIECE - j], codes[:, i:PIECE - j + i], codes[:, j:]
        yield np.where(c > 0, (a * SYMBOLS + b) * SYMBOLS + c, 0), discount


def _scale(codes: np.ndarray) -> np.ndarray:
    """Makes words of different lengths comparable."""
    return 1 / np.sqrt(np.maximum((codes > 0).sum(1), 4.0))


def spectrum(codes: np.ndarray) -> np.ndarray:
    """The kernel's explicit features, one dense row per piece; products of rows are kernel values."""
    out = np.zeros((len(codes), SYMBOLS ** 3), np.float32)
    rows = np.arange(len(codes))[:, None]
    for t, discount in _triples(codes):
        np.add.at(out, (np.broadcast_to(rows, t.shape), t), np.float32(discount))
    out[:, 0] = 0
    return out * _scale(codes)[:, None].astype(np.float32)


class InsultMachine:
    """One weight per letter triple, and the line from the measures of a document to its score."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset
        self.line, self.shift = np.zeros(1 + 2 * len(LEVELS)), -5.0

    def decide(self, new: list[str]) -> np.ndarray:
        """Decision value of each word, of its highest piece."""
        codes, of = pieces([plain(w) for w in new])
        value = np.zeros(len(codes))
        for t, discount in _triples(codes):
            value += discount * self.weights[t].sum(1)
        out = np.full(len(new), -np.inf)
        np.maximum.at(out, of, value * _scale(codes) + self.offset)
        return out

    def measure(self, texts: list[str], kept: dict[str, float] | None = None) -> np.ndarray:
        """A row per text: the highest decision value of its words, then the logarithms of number and percentage of words from each level on.

        Repeated words count each time. Every text has an empty word besides its own. ``kept`` holds the values of
        words seen before, up to KEPT_WORDS.
        """
        kept = {} if kept is None else kept
        if len(kept) > KEPT_WORDS:
            kept.clear()
        found = [["", *words(t)] for t in texts]
        if new := list(set().union(*found).difference(kept)):
            for at in range(0, len(new), 2000):
                part = new[at:at + 2000]
                kept.update(zip(part, self.decide(part).tolist(), strict=True))
        out = np.empty((len(texts), len(self.line)))
        for k, f in enumerate(found):
            values = np.fromiter(map(kept.__getitem__, f), float, len(f))
            n = np.array([np.count_nonzero(values >= level) for level in LEVELS])
            out[k] = values.max(), *np.log1p(n), *np.log1p(100 * n / len(f))
        return out

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.line + self.shift, -30, 30)))


def train(samples: list[str], toxic: np.ndarray, weight: np.ndarray, *, ridge: float = 1e-3, rounds: int = 30) -> InsultMachine:
    """Squared-hinge machine on Nyström features of labelled words, each with its weight."""
    codes, of = pieces([plain(w) for w in samples])
    y, c = np.where(toxic[of], 1.0, -1.0), weight[of].astype(float)
    for side in (1, -1):
        c[y == side] /= max(c[y == side].sum(), 1e-9)
    # Half of the landmarks are the most frequent words of each class.
    order = np.argsort(-c, kind="stable")
    marks = np.concatenate([order[y[order] == side][:LANDMARKS // 2] for side in (1, -1)])
    landmarks = spectrum(codes[marks])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    good = values > values.max() * 1e-6
    root = vectors[:, good] / np.sqrt(values[good])
    z = np.concatenate([spectrum(codes[at:at + 500]) @ landmarks.T for at in range(0, len(codes), 500)]) @ root
    z = np.hstack([z, np.ones((len(z), 1))])
    # Newton steps: each solves the least squares over the words inside the margin.
    w = np.zeros(z.shape[1])
    penalty = np.eye(len(w)) * ridge
    penalty[-1, -1] = 1e-9
    for _ in range(rounds):
        inside = y * (z @ w) < 1
        a = z[inside] * c[inside, None]
        new = np.linalg.solve(a.T @ z[inside] + penalty, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    weights = (root @ w[:-1]) @ landmarks.astype(float)
    weights[0] = 0
    return InsultMachine(weights, float(w[-1]))


def _words_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at:at + 200]
            found = [(t, w) for t, x in zip(part.toxic, part.text, strict=True) for w in {*words(x)}]
            if found:
                yield pd.DataFrame(found, columns=["toxic", "word"])


def _measures_of(machine: InsultMachine, texts: pd.Series, kept: dict[str, float]) -> np.ndarray:
    parts = [machine.measure(texts.iloc[at:at + TEXTS].tolist(), kept) for at in range(0, len(texts), TEXTS)]
    return np.concatenate(parts) if parts else np.empty((0, len(machine.line)))


def fit_line(measures: np.ndarray, toxic: np.ndarray, *, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Logistic regression: a weight per measure. None is negative, so more toxic words never lower a score."""
    scale = measures.std(0)
    used = scale > 1e-9
    while True:
        z = np.hstack([(measures[:, used] - measures[:, used].mean(0)) / scale[used], np.ones((len(measures), 1))])
        penalty = np.eye(z.shape[1]) * ridge
        penalty[-1, -1] = 1e-6
        w = np.zeros(z.shape[1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (p - toxic) + penalty @ w)
            w = w - step
            if np.abs(step).max() < 1e-8:
                break
        if (w[:-1] >= 0).all():
            break
        used[np.flatnonzero(used)[w[:-1].argmin()]] = False
    line = np.zeros(len(scale))
    line[used] = w[:-1] / scale[used]
    return line


def learn(docs: DataFrame, labels: DataFrame) -> InsultMachine:
    """Train on the labelled documents: ``labels`` has doc_id and toxic (0 or 1; null: not labelled).

    Learns from at most SAMPLE_DOCUMENTS of each class, chosen by a hash of doc_id. Labels are for
    documents, so the insults among their words are found first: words that several toxic
    documents use, and a far larger share of them than of the clean ones, so that a few clean
    documents with an insult don't hide it. Clean words that the machine finds most
    toxic are added as counter-examples and it is trained again. Without labelled
    documents of both classes the machine calls nothing toxic.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for k in (0, 1)]
    # The sample's ids are bounded, so they go to the documents and not the other way round.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sample = store(sample.select("toxic", "text"), "labelled-sample")
    used = sample.mapInPandas(_words_in, "toxic int, word string").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    n_toxic, n_docs = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    # One document more of each class uses the word and one doesn't, so that rare words need more than chance.
    ratio = (F.col("toxic") + 1) / (n_toxic + 2) / ((F.col("clean") + 1) / (n_docs - n_toxic + 2))
    used = store(used.withColumn("insult", ratio >= LEAST_RATIO), "labelled-words")
    insults = used.where(F.col("insult") & (F.col("toxic") >= LEAST_TOXIC)).orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).toPandas()
    clean = used.where(~F.col("insult") & (F.col("clean") > 0))
    common = clean.orderBy(F.desc("clean"), "word").limit(1000).toPandas()
    others = clean.orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).toPandas()
    if insults.empty or common.empty:
        return InsultMachine(np.zeros(SYMBOLS ** 3), -1.0)
    against = pd.concat([common, others.head(TOXIC_WORDS)])
    for _ in range(2):
        both = pd.concat([insults, against])
        machine = train(both.word.tolist(), both.insult.to_numpy(), np.where(both.insult, both.toxic ** 2.0, both.clean ** 0.5))
        hardest = others.iloc[np.argsort(-machine.decide(others.word.tolist()), kind="stable")[:TOXIC_WORDS]]
        against = pd.concat([against, hardest]).drop_duplicates("word")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, float] = {}
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "measures": list(_measures_of(machine, batch.text, kept))})

    seen = sample.mapInPandas(measured, "toxic int, measures array<double>").toPandas()
    measures, toxic = np.stack(seen.measures), seen.toxic.to_numpy() == 1
    machine.line = fit_line(measures, toxic)
    machine.shift = float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - best_cut(measures @ machine.line, toxic))
    return machine


def best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value from which calling a document toxic gives the best F1 score, midway to the next lower one."""
    order = np.argsort(-values, kind="stable")
    right = np.cumsum(toxic[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + toxic.sum())
    last = np.append(np.diff(values[order]) != 0, True)  # equal values can't be told apart
    at = int(np.where(last, f1, -1).argmax())
    following = values[order[at + 1]] if at + 1 < len(order) else values[order[at]] - 1
    return float((values[order[at]] + following) / 2)


def toxicity(docs: DataFrame, machine: InsultMachine) -> DataFrame:
    """Add ``score`` (0 to 1) to every row, for the toxic words of its whole text.

    A null or empty text is scored like one without insults. An existing column of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept: dict[str, float] = {}
        for text in freeing(batches):
            yield pd.Series(machine.score(_measures_of(machine, text.fillna(""), kept)))

    return docs.withColumn("score", score(F.col("text")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, from whose labels nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learn_from_stored_labels(spark: SparkSession, root: str) -> InsultMachine:
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return learn(documents(spark, root), labels.where(~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of the held-out third stay unseen, so they can measure accuracy."""
    scored = toxicity(documents(spark, root).select("doc_id", "text"), learn_from_stored_labels(spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))
