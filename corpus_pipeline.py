"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, documents, folder of the stored tables) and returns a table that is
written before the next stage reads it. All but the last return the columns of documents, whatever
their names. Stages need the columns doc_id, text and source; a null text counts as empty. Rows that
repeat a doc_id, or have none, are documents of their own. Empty tables give empty ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm import bpe, insults, mixing, naming, shingles
from chalkline.llm.common import documents, store


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row whole, as ``row``, with a doc_id of its own, its text and its source.

    Ids that repeat or are missing are replaced by new numbers, which are stored, as a second reading could number rows otherwise.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    return rows if unclear.isEmpty() else store(rows.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity machine, trained on the stored labels, does not reject. Empty ones stay."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return insults.toxicity(rows, insults.learn_from_stored_labels(spark, root)).where(F.col("score") < insults.TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest doc_id. All empty texts are one group.

    Copies are usually the lesser part, so they are what is joined: while few, they go to every task and texts stay in place.
    """
    rows = _keyed(docs)
    others = store(naming.find_copies(rows.select("doc_id", "text")).where("NOT kept").select("doc_id"), "copies")
    return rows.join(others, "doc_id", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component of similar documents: the one with the smallest doc_id. Texts without words stay."""
    rows = _keyed(docs)
    others = store(shingles.link_documents(rows.select("doc_id", "text")).where("component_id <> doc_id").select("doc_id"), "near-copies")
    return rows.join(others, "doc_id", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them. Those without words add nothing and go; a null source is one source."""
    rows = _keyed(docs)
    times = store(mixing.mix_sources(rows.select("doc_id", "text", "source")).where("times > 0").select("doc_id", "times"), "mixed")
    return rows.join(times, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each row, with their number and the digest of what they decode to. An empty text has none."""
    coded = bpe.encode(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return coded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
