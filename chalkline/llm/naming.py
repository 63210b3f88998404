"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size. Sorting the distinct blocks gives each an integer
name; then adjacent names are paired and the distinct pairs named the same way, level by
level, until every document has a single name. Two documents have the same name exactly
when their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import ascii_lower, documents, store

# Characters in a block. Most documents are one block.
BLOCK_CHARACTERS = 16384


def blocks(text: Column, size: int = BLOCK_CHARACTERS) -> Column:
    """A text as consecutive blocks of ``size`` characters; an empty text is one empty block."""
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _in_order(distinct: DataFrame, key: str) -> DataFrame:
    """Name each distinct key by its place in sorted order, counted within each partition."""
    return distinct.repartition(key).sortWithinPartitions(key).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, seed: int) -> DataFrame | None:
    """``mark`` and ``name`` of every distinct block; None if two different blocks share a mark.

    The mark is a hash under ``seed`` that stands for the block from here on, so that texts are
    shuffled once. Grouping by the whole block proves that marks and blocks correspond one to one.
    """
    block = texts.select(F.explode("blocks").alias("block"))
    distinct = block.groupBy(_mark(F.col("block"), seed).alias("mark"), "block").agg(F.count("*").alias("n"))
    marks = distinct.groupBy("mark").agg(F.count("*").alias("n_blocks"))
    named = store(_in_order(marks, "mark"), "block-names")
    return None if named.where("n_blocks > 1").limit(1).count() else named.select("mark", "name")


def _mark(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z only; a null text counts as
    empty. Of equal texts the row with the largest doc_id stays (a null id is the smallest; of
    rows that repeat an id one stays). An empty table gives an empty one.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    texts = texts.select("doc_id", F.explode(F.array("text")).alias("text")).withColumn("blocks", blocks(F.col("text")))
    seed = 0
    while (names := _name_blocks(texts, seed)) is None:
        seed += 1
    rows = store(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform("blocks", lambda b: _mark(b, seed)).alias("marks")), "block-marks")
    at = rows.select("row", "doc_id", "text_sha256", F.size("marks").alias("length"), F.posexplode("marks").alias("place", "mark"))
    at = at.join(names, "mark").drop("mark")
    level, finished = 0, []
    while True:
        at = store(at, "names")
        finished.append(at.where("length = 1").select("row", "doc_id", "text_sha256", "name", F.lit(level).alias("level")))
        rest = at.where("length > 1")
        if not rest.limit(1).count():
            break
        at, level = _name_pairs(rest), level + 1
    named = finished[0]
    for part in finished[1:]:
        named = named.unionByName(part)
    groups = named.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def _name_pairs(names: DataFrame) -> DataFrame:
    """Halve every sequence: adjacent names become one name for each distinct pair; an odd last one pairs with -1."""
    half = F.floor(F.col("place") / 2).alias("place")
    odd = F.col("place") % 2 == 1
    pairs = names.groupBy("row", "doc_id", "text_sha256", "length", half).agg(
        F.max(F.when(~odd, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("second"))
    pairs = pairs.withColumn("pair", F.struct("first", "second")).drop("first", "second")
    named = store(_in_order(pairs.select("pair").distinct(), "pair"), "pair-names")
    return pairs.join(named, "pair").drop("pair").withColumn("length", F.ceil(F.col("length") / 2).cast("int"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return find_copies(documents(spark, root))
