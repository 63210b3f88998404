"""Merkle fixity audit of replicated web archives.

Every record of an archive file is hashed; ordered ranges of offsets are hashed over their
records, and ranges over ranges, up to one root per file. Two replicas are compared from the
roots down, and only branches that differ are followed to the damaged records. A record of another
length moves all that follow it, so records of differing ranges are aligned by their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chalkline.llm.common import store

# Bytes of a file under one lowest range, and children under each higher node.
RANGE_BYTES = 64 * 1024
FAN_OUT = 16


def warc_record(url: Column, body: Column, kind: str = "response") -> Column:
    """A WARC 1.1 record as text: header lines, the body with its length in bytes, and the end mark."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.lit(kind), F.lit("\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def record_digests(records: DataFrame) -> DataFrame:
    """file, offset, length and digest of each record.

    ``records`` has file, position (order in the file) and content. Contents are hashed where they
    are read; only lengths and digests are sorted by file to sum up offsets. A null content has no bytes.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit("").cast("binary"))
    sized = records.select("file", "position", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("position", "digest").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.where("length > 0").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return placed.select("file", "offset", "length", "digest")


def _digest_of(*parts: str) -> Column:
    """Digest of the rows below a node in their order; a node has a bounded number of them."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*parts)))), 256).alias("digest")


def tree_nodes(digests: DataFrame, height: int) -> DataFrame:
    """Nodes of all levels: file, level (1: ranges of records), node (number of the range) and digest."""
    level = digests.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_digest_of("offset", "length", "digest"))
    nodes = level.select("file", F.lit(1).alias("level"), "node", "digest")
    for n in range(2, height + 1):
        level = level.groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(_digest_of("node", "digest"))
        level = level.withColumnRenamed("parent", "node")
        nodes = nodes.unionByName(level.select("file", F.lit(n).alias("level"), "node", "digest"))
    return nodes


def _height(*replicas: DataFrame) -> int:
    """Levels needed for one root per file, the same for both replicas."""
    ends = [r.agg(F.max("offset")).first()[0] or 0 for r in replicas]
    height, ranges = 1, max(ends) // RANGE_BYTES + 1
    while ranges > 1:
        height, ranges = height + 1, -(-ranges // FAN_OUT)
    return height


def _differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    a, b = left.withColumnRenamed("digest", "left_digest"), right.withColumnRenamed("digest", "right_digest")
    return a.join(b, keys, "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def _aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of both replicas: file, digest, length, left_offset and right_offset, null where a replica lacks the record.

    Equal records at one offset belong together; of the others, the first with a digest belongs to the first, and so on.
    """
    sides = [r.select("file", "offset", "length", "digest", F.lit(i).alias("side")) for i, r in enumerate((left, right))]
    placed = Window.partitionBy("file", "digest", "offset")
    rows = sides[0].unionByName(sides[1]).withColumn("stays", F.count("*").over(placed) == 2)
    nth = F.row_number().over(Window.partitionBy("file", "digest", "stays", "side").orderBy("offset"))
    offsets = [F.max(F.when(F.col("side") == i, F.col("offset"))).alias(name) for i, name in enumerate(("left_offset", "right_offset"))]
    return rows.withColumn("nth", nth).groupBy("file", "digest", "stays", "nth").agg(F.max("length").alias("length"), *offsets)


def _damage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of :func:`audit` for the records of differing ranges."""
    rows = _aligned(left, right).withColumn("intact", F.col("left_offset").isNotNull() & F.col("right_offset").isNotNull())
    for side in ("left", "right"):
        before = Window.partitionBy("file").orderBy(f"{side}_offset").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(f"{side}_gap", F.count_if("intact").over(before)).withColumn(
            f"{side}_last", F.last(F.when(F.col("intact"), F.col("digest")), ignorenulls=True).over(before))
    rows = store(rows, "aligned-records")
    moved = rows.where(F.col("intact") & ~F.col("left_last").eqNullSafe(F.col("right_last"))).select(
        "file", F.col("left_offset").alias("offset"), "length", F.col("digest").alias("left_digest"), F.col("digest").alias("right_digest"),
        F.lit("moved").alias("state"), "right_offset", F.col("length").alias("right_length"))
    # What stands at the same place between the same intact records is one record and its damaged copy.
    at = {side: F.col(f"{side}_offset") for side in ("left", "right")}
    on_left = at["left"].isNotNull()
    lost = rows.where(~F.col("intact")).withColumn("gap", F.when(on_left, F.col("left_gap")).otherwise(F.col("right_gap")))
    lost = lost.withColumn("place", F.row_number().over(Window.partitionBy("file", "gap", on_left).orderBy(F.coalesce(*at.values()))))
    pairs = lost.groupBy("file", "gap", "place").agg(*[
        F.max(F.when(at[side].isNotNull(), F.col(c))).alias(f"{side}_{name}")
        for side in at for name, c in (("offset", f"{side}_offset"), ("length", "length"), ("digest", "digest"))])
    state = F.when(F.col("right_digest").isNull(), "left only").when(F.col("left_digest").isNull(), "right only").otherwise("changed")
    return pairs.select(
        "file", F.coalesce("left_offset", "right_offset").alias("offset"), F.coalesce("left_length", "right_length").alias("length"),
        "left_digest", "right_digest", state.alias("state"), "right_offset", "right_length").unionByName(moved)


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas differ: file, offset, length, left_digest, right_digest, state, right_offset, right_length.

    ``offset`` and ``length`` are those of the left replica where it has the record. ``state`` is ``changed`` (of any
    length), ``left only``, ``right only``, or ``moved`` for an intact record that follows another one than on the left.
    Both tables have file, position and content. Records that only stand at another offset, as one before them grew or is
    missing, are intact. Records without bytes count for nothing. Where one of several equal records of a
    file is missing, those after it can count as moved. Null files form one file. Equal or empty replicas give an empty table.
    """
    named = [r.withColumn("file", F.coalesce(F.col("file").cast("string"), F.lit(""))) for r in (left, right)]
    left, right = (store(record_digests(r), "record-digests") for r in named)
    height = _height(left, right)
    left_nodes, right_nodes = (store(tree_nodes(r, height), "fixity-tree") for r in (left, right))
    keys = ["file", "node"]
    suspects = None
    for level in range(height, 0, -1):
        a, b = (n.where(F.col("level") == level).drop("level") for n in (left_nodes, right_nodes))
        if suspects is not None:
            above = suspects.select("file", F.col("node").alias("parent"))
            a, b = (
                n.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(above, ["file", "parent"], "left_semi").drop("parent")
                for n in (a, b))
        suspects = store(_differences(a, b, keys).select(*keys), "differing-ranges")
    place = F.floor(F.col("offset") / RANGE_BYTES)
    a, b = (r.withColumn("node", place).join(suspects, keys, "left_semi").drop("node") for r in (left, right))
    return _damage(a, b)
