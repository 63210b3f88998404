"""Mix sources to target weights by weighted fair queueing.

Every document, in a shuffled order of its source, gets a virtual time: the words its
source has served by then divided by the source's target. Sorting all sources by that
time serves each in proportion to its target, and the mix ends at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chalkline.llm.common import documents, store, word_count

# Weights of the sources in code point order, null last, repeating.
WEIGHTS = (5, 2, 1)
# No document is taken more often, so no source can give more than this many times its size.
MOST_REPEATS = 3
# Documents whose running total one task computes.
RUN_ROWS = 1000
# Steps of virtual time in which the end of the mix is looked for.
TIME_STEPS = 10_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add weight and target to one row per source with its size.

    All sizes together are shared out by weight. A target stops at ``most_repeats`` times
    its source's size; the excess goes to the others by weight until none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(by_name) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("place", place).withColumn(
        "weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources reach their limits in the order of limit over weight. With those before it at their
    # limits, what is left per unit of weight is the level at which the others fill up.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / open_weight)
    holds = F.col("limit") / F.col("weight") >= F.col("level") * (1 - 1e-12)
    level = F.first(F.when(holds, F.col("level")), ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn("target", F.least("limit", F.col("weight") * level)).select(
        "source", "place", "source_size", "n_docs", "weight", "target")


def _share(key: Column) -> Column:
    """A number in [0, 1) from the high bits of a hash."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, ``taken`` and ``times``.

    ``times`` says how often the document is in the mix, 0 to ``most_repeats``, and ``taken`` how many
    words the mix takes from it that way. The order is a hash of doc_id and ``seed``, so reruns agree. A null text has
    no words; null sources form one source of their own. Repeated rows count as documents of their own
    and, as they can't be told apart, may swap places. An empty table gives an empty one.
    """
    sizes = store(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("turn")),
        "mix-sizes")
    sources = store(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), weights, most_repeats), "mix-targets")
    # A source's shuffled order is cut into runs of about RUN_ROWS documents; a hot source has many.
    runs = F.ceil(F.col("n_docs") / RUN_ROWS)
    named = sizes.withColumnRenamed("source", "own_source")
    queue = named.join(sources, F.col("own_source").eqNullSafe(F.col("source"))).withColumn(
        "run", F.floor(_share(F.col("turn")) * runs))
    totals = queue.groupBy("place", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("place", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "run").orderBy(F.shiftrightunsigned("turn", 11), "turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = F.col("offset") + F.sum("size").over(within)
    # Halfway through a document: whoever ends there is as near to its target as whole documents allow.
    queue = queue.join(offsets, ["place", "run"]).withColumn("served", served - F.col("size") / 2)
    queue = store(queue.select("doc_id", "source", "place", "size", "source_size", "target", "served"), "mix-queue")
    end = _end_of_mix(queue, most_repeats)
    times = sum(
        (F.when(_virtual_time(n) <= F.lit(end), 1).otherwise(0) for n in range(most_repeats)), F.lit(0))
    return queue.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken"), times.alias("times"))


def _virtual_time(repeat: int) -> Column:
    """When a document's turn comes in the given pass over its source; 1 is when the source has its target."""
    return F.when(F.col("target") > 0, (F.col("served") + repeat * F.col("source_size")) / F.col("target"))


def _end_of_mix(queue: DataFrame, most_repeats: int) -> float:
    """The virtual time at which all sources together have served the total budget."""
    turns = queue.where(F.col("target") > 0).select(
        "size", "place", "doc_id", F.explode(F.array(*[_virtual_time(n) for n in range(most_repeats)])).alias("time"))
    # Every source has its target at time 1, so the end is near it; what comes after 2 can't matter.
    step = F.floor(F.least(F.col("time"), F.lit(2.0)) * (TIME_STEPS // 2))
    steps = turns.groupBy(step.alias("step")).agg(F.sum("size").alias("words"))
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = queue.agg(F.sum("size")).first()[0] or 0
    reached = steps.withColumn("until", F.sum("words").over(running)).where(F.col("until") >= budget).orderBy("step").first()
    if reached is None:
        return float(most_repeats)
    order = Window.orderBy("time", "place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        turns.where(step == reached["step"])
        .withColumn("until", F.sum("size").over(order) + F.lit(reached["until"] - reached["words"]))
        .where(F.col("until") - F.col("size") / 2 <= budget)
        .agg(F.max("time")).first()[0]
    )
    return float(last) if last is not None else reached["step"] / (TIME_STEPS // 2)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents, by words, to the default weights of their sources."""
    return mix_sources(documents(spark, root))
