"""Current state of records as pulls and tombstones arrive, in any order.

The state of a record key is two monotone aggregates: its newest version
(``max_by`` on pull time, file, row) and its newest tombstone (``max``).
Merging new rows into a state is therefore re-aggregating the union, which is
idempotent (merging a batch twice changes nothing) and order-free (a late old
version never wins, and a tombstone stays in the state to delete any version
pulled at or before it, however late that version arrives).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import jget, parse_document
from chalkline.operators.current import KEY, ORDER_COLUMNS
from chalkline.sinks import log
from chalkline.sources.tables import ENVELOPE_SCHEMA

STATE_COLUMNS = [*KEY, "best", "deleted_at"]
# Batches that readers merge before they are folded into one.
COMPACT_AFTER = 50


def _events(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """Pulls and tombstones as one stream of keyed events."""
    def keyed(df: DataFrame, kind: str) -> DataFrame:
        d = df.where(F.col("v").isNotNull()).select(
            "tenant_code", "api_year", "name", *ORDER_COLUMNS, "v", parse_document("v").alias("doc")
        )
        return d.select(
            "tenant_code", "api_year", "name", jget("doc", "$.id").alias("record_id"),
            *ORDER_COLUMNS, "v", F.lit(kind).alias("kind"),
        )

    return keyed(records, "pull").unionByName(keyed(deletes, "tomb"))


def state_of(events: DataFrame) -> DataFrame:
    """Aggregate keyed events into the state: newest version and newest tombstone per key."""
    pull = F.col("kind") == "pull"
    best = F.max_by(
        F.when(pull, F.struct(*ORDER_COLUMNS, "v")),
        F.when(pull, F.struct(*ORDER_COLUMNS)),
    )
    return events.groupBy(*KEY).agg(
        best.alias("best"),
        F.max(F.when(F.col("kind") == "tomb", F.col("pull_timestamp"))).alias("deleted_at"),
    )


def pull_state(records: DataFrame, deletes: DataFrame) -> DataFrame:
    """State of a batch of pulls and tombstones."""
    return state_of(_events(records, deletes))


def merge_state(state: DataFrame, records: DataFrame, deletes: DataFrame) -> DataFrame:
    """State after merging new pulls and tombstones into a previous state."""
    return merge_states(state, pull_state(records, deletes))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Newest version and newest tombstone of each key in two states."""
    return newest_state(old.select(*STATE_COLUMNS).unionByName(new.select(*STATE_COLUMNS)))


def newest_state(rows: DataFrame) -> DataFrame:
    """One state row per key from any number of them."""
    return rows.groupBy(*KEY).agg(
        F.max_by("best", F.struct(*[F.col("best").getField(c) for c in ORDER_COLUMNS])).alias("best"),
        F.max("deleted_at").alias("deleted_at"),
    )


def current_from_state(state: DataFrame) -> DataFrame:
    """Current records of a state: a newest version not deleted at or after it."""
    s = state.where(F.col("record_id").isNotNull() & F.col("best").isNotNull())
    s = s.where(F.col("deleted_at").isNull() | (F.col("deleted_at") < F.col("best.pull_timestamp")))
    return s.select(*KEY, F.col("best.pull_timestamp").alias("pull_timestamp"), F.col("best.v").alias("v"))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder."""
    p = path.rstrip("/")
    return p[:-1] + f"[{p[-1]}]"


def start_current_state(
    spark: SparkSession, records_path: str, deletes_path: str, names, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Keep the state table of some resources up to date from two landing streams.

    Each micro-batch adds its own state to a log. Adding a batch again changes nothing, so a restart from the checkpoint neither loses nor repeats.
    """
    names = list(names)

    def source(path: str) -> DataFrame:
        r = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(stream_path(path)).where(F.col("name").isin(names))

    events = _events(source(records_path), source(deletes_path))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(out_dir, state_of(batch))

    w = events.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def merge_into(out_dir: str, new: DataFrame) -> None:
    """Add the state of a batch. Only the batch is written; readers merge it with what is there.

    Once COMPACT_AFTER batches have come, they are folded into one. Adding a batch again changes nothing.
    """
    spark = new.sparkSession
    log.append(new.select(*STATE_COLUMNS), out_dir)
    if len(log.live_segments(spark, out_dir)) > COMPACT_AFTER:
        log.compact(spark, out_dir, newest_state)


def read_latest_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state after the last batch that :func:`merge_into` added."""
    state = log.read(spark, out_dir, newest_state)
    if state is None:
        raise FileNotFoundError(f"no state under {out_dir}")
    return state.select(*STATE_COLUMNS)
