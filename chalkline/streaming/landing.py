"""Exactly-once loading of newly landed raw rows as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.sinks.raw import append_files
from chalkline.sources.tables import ENVELOPE_SCHEMA
from chalkline.streaming.state import stream_path

def start_raw_stream(
    spark: SparkSession, source_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Append each newly landed row once to a raw table partitioned by tenant and year.

    The checkpoint records what each micro-batch read. Beside it, a manifest lists the
    landed files loaded so far, and only rows of these are compared with stored ones; so a batch
    re-run after a failure, a restart, or a file landed twice adds nothing twice.
    """
    r = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = r.parquet(stream_path(source_path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_files(batch, target, f"{checkpoint}-files", ["tenant_code", "api_year"])

    w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
