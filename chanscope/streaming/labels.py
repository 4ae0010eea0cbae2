"""Current label per message from the stream of label events.

A streaming aggregate keeps, per key, the maximum of (labelled_at, event_id,
label): the latest label event wins, a late event with an older time never
replaces a newer one, and a re-sent event changes nothing. Each micro-batch
appends the keys it changed to an update log (one folder per batch id,
rewritten whole if the batch is replayed after a failure); the current table
is the latest entry per key of that log, and ``write_current_labels`` compacts
it into a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.sinks.files import new_version_path
from chanscope.streaming.sources import label_event_stream, read_parquet_if_present

KEY = ("username", "message_id")


def label_state_stream(events: DataFrame) -> DataFrame:
    valid = events.filter(F.col("label").isin(0, 1))
    return valid.groupBy(*KEY).agg(F.max(F.struct("labelled_at", "event_id", "label")).alias("winner"))


def run_label_stream(spark: SparkSession, source: str, updates: str, checkpoint: str,
                     files_per_batch: int = 1) -> str:
    def append_updates(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEY, "winner.label", "winner.labelled_at", "winner.event_id")
        rows.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    query = (label_state_stream(label_event_stream(spark, source, files_per_batch)).writeStream
             .outputMode("update").foreachBatch(append_updates).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return updates


def write_current_labels(spark: SparkSession, updates: str, table_root: str) -> str:
    """Compact the update log into a new version of the current-label table and
    return its path (versions are never written over)."""
    version = new_version_path(table_root)
    current_labels(spark, updates).write.parquet(version)
    return version


def current_labels(spark: SparkSession, updates: str) -> DataFrame:
    """The upserted label table: per key the entry of the latest batch that changed it."""
    log = read_parquet_if_present(spark, updates)
    if log is None:
        return spark.createDataFrame([], "username string, message_id long, label int, "
                                         "labelled_at timestamp_ntz, event_id long")
    latest = log.groupBy(*KEY).agg(F.max_by(F.struct("label", "labelled_at", "event_id"), "batch_id").alias("c"))
    return latest.select(*KEY, "c.label", "c.labelled_at", "c.event_id")
