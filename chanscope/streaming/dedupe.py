"""Continuous de-duplication of fetched rows by message key.

Each micro-batch (one whole fetch run) is reduced to the preferred row of
every key it holds: the latest fetch, then larger views. Keys already emitted by earlier batches are
removed with an anti join against the output (NULL usernames are one key),
and the rest is written to the batch's own folder. A batch replayed after a
failure rewrites only its folder and only sees the output of earlier batches,
so a restarted query never emits a key twice and never loses one.

All work stays in the JVM; the micro-batch is an ordinary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators.snapshot import earliest_run_first, pick_one_per_key
from chanscope.streaming.runs import process_runs
from chanscope.streaming.sources import read_parquet_if_present

KEY = ("channel_username", "message_id")
OUTPUT_COLUMNS = ("channel_username", "message_id", "channel_id", "fetch_run_id", "date_sent", "views")
OUTPUT_SCHEMA = ("channel_username string, message_id long, channel_id long, fetch_run_id long, "
                 "date_sent timestamp_ntz, views long")


def first_sightings(batch: DataFrame) -> DataFrame:
    """Per key of a batch, its preferred dated row."""
    dated = batch.filter(F.col("date_sent").isNotNull())
    return pick_one_per_key(dated, KEY, earliest_run_first()).select(*OUTPUT_COLUMNS)


def emitted_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """Keys written by batches before ``batch_id`` (None before the first write)."""
    written = read_parquet_if_present(spark, output, f"{OUTPUT_SCHEMA}, batch_id long")
    if written is None:
        return None
    done = written.filter(F.col("batch_id") < batch_id)
    return done.select(F.col("channel_username").alias("_k_user"), F.col("message_id").alias("_k_id"))


def unseen(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    if known is None:
        return rows
    cond = (rows["message_id"] == F.col("_k_id")) & rows["channel_username"].eqNullSafe(F.col("_k_user"))
    return rows.join(known, cond, "left_anti")


def run_dedupe(spark: SparkSession, finished: str, output: str, checkpoint: str) -> str:
    """Process every announced fetch run not processed yet, then stop. ``finished`` is described in
    ``chanscope.streaming.runs``."""

    def on_run(run: int, rows: DataFrame, batch_id: int) -> None:
        fresh = unseen(first_sightings(rows), emitted_before(spark, output, batch_id))
        fresh.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    process_runs(spark, finished, checkpoint, on_run)
    return output


def deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """Every key emitted so far, once."""
    written = read_parquet_if_present(spark, output)
    if written is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return written.select(*OUTPUT_COLUMNS)
