"""Continuous ingest: every fetch run is appended to the stored message table as it arrives.

Each micro-batch is one run and leaves one version of the table, which keeps the folders of the version before it and
adds one with the messages that run brought, as complete records. Channel-day averages are taken over all of the run's
rows, before known keys are removed. A run processed again after a failure writes its own version anew, from the same
version before it, so a restart neither loses nor double counts a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.plans.catch_up import append_run, first_parts, run_candidates
from chanscope.sources.tables import STORED_TABLE, read_parts, write_parts
from chanscope.streaming.runs import process_runs


def version_of(versions: str, batch_id: int) -> str:
    return f"{versions.rstrip('/')}/batch_id={batch_id}"


def run_ingest_stream(spark: SparkSession, finished: str, stored: str, directory: DataFrame, versions: str,
                      checkpoint: str) -> str:
    """Append every announced run not processed yet to the stored table and return the folder of its last version.

    ``stored`` is the folder of tables to begin with. ``finished`` is described in ``chanscope.streaming.runs``.
    """
    known = {-1: read_parts(spark, version_of(versions, -1), STORED_TABLE)}  # versions by batch
    if known[-1] is None:
        known[-1] = first_parts(spark, stored, versions)
        write_parts(spark, version_of(versions, -1), STORED_TABLE, known[-1])
    while parts := read_parts(spark, version_of(versions, max(known) + 1), STORED_TABLE):
        known[max(known) + 1] = parts

    def on_run(run: int, rows: DataFrame, batch_id: int) -> None:
        version = version_of(versions, batch_id)
        known[batch_id] = append_run(spark, known[batch_id - 1], rows, run_candidates(rows), directory, run,
                                     f"{version}/rows")
        write_parts(spark, version, STORED_TABLE, known[batch_id], mode="overwrite")

    process_runs(spark, finished, checkpoint, on_run)
    return version_of(versions, max(known))


def appended_rows(messages: DataFrame) -> DataFrame:
    """The messages that runs brought, with the run that brought them."""
    return messages.where(F.col("entry_run").isNotNull()).select(
        "username", "message_id", "channel_id", "date_sent", "views", "average_views", "score",
        F.col("entry_run").alias("first_run"))
