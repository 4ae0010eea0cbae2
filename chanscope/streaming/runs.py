"""Fetch runs as a stream: one finished run is one micro-batch, however many files it has.

The fetcher writes a run's files to a folder of its own and then announces the run with one line in a small table. That
table is the stream. A single query goes through it line by line and reads the folder that each line names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.schema import FETCHED
from chanscope.streaming.sources import file_stream

FINISHED_RUN = T.StructType([T.StructField("fetch_run_id", T.LongType()), T.StructField("path", T.StringType())])


def announce_runs(spark: SparkSession, finished: str, folders: dict[int, str]) -> None:
    """Tell the streams over ``finished`` that all rows of these fetch runs are in their folders.

    One task writes one small file per run, in the order of the runs, in which streams take the files.
    """
    lines = spark.createDataFrame(sorted(folders.items()), FINISHED_RUN).coalesce(1)
    lines.sortWithinPartitions("fetch_run_id").write.mode("append").option("maxRecordsPerFile", 1).parquet(finished)


def process_runs(spark: SparkSession, finished: str, checkpoint: str, on_run: Callable[[int, DataFrame, int], None]) -> None:
    """Call ``on_run`` with every announced run not processed yet, its rows and its batch number, in order, then stop.

    After a failure the last run may come again, with the same number.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        for line in batch.collect():  # one file of one line
            rows = spark.read.schema(FETCHED).parquet(line["path"])
            on_run(line["fetch_run_id"], rows.withColumn("fetch_run_id", F.lit(line["fetch_run_id"])), batch_id)

    query = (file_stream(spark, finished, FINISHED_RUN, 1).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
