"""Daily average views per channel on the stream of first-seen messages.

Only the first sighting of a message counts. One that was sent before the watermark of its fetch run (the latest
sending time seen in earlier runs, minus the allowed delay) is late and dropped, and its message is not counted
again. A day is closed, and its averages are written once, when the watermark for the next run has passed its end;
nothing that is kept later can fall into it.

Every micro-batch holds one or more whole fetch runs, in order; how many makes no difference to the result. It writes
to folders of its own under the output: ``runs`` (latest sending time of each run), ``sightings`` (first sightings)
and ``days`` (closed averages). A batch replayed after a failure rewrites these folders and looks only at those of
earlier batches, so a restart counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.operators.scoring import daily_average
from chanscope.operators.snapshot import earliest_run_first, pick_one_per_key
from chanscope.streaming.dedupe import KEY, emitted_before, unseen
from chanscope.streaming.sources import fetched_stream, read_parquet_if_present

DEFAULT_DELAY = dt.timedelta(days=2)
NO_DAYS = "channel_id long, day date, average_views double, messages long"
NO_REPORT = "fetch_run_id long, watermark timestamp_ntz, first_sightings long, late long"


def run_watermarks(runs: DataFrame, delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """fetch_run_id, watermark: latest sending time of all earlier runs less the delay; NULL if there is none.

    ``runs`` has one row per fetch run, so that the ordered window stays small.
    """
    earlier = Window.orderBy("fetch_run_id").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("fetch_run_id", (F.max("latest_sent").over(earlier) - F.lit(delay)).alias("watermark"))


def first_sightings(batch: DataFrame) -> DataFrame:
    """Per key the row of its earliest run: the latest fetch, then larger views, then the later sending time."""
    dated = batch.filter(F.col("date_sent").isNotNull())
    return pick_one_per_key(dated, KEY, [*earliest_run_first(), F.col("date_sent").desc()]).select(
        *KEY, "channel_id", "fetch_run_id", "date_sent", "views")


def add_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, delay: dt.timedelta) -> None:
    """Record the runs of a batch and their first sightings, and write the days that they close."""
    own = f"batch_id={batch_id}"
    batch.groupBy("fetch_run_id").agg(F.max("date_sent").alias("latest_sent")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{output}/runs/{own}")  # one row per run
    runs = spark.read.parquet(f"{output}/runs").filter(F.col("batch_id") <= batch_id)
    before, now = runs.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest_sent"))),
                           F.max("latest_sent")).first()

    new = unseen(first_sightings(batch), emitted_before(spark, f"{output}/sightings", batch_id))
    late = F.coalesce(F.col("date_sent") < F.col("watermark"), F.lit(False))
    new.join(F.broadcast(run_watermarks(runs, delay)), "fetch_run_id").withColumn("late", late).drop("watermark") \
        .write.mode("overwrite").parquet(f"{output}/sightings/{own}")

    day = F.to_date("date_sent")
    until, since = (now and (now - delay).date()), (before and (before - delay).date())  # first days still open
    if until and until != since:
        kept = spark.read.parquet(f"{output}/sightings").filter((F.col("batch_id") <= batch_id) & ~F.col("late"))
        closing = kept.filter((day < until) & ((day >= since) if since else F.lit(True)))
        daily_average(closing.withColumn("day", day)).drop("with_views") \
            .write.mode("overwrite").parquet(f"{output}/days/{own}")


def run_daily_average(spark: SparkSession, source: str, output: str, checkpoint: str,
                      delay: dt.timedelta = DEFAULT_DELAY, files_per_batch: int = 1) -> str:
    """Process every landed fetch run not processed yet, then stop."""
    query = (fetched_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: add_batch(spark, batch, batch_id, output, delay))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return output


def closed_days(spark: SparkSession, output: str) -> DataFrame:
    """channel_id, day, average_views, messages of every closed day."""
    days = read_parquet_if_present(spark, f"{output}/days")
    if days is None:
        return spark.createDataFrame([], NO_DAYS)
    return days.select("channel_id", "day", "average_views", "messages")


def late_report(spark: SparkSession, output: str, delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """Per fetch run its watermark, how many messages it saw first, and how many of them came too late to count."""
    runs = read_parquet_if_present(spark, f"{output}/runs")
    if runs is None:
        return spark.createDataFrame([], NO_REPORT)
    seen = spark.read.parquet(f"{output}/sightings").groupBy("fetch_run_id").agg(
        F.count(F.lit(1)).alias("first_sightings"), F.count_if("late").alias("late"))
    return run_watermarks(runs, delay).join(seen, "fetch_run_id", "left").select(
        "fetch_run_id", "watermark", F.coalesce("first_sightings", F.lit(0)).alias("first_sightings"),
        F.coalesce("late", F.lit(0)).alias("late"))
