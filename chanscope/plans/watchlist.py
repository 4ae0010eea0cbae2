"""The channel list as a job: collect what the listed channels sent lately, store what is new, report on each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.operators.ingest import new_part, normalise_types, stored_part
from chanscope.operators.merge import with_stored_flag
from chanscope.operators.scoring import score_against_daily_average, with_day
from chanscope.operators.snapshot import latest_messages
from chanscope.session import scratch_dir
from chanscope.sinks.files import write_parquet, write_version
from chanscope.sources.listing import channel_entries
from chanscope.sources.tables import STORED_TABLE, read_table

UNTIL = dt.datetime(2025, 3, 5)
DAYS = 7
MOST_MESSAGES = 500  # per channel


def listed_channels(watchlist: DataFrame, directory: DataFrame) -> DataFrame:
    """channel, channel_id: every name of the list once, with the channel that has exactly this username (the lowest
    id of several, NULL for an unknown name)."""
    named = directory.groupBy(F.col("username").alias("channel")).agg(F.min("channel_id").alias("channel_id"))
    return channel_entries(watchlist).select("channel").distinct().join(named, "channel", "left")


def recent_messages(fetched: DataFrame, channels: DataFrame, until: dt.datetime, days: int, most: int) -> DataFrame:
    """The newest messages of each channel in the ``days`` before ``until``, scored against each other by day."""
    instant = lambda time: F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    sent = F.col("date_sent")
    rows = fetched.filter((sent >= instant(until - dt.timedelta(days=days))) & (sent < instant(until)))
    listed = channels.filter(F.col("channel_id").isNotNull())
    newest = Window.partitionBy("channel_id").orderBy(F.desc("date_sent"), F.desc("message_id"))
    collected = latest_messages(rows.join(listed, "channel_id")).withColumn("_place", F.row_number().over(newest))
    return score_against_daily_average(with_day(collected.filter(F.col("_place") <= most).drop("_place")))


def run_watchlist(spark: SparkSession, root: str, out_root: str, until: dt.datetime = UNTIL, days: int = DAYS,
                  most: int = MOST_MESSAGES) -> tuple[str, DataFrame]:
    """Store the unseen messages of the listed channels in a new table version; returns it and the report.

    The report has a row for every listed name: its channel, a status (``unknown``, ``empty`` or ``collected``), how
    many collected messages were stored before and how many are new, and the best score. A name without a
    channel or messages doesn't keep the others from being collected.
    """
    watchlist, directory, fetched, archive = (
        read_table(spark, root, name)
        for name in ("channel_watchlist", "channel_directory", "fetched_messages", STORED_TABLE))
    channels = listed_channels(watchlist, directory)
    path = write_parquet(recent_messages(fetched, channels, until, days, most)
                         .withColumn("channel_username", F.col("channel")), f"{out_root}/collected")
    collected = spark.read.parquet(path)
    new = new_part(collected, archive, directory)
    version = write_version(normalise_types(stored_part(archive).unionByName(new, allowMissingColumns=True)),
                            f"{out_root}/messages")
    found = with_stored_flag(collected, archive).groupBy("channel").agg(
        F.count_if("stored").alias("stored"), F.count_if(~F.col("stored")).alias("new"),
        F.max("score").alias("best_score"))
    status = (F.when(F.col("channel_id").isNull(), "unknown").when(F.col("stored").isNull(), "empty")
              .otherwise("collected"))
    report = channels.join(found, "channel", "left").select(
        "channel", "channel_id", status.alias("status"), F.coalesce("stored", F.lit(0)).alias("stored"),
        F.coalesce("new", F.lit(0)).alias("new"), "best_score")
    return version, report


def watchlist_run(spark: SparkSession, root: str) -> DataFrame:
    """What every channel of the list gave in the week before the default time."""
    return run_watchlist(spark, root, scratch_dir(spark, "watchlist"))[1]


# Expected result as DuckDB SQL over the same tables (default parameters).
WATCHLIST_RUN_SQL = r"""
WITH names AS (
  SELECT DISTINCT c AS channel FROM (SELECT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS c FROM channel_watchlist)
  WHERE c <> '' AND NOT starts_with(c, '#')),
listed AS (
  SELECT channel, min(channel_id) AS channel_id FROM names LEFT JOIN channel_directory ON username = channel GROUP BY ALL),
latest AS (
  SELECT channel, f.channel_id, message_id, date_sent, views, row_number() OVER (PARTITION BY f.channel_id, message_id
    ORDER BY fetch_run_id DESC, fetched_at DESC, views DESC NULLS LAST) AS pick
  FROM fetched_messages f JOIN listed USING (channel_id)
  WHERE date_sent >= TIMESTAMP '2025-02-26' AND date_sent < TIMESTAMP '2025-03-05'),
collected AS (
  SELECT *, avg(views) OVER (PARTITION BY channel_id, CAST(date_sent AS DATE)) AS average FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY date_sent DESC, message_id DESC) AS place
    FROM latest WHERE pick = 1) WHERE place <= 500),
found AS (
  SELECT channel, count(*) AS messages, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM message_archive a
      WHERE a.username = c.channel AND a.message_id = c.message_id)) AS stored,
    max(CASE WHEN average > 0 THEN coalesce(views, 0) / average ELSE 0 END) AS best_score
  FROM collected c GROUP BY ALL)
SELECT channel, channel_id,
  CASE WHEN channel_id IS NULL THEN 'unknown' WHEN messages IS NULL THEN 'empty' ELSE 'collected' END AS status,
  coalesce(stored, 0) AS stored, coalesce(messages - stored, 0) AS new, best_score
FROM listed LEFT JOIN found USING (channel)"""
