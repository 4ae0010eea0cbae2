"""Collapse refetched raw rows into one row per message.

A message is fetched again by later runs (with higher views) and some rows
repeat verbatim. ``(channel_id, message_id)`` identifies a message; the
newest fetch describes it best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEY = ("channel_id", "message_id")


def newest_first() -> list[Column]:
    """Preference among fetches of one message: newest run, latest fetch, larger views."""
    return [F.col("fetch_run_id").desc(), F.col("fetched_at").desc(), F.col("views").desc_nulls_last()]


def earliest_run_first() -> list[Column]:
    """Preference for the first sighting: earliest run, then latest fetch and larger views in it."""
    return [F.col("fetch_run_id").asc(), F.col("fetched_at").desc(), F.col("views").desc_nulls_last()]


def pick_one_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ``order``.

    ``row_number() = 1`` is planned with a partial per-partition group limit
    before the shuffle, so repeated rows of a key are thinned out map-side.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def latest_messages(fetched: DataFrame, with_date_only: bool = True, tie_break: Sequence[Column] = ()) -> DataFrame:
    """One row per message: its newest fetch (``tie_break`` orders rows that tie).
    Rows without a sending date are dropped first when ``with_date_only`` (the
    filter reaches the Parquet scan)."""
    if with_date_only:
        fetched = fetched.filter(F.col("date_sent").isNotNull())
    return pick_one_per_key(fetched, MESSAGE_KEY, [*newest_first(), *tie_break])


def media_first() -> list[Column]:
    """Tie-break between otherwise equal fetches: a fetch with its media object first."""
    return [F.col("media").isNull().asc()]


def latest_snapshot(fetched: DataFrame) -> DataFrame:
    """Newest fetch of every message with how often and since when it was fetched.

    All three values come from one window partitioning, so one shuffle.
    """
    w_all = Window.partitionBy(*MESSAGE_KEY)
    w_pick = w_all.orderBy(*newest_first())
    return (
        fetched.select(
            "*",
            F.row_number().over(w_pick).alias("_pick"),
            F.size(F.collect_set("fetch_run_id").over(w_all)).cast("long").alias("fetch_count"),
            F.min("fetched_at").over(w_all).alias("first_fetched_at"),
        )
        .filter("_pick = 1")
        .drop("_pick")
    )
