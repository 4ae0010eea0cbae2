"""The stored message table as the search, label and model jobs see it.

The stored table keeps every column as written by earlier ingest runs: dates,
scores and labels as text. ``stored_view`` adds typed columns next to them
(channel, date, score_value, label_value) without dropping any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.values import channel_title, finite_number, label_value, wall_clock

# Message key of the stored table. NULL usernames are a key value of their own.
KEY = ("username", "message_id")


def stored_view(archive: DataFrame) -> DataFrame:
    """Archive rows with typed channel, date, score and label columns added."""
    return archive.select(
        "*",
        channel_title("title").alias("channel"),
        wall_clock("date_sent").alias("date"),
        finite_number("score").alias("score_value"),
        label_value("label").alias("label_value"),
    )


def first_row_per_key(archive: DataFrame, order: Column | str = "archive_row") -> DataFrame:
    """Keep the first row of every key (smallest ``archive_row``).

    Grouping treats NULL usernames as equal. ``row_number() = 1`` lets Catalyst
    insert a partial group limit before the shuffle on the key.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col(order) if isinstance(order, str) else order)
    return archive.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
