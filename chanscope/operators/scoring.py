"""Daily average views per channel and the score of a message against it.

score = views / average views of the same channel on the same calendar day
(1.0 is average, 2.0 twice the expected). The average is an aggregate joined
back, not a window: partial sums are combined map-side, so a hot channel-day
never lands whole in one task. The aggregate has one row per channel-day;
adaptive execution broadcasts it when its measured size is small and splits
skewed partitions of the shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_average(messages: DataFrame, group: Sequence[str] = ("channel_id", "day"),
                  views: str = "views") -> DataFrame:
    """Mean of non-null views per group (0 when none), with row counts."""
    return messages.groupBy(*group).agg(
        F.coalesce(F.avg(views), F.lit(0.0)).alias("average_views"),
        F.count(F.lit(1)).alias("messages"),
        F.count(views).alias("with_views"),
    )


def score_columns(views: Column, average: Column) -> tuple[Column, Column]:
    """(score, average_difference): views (NULL as 0) against the average; both 0 when
    the average is not positive."""
    v = F.coalesce(views, F.lit(0)).cast("double")
    positive = average > 0
    score = F.when(positive, v / average).otherwise(F.lit(0.0))
    difference = F.when(positive, v - average).otherwise(F.lit(0.0))
    return score, difference


def with_day(df: DataFrame, ts: str = "date_sent", name: str = "day") -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(ts)))


def score_against_daily_average(messages: DataFrame, group: Sequence[str] = ("channel_id", "day"),
                                views: str = "views") -> DataFrame:
    """Attach ``average_views``, ``score`` and ``average_difference`` to every message.

    The average is taken over all given rows of the group, so callers filter by
    score, views or media only afterwards. Every row needs its group values
    (rows without them are dropped): the inner join lets both sides share one
    plan, so the input is computed and shuffled once and the exchange reused.
    """
    averages = daily_average(messages, group, views).select(*group, "average_views")
    joined = messages.join(averages, list(group), "inner")
    avg = F.col("average_views")
    score, difference = score_columns(F.col(views), avg)
    return joined.withColumn("average_views", avg).withColumn("score", score).withColumn(
        "average_difference", difference)
