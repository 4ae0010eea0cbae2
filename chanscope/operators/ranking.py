"""Ranks over a whole sorted table without funnelling it through one task.

A window without ``partitionBy`` moves every row into a single partition. The
rank of every row is instead computed from a range-partitioned sort: each row
knows its partition and its position inside it, and a tiny per-partition
count table (one row per partition, so its size is bounded by the partition
count) supplies the offset of every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.session import ensure_checkpoint_dir


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (which must be a total order).

    The sorted, tagged rows are checkpointed to the shared checkpoint folder so
    that the counts and the rows come from one and the same sort, and the
    lineage is cut before the offsets are joined back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + position + 1)
        .drop("_part", "_mono", "_offset")
    )


def with_page_rank(page: DataFrame, order: Sequence[Column], offset: int, name: str = "rank") -> DataFrame:
    """Rank rows of an already limited page (at most a page of rows) from ``offset + 1``."""
    w = Window.orderBy(*order)
    return page.withColumn(name, (F.row_number().over(w) + F.lit(offset)).cast("long"))


def with_running_totals(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
                        prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this one
    in ``order``, computed per range partition plus partition offsets (no
    single-task window over the whole table)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    totals = tagged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in columns])
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_part")
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_part", "_mono", *[f"_o_{c}" for c in columns])
