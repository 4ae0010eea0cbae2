"""Mixes document sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size`` times. Documents are
ordered by size within their source, their expected copies are summed up in that order, a random
offset is added, and a document is taken once for every whole number its part of the sum crosses.
So each document is taken the rounded-down or rounded-up expected number of times, and all sizes are
represented in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.tables import saved, unused_name
from chanscope.operators.ranking import with_global_rank
from chanscope.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # of the sources by name, repeating
SHARE = 1.5  # size of the mix, as a multiple of all documents
MOST_COPIES = 2.0  # most words a source gives, as a multiple of its size
SEED = 17
OFFSETS = 16  # random offsets tried per source; the one that comes nearest to the target is used

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    ``share`` of the total size is divided by weight. A source gives at most ``most`` times its size; what
    it can't give goes to the others by weight. With the limits sorted per unit of weight, that final
    division is the highest level that any number of sources at their limits leaves to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_place") % len(weights) + 1)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    level = ((F.lit(share) * F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (
        sizes.withColumn("_place", (F.row_number().over(by_name) - 1).cast("int"))
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(Window.partitionBy()))
        .withColumn("target", F.least("_limit", F.col("_weight") * F.col("_level")))
        .drop("_place", "_weight", "_limit", "_level")
    )


def crossed(rank: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers that the running sum of ``rate`` crosses at ``rank`` (from 1) after adding ``offset``."""
    return (F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)).cast("long")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Add size, source_size, target and copies to documents (doc_id, source, size and any other columns).

    A null source is a source of its own. Repeated rows are documents of their own. A source without words
    has target 0 and gives nothing. The same documents and seed give the same copies.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    ranked = with_global_rank(docs, order, "_rank")
    sources = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_rank").alias("_first"))
    rates = (
        source_targets(sources, weights, share, most)
        .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumnRenamed("source", "_source")
    )
    rank = F.col("_rank") - F.col("_first") + 1
    offsets = [(F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "_source"), F.lit(1 << 20)) / F.lit(float(1 << 20)))
               for k in range(OFFSETS)]
    rated = ranked.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    missed = rated.groupBy("_source").agg(*[
        F.abs(F.sum(crossed(rank, F.col("_rate"), offset) * F.col("size")) - F.first("target")).alias(f"_miss{k}")
        for k, offset in enumerate(offsets)])
    best = F.array_min(F.array(*[F.struct(F.col(f"_miss{k}").alias("_miss"), offset.alias("_offset"))
                                 for k, offset in enumerate(offsets)]))
    chosen = rates.join(missed.withColumnRenamed("_source", "_missed"),
                        F.col("_source").eqNullSafe(F.col("_missed"))).withColumn("_offset", best["_offset"])
    return (
        ranked.join(chosen, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", crossed(rank, F.col("_rate"), F.col("_offset")))
        .select(*docs.columns, "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as it is taken, with its own columns.

    Only ids, sources and sizes are ranked; the texts meet the result by a hash, so that long ones don't end up side by
    side. Rows equal in doc_id, source and text share the copies of all of them.
    """
    key, times, rows = (unused_name(docs, name) for name in ("row", "times", "rows"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    taken = (with_copies(keyed.select(key, "doc_id", "source", word_count(F.col("text")).alias("size")), **settings)
             .groupBy(key).agg(F.sum("copies").alias(times), F.count(F.lit(1)).alias(rows)).where(F.col(times) > 0))
    number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    share = F.floor(F.col(times) * number / F.col(rows)) - F.floor(F.col(times) * (number - 1) / F.col(rows))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (
        keyed.join(saved(taken), key).select(*columns, share.cast("int").alias(times)).where(F.col(times) > 0)
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(times)).select(*columns)
    )


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the ``documents`` table takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
