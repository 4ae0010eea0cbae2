"""Keyed merge of fetched messages into the stored table.

The stored key is ``(username, message_id)``; a fetched row's key is
``(channel_username, message_id)``. Two NULL usernames are the same key, so
every key join uses null-safe equality (Spark plans ``<=>`` as an equi-join key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.values import label_value
from chanscope.operators.archive import first_row_per_key
from chanscope.operators.snapshot import pick_one_per_key

FETCH_KEY = ("channel_username", "message_id")


def run_rows(fetched: DataFrame, run: int | None = None) -> DataFrame:
    """Rows of one fetch run; ``None`` means the latest run in the table."""
    if run is None:
        latest = fetched.agg(F.max("fetch_run_id")).scalar()
        return fetched.filter(F.col("fetch_run_id") == latest)
    return fetched.filter(F.col("fetch_run_id") == F.lit(int(run)))


def stored_keys(archive: DataFrame) -> DataFrame:
    """Distinct stored keys, renamed so that they never clash with batch columns."""
    return archive.select(F.col("username").alias("_s_user"), F.col("message_id").alias("_s_id")).distinct()


def _matches(batch_user: Column, batch_id: Column) -> Column:
    return (batch_id == F.col("_s_id")) & batch_user.eqNullSafe(F.col("_s_user"))


def new_rows(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored (left anti join, NULL usernames equal)."""
    keys = stored_keys(archive)
    return batch.join(keys, _matches(batch["channel_username"], batch["message_id"]), "left_anti")


def with_stored_flag(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Batch rows with ``stored`` = whether their key is in the stored table."""
    keys = stored_keys(archive).withColumn("_hit", F.lit(True))
    joined = batch.join(keys, _matches(batch["channel_username"], batch["message_id"]), "left")
    return joined.withColumn("stored", F.coalesce("_hit", F.lit(False))).drop("_s_user", "_s_id", "_hit")


def ingest_counts(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Per channel: batch rows already stored and new ones."""
    flagged = with_stored_flag(batch, archive)
    return flagged.groupBy("channel_id").agg(
        F.count_if("stored").alias("existing"), F.count_if(~F.col("stored")).alias("new"))


def stored_labels(archive: DataFrame) -> DataFrame:
    """Label (0/1 or NULL) of the first stored row of every key."""
    first = first_row_per_key(archive)
    return first.select(F.col("username").alias("_s_user"), F.col("message_id").alias("_s_id"),
                        label_value("label").alias("_s_label"))


def carry_labels(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Every batch row with the label stored for its key (NULL when none)."""
    labels = stored_labels(archive)
    joined = batch.join(labels, _matches(batch["channel_username"], batch["message_id"]), "left")
    return joined.withColumn("label", F.col("_s_label")).drop("_s_user", "_s_id", "_s_label")


def latest_per_fetch_key(rows: DataFrame) -> DataFrame:
    """Per fetched key the row with the latest fetch, then larger views, then the lower channel id."""
    return pick_one_per_key(rows, FETCH_KEY, [
        F.col("fetch_run_id").desc(), F.col("fetched_at").desc(), F.col("views").desc_nulls_last(), F.col("channel_id")])


def keyed_update(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows updated from the batch by key: non-null batch views and text
    overwrite, everything else (labels included) stays."""
    fresh = latest_per_fetch_key(batch).select(
        F.col("channel_username").alias("_b_user"), F.col("message_id").alias("_b_id"),
        F.col("views").alias("_b_views"), F.col("message_text").alias("_b_text"))
    cond = (archive["message_id"] == F.col("_b_id")) & archive["username"].eqNullSafe(F.col("_b_user"))
    joined = archive.join(fresh, cond, "left")
    hit = F.col("_b_id").isNotNull()
    return (
        joined.withColumn("views", F.when(hit, F.coalesce("_b_views", "views")).otherwise(F.col("views")))
        .withColumn("message_text", F.when(hit, F.coalesce("_b_text", "message_text"))
                    .otherwise(F.col("message_text")))
        .withColumn("updated", hit)
        .drop("_b_user", "_b_id", "_b_views", "_b_text")
    )


def dedupe_keep_first(archive: DataFrame) -> DataFrame:
    """One stored row per key: the smallest archive_row."""
    return first_row_per_key(archive)
