"""Ingest of fetch runs into the stored message table.

Order matters: the channel-day average is taken over the whole fetched batch
(already stored messages included) before the stored keys are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.links import embed_snippet, message_url
from chanscope.functions.media import media_type
from chanscope.functions.values import label_value, wall_clock
from chanscope.operators.archive import first_row_per_key
from chanscope.operators.merge import latest_per_fetch_key, new_rows
from chanscope.operators.ranking import with_global_rank
from chanscope.operators.scoring import daily_average, score_columns

INTEGER_COLUMNS = ("views", "members_count", "media_size")
TEXT_COLUMNS = ("title", "message_text", "url", "embed", "media_type", "media_caption")
# Columns that new stored rows take over from the channel directory and from the fetched message.
CHANNEL_DETAILS = ("title", "members_count", "description", "creation_date", "verified", "restricted")
MESSAGE_DETAILS = ("forwards", "replies", "forwarded_from", "reply_to", "mentioned", "edit_date", "sender_id")


def with_run_average(batch: DataFrame, per_run: bool = False) -> DataFrame:
    """Batch rows with the mean views of their channel-day within the batch, or within each fetch run of it."""
    key = ["fetch_run_id"] * per_run + ["channel_id", "day"]
    batch = batch.withColumn("day", F.to_date("date_sent"))
    return batch.join(daily_average(batch, key).select(*key, "average_views"), key, "inner")


def normalise_types(df: DataFrame) -> DataFrame:
    """Integer columns never NULL (0), text columns never NULL (''). Keys stay as they are."""
    integers = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in INTEGER_COLUMNS if c in df.columns}
    return df.withColumns(integers | {c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS if c in df.columns})


def stored_part(archive: DataFrame) -> DataFrame:
    """First stored row per key with all its columns, typed, rescored from its stored average."""
    score, difference = score_columns(F.col("views"), F.col("average_views"))
    return first_row_per_key(archive).withColumns({
        "date_sent": wall_clock("date_sent"), "views": F.coalesce("views", F.lit(0)).cast("long"),
        "average_difference": difference, "score": score, "label": label_value("label"), "source": F.lit("stored")})


def complete_rows(fresh: DataFrame, directory: DataFrame, number: Column, *kept: str) -> DataFrame:
    """Fetched rows with an average as complete stored rows, with channel details, links, score and media; ``number``
    becomes their archive_row. Columns named in ``kept`` stay as well."""
    details = directory.select("channel_id", *[F.col(c).alias(f"_d_{c}") for c in CHANNEL_DETAILS])
    u, c, m = F.col("channel_username"), F.col("channel_id"), F.col("message_id")
    score, difference = score_columns(F.col("views"), F.col("average_views"))
    return fresh.join(details, "channel_id", "left").select(
        number.cast("long").alias("archive_row"), u.alias("username"), "message_id", "channel_id",
        *[F.col(f"_d_{c}").alias(c) for c in CHANNEL_DETAILS], "message_text", "date_sent",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        message_url(u, c, m).alias("url"), embed_snippet(u, c, m).alias("embed"),
        "average_views", difference.alias("average_difference"), score.alias("score"),
        media_type("media").alias("media_type"), F.col("media.size").alias("media_size"),
        F.col("media.caption").alias("media_caption"), *MESSAGE_DETAILS, F.lit(None).cast("int").alias("label"),
        F.lit("new").alias("source"), *kept,
    )


def new_part(scored: DataFrame, archive: DataFrame, directory: DataFrame) -> DataFrame:
    """Unseen keys of fetched rows with an average as complete stored rows, numbered after the stored ones."""
    fresh = with_global_rank(latest_per_fetch_key(new_rows(scored, archive)),
                             [F.col("channel_username").asc_nulls_last(), F.col("message_id")], "_place")
    last = archive.agg(F.coalesce(F.max("archive_row"), F.lit(0))).scalar()
    return complete_rows(fresh, directory, last + F.col("_place"))


def merge_run(archive: DataFrame, batch: DataFrame, directory: DataFrame) -> DataFrame:
    """Stored rows plus the batch's new keys, one row per key, types normalised.

    ``batch`` is one fetch run; rows without a sending date are ignored and rows
    repeated verbatim count once. Columns that only one side has are NULL in the other.
    """
    batch = batch.filter(F.col("date_sent").isNotNull()).dropDuplicates()
    new = new_part(with_run_average(batch), archive, directory)
    return normalise_types(stored_part(archive).unionByName(new, allowMissingColumns=True))


def upsert_snapshots(archive: DataFrame, fetched: DataFrame, directory: DataFrame) -> DataFrame:
    """Merge the newest fetch of every message into the stored table: views and
    score of known messages refresh, new keys are added, labels never change."""
    fresh = with_run_average(latest_per_fetch_key(fetched.filter(F.col("date_sent").isNotNull())))
    newest = fresh.select(F.col("channel_username").alias("_f_user"), F.col("message_id").alias("_f_id"),
                          F.col("views").alias("_f_views"), F.col("average_views").alias("_f_average"))
    known = stored_part(archive).join(
        newest, (F.col("message_id") == F.col("_f_id")) & F.col("username").eqNullSafe(F.col("_f_user")), "left")
    known = known.withColumns({
        "views": F.coalesce("_f_views", "views"),
        "average_views": F.when(F.col("_f_id").isNotNull(), F.col("_f_average")).otherwise(F.col("average_views"))})
    score, difference = score_columns(F.col("views"), F.col("average_views"))
    known = known.withColumns({"score": score, "average_difference": difference}).drop(*newest.columns)
    return normalise_types(known.unionByName(new_part(fresh, archive, directory), allowMissingColumns=True))
