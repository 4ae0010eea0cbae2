"""Relevance labels: annotators' label events applied to the stored table.

Events are reduced to one winner per key before they meet the stored rows, so
the join carries at most one event per key: the latest ``labelled_at``, ties
by the larger ``event_id`` (arrival order does not matter, a re-sent event
changes nothing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.values import label_value

VALID_LABELS = (0, 1)


def valid_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("label").isin(*VALID_LABELS))


def _winner_order() -> Column:
    return F.struct(F.col("labelled_at"), F.col("event_id"))


def latest_labels(events: DataFrame, key=("username", "message_id")) -> DataFrame:
    """Winner per key with the number of valid events and whether they disagree.

    A hash aggregate with map-side partial results, so a key with many events
    never needs all of them in one place.
    """
    win = F.max_by(F.struct("label", "labelled_at", "event_id"), _winner_order())
    return (
        valid_events(events).groupBy(*key)
        .agg(win.alias("_w"), F.count(F.lit(1)).alias("events"),
             (F.min("label") != F.max("label")).alias("conflicting"))
        .select(*key, "_w.label", "_w.labelled_at", "_w.event_id", "events", "conflicting")
    )


def _later(a_time: Column, a_id: Column, b_time: Column, b_id: Column) -> Column:
    """Whether event a is later than event b (b may be missing)."""
    return b_time.isNull() | (a_time > b_time) | ((a_time == b_time) & (a_id > b_id))


def apply_labels(archive: DataFrame, events: DataFrame) -> DataFrame:
    """Every stored row with its winning label event, if any.

    An event with a username applies to the row of that key; an event without
    one is an id-only request and applies to every row with that message id.
    ``label`` is the winner's label, else the stored label; ``labelled_at`` the
    winner's time.
    """
    winners = latest_labels(events)
    keyed = winners.filter(F.col("username").isNotNull()).select(
        F.col("username").alias("_k_user"), F.col("message_id").alias("_k_id"),
        F.col("label").alias("_k_label"), F.col("labelled_at").alias("_k_at"), F.col("event_id").alias("_k_ev"))
    by_id = winners.filter(F.col("username").isNull()).select(
        F.col("message_id").alias("_i_id"), F.col("label").alias("_i_label"),
        F.col("labelled_at").alias("_i_at"), F.col("event_id").alias("_i_ev"))
    rows = archive.join(keyed, (archive["username"] == F.col("_k_user")) & (archive["message_id"] == F.col("_k_id")),
                        "left")
    rows = rows.join(by_id, rows["message_id"] == F.col("_i_id"), "left")
    take_id = F.col("_i_ev").isNotNull() & _later(F.col("_i_at"), F.col("_i_ev"), F.col("_k_at"), F.col("_k_ev"))
    label = F.when(take_id, F.col("_i_label")).when(F.col("_k_ev").isNotNull(), F.col("_k_label"))
    at = F.when(take_id, F.col("_i_at")).when(F.col("_k_ev").isNotNull(), F.col("_k_at"))
    return (
        rows.withColumn("label_event", F.when(take_id, F.col("_i_ev")).otherwise(F.col("_k_ev")))
        .withColumn("labelled_at", at)
        .withColumn("label", F.coalesce(label, label_value("label")).cast("int"))
        .drop("_k_user", "_k_id", "_k_label", "_k_at", "_k_ev", "_i_id", "_i_label", "_i_at", "_i_ev")
    )


def apply_labels_by_id(archive: DataFrame, events: DataFrame) -> DataFrame:
    """Labels matched by message id alone: a request labels every stored row with
    that id, whatever its channel."""
    winners = latest_labels(events, key=("message_id",)).select(
        F.col("message_id").alias("_i_id"), F.col("label").alias("_i_label"))
    rows = archive.join(winners, archive["message_id"] == F.col("_i_id"), "left")
    return rows.withColumn("label", F.coalesce(F.col("_i_label"), label_value("label")).cast("int")) \
        .drop("_i_id", "_i_label")


def match_requests(events: DataFrame, archive: DataFrame) -> DataFrame:
    """Every event with the number of stored rows it refers to (0 when none).

    Stored rows are first counted per key and per id, so an event meets one
    count row instead of every matching stored row.
    """
    per_key = archive.groupBy("username", "message_id").agg(F.count(F.lit(1)).alias("_n_key")) \
        .filter(F.col("username").isNotNull()) \
        .select(F.col("username").alias("_k_user"), F.col("message_id").alias("_k_id"), "_n_key")
    per_id = archive.groupBy("message_id").agg(F.count(F.lit(1)).alias("_n_id")) \
        .select(F.col("message_id").alias("_i_id"), "_n_id")
    rows = events.join(per_key, (events["username"] == F.col("_k_user")) & (events["message_id"] == F.col("_k_id")),
                       "left")
    rows = rows.join(per_id, rows["message_id"] == F.col("_i_id"), "left")
    matched = F.when(F.col("username").isNull(), F.coalesce("_n_id", F.lit(0))).otherwise(
        F.coalesce("_n_key", F.lit(0)))
    return rows.withColumn("matched_rows", matched.cast("long")).drop("_k_user", "_k_id", "_n_key", "_i_id", "_n_id")


def uniform_draw(row_id: Column, seed: int) -> Column:
    """A repeatable uniform number in [0, 1) per row id and seed, independent of partitioning."""
    bits = F.xxhash64(row_id, F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def fill_random_labels(rows: DataFrame, seed: int = 42, id_col: str = "archive_row") -> DataFrame:
    """Missing labels drawn as 1 with probability p = observed share of 1s.

    p is a scalar subquery over the labelled rows; each draw depends only on the
    row id and the seed.
    """
    p = rows.agg(F.avg(F.col("label").cast("double"))).scalar()
    drawn = F.when(uniform_draw(F.col(id_col), seed) < p, F.lit(1)).otherwise(F.lit(0))
    return rows.select(
        "*",
        F.col("label").isNull().alias("filled"),
    ).withColumn("label", F.coalesce(F.col("label"), drawn).cast("int"))
