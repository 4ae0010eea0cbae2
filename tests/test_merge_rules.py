"""Keys, merges, labels and averages on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from chanscope.operators.labels import apply_labels, fill_random_labels, latest_labels
from chanscope.operators.merge import carry_labels, new_rows
from chanscope.operators.scoring import score_against_daily_average

T0 = dt.datetime(2025, 1, 1, 10)


def test_daily_average_edge_cases(spark):
    rows = [(1, 1, dt.date(2025, 1, 1), None), (1, 2, dt.date(2025, 1, 1), 10), (1, 3, dt.date(2025, 1, 1), 20),
            (2, 1, dt.date(2025, 1, 1), None), (2, 2, dt.date(2025, 1, 1), 0)]
    df = spark.createDataFrame(rows, "channel_id long, message_id long, day date, views long")
    got = {(r.channel_id, r.message_id): (r.average_views, r.score) for r in score_against_daily_average(df).collect()}
    assert got[(1, 1)] == (15.0, 0.0) and got[(1, 2)] == (15.0, 10 / 15) and got[(1, 3)] == (15.0, 20 / 15)
    assert got[(2, 1)] == (0.0, 0.0) and got[(2, 2)] == (0.0, 0.0)


def test_null_username_is_one_key(spark):
    stored = spark.createDataFrame([(1, None, "1"), (2, "a", "0.0")], "message_id long, username string, label string")
    stored = stored.withColumn("archive_row", F.monotonically_increasing_id())
    batch = spark.createDataFrame([(1, None), (1, "a"), (2, "a"), (3, None)],
                                  "message_id long, channel_username string")
    assert sorted((r.message_id, r.channel_username) for r in new_rows(batch, stored).collect()) == \
        [(1, "a"), (3, None)]
    labels = {(r.message_id, r.channel_username): r.label for r in carry_labels(batch, stored).collect()}
    assert labels == {(1, None): 1, (1, "a"): None, (2, "a"): 0, (3, None): None}


def test_labels_by_key_and_by_id(spark):
    archive = spark.createDataFrame(
        [(1, 1, "a", None), (2, 1, "b", "1.0"), (3, 2, None, ""), (4, 3, "c", "0")],
        "archive_row long, message_id long, username string, label string")
    events = spark.createDataFrame([
        (1, 1, "a", 1, T0), (2, 1, "a", 0, T0 - dt.timedelta(days=1)),   # older event never wins
        (3, 2, None, 1, T0), (4, 2, None, 0, T0),                          # tie: larger event id wins
        (5, 3, "c", 2, T0 + dt.timedelta(days=1)),                         # invalid label ignored
        (6, 9, "z", 1, T0),                                                # unknown message
    ], "event_id long, message_id long, username string, label int, labelled_at timestamp_ntz")
    out = {r.archive_row: r.label for r in apply_labels(archive, events).collect()}
    assert out == {1: 1, 2: 1, 3: 0, 4: 0}
    again = {r.archive_row: r.label for r in apply_labels(archive, events.unionByName(events)).collect()}
    assert again == out
    winners = {(r.username, r.message_id): (r.label, r.events, r.conflicting) for r in latest_labels(events).collect()}
    assert winners[("a", 1)] == (1, 2, True) and winners[(None, 2)] == (0, 2, True)


def test_random_fill_is_repeatable_and_near_the_rate(spark):
    rows = spark.range(0, 20000).select(
        F.col("id").alias("archive_row"),
        F.when(F.col("id") < 1000, (F.col("id") % 4 == 0).cast("int")).alias("label"))
    a = {r.archive_row: r.label for r in fill_random_labels(rows.repartition(3), seed=7).collect()}
    b = {r.archive_row: r.label for r in fill_random_labels(rows.repartition(11), seed=7).collect()}
    assert a == b
    filled = [a[i] for i in range(1000, 20000)]
    p, m = 0.25, len(filled)
    share = sum(filled) / m
    assert abs(share - p) <= 4 * (p * (1 - p) / m) ** 0.5
