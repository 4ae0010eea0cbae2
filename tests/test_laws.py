"""Laws of the scoring and merge jobs on the sf0.01 tables."""

from pyspark.sql import functions as F

from chanscope.operators.merge import run_rows, with_stored_flag
from chanscope.plans import ingest, messages
from chanscope.sources.tables import read_table


def test_mean_score_of_a_full_channel_day_is_one(spark, sf001):
    scored = messages.score_messages(spark, sf001)
    days = scored.groupBy("channel_id", "day").agg(
        F.avg("score").alias("mean"), F.count(F.lit(1)).alias("n"), F.count("views").alias("with_views"),
        F.max("average_views").alias("avg"))
    full = days.filter((F.col("n") == F.col("with_views")) & (F.col("avg") > 0))
    assert full.count() > 0
    assert full.filter(F.abs(F.col("mean") - 1.0) > 1e-9).count() == 0


def test_new_plus_stored_rows_equal_the_batch(spark, sf001):
    fetched = read_table(spark, sf001, "fetched_messages")
    archive = read_table(spark, sf001, "message_archive")
    for run in (1, 37, None):
        batch = run_rows(fetched, run)
        new = ingest.new_messages_anti_join(spark, sf001, run).count() if run is not None else \
            ingest.new_messages_anti_join(spark, sf001).count()
        matched = with_stored_flag(batch, archive).filter("stored").count()
        assert new + matched == batch.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(messages.score_messages(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        nine = sorted(messages.score_messages(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == nine
