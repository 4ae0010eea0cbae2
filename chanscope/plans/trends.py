"""What changes over time: scores that allow for a message's age, and terms that channels start to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.functions.text import clean_text, split_tokens
from chanscope.operators.scoring import score_against_daily_average
from chanscope.operators.textfeatures import MIN_TERM_LENGTH
from chanscope.plans.expected_sql import SCORED, TOKENS
from chanscope.plans.messages import VIEW_GROWTH_SQL, scored_messages, view_growth, whole_days
from chanscope.sources.tables import read_table

DAYS_BEFORE = 7
ROWS_PER_PARTITION = 100_000
TERMS_PER_DAY = 20


def settled_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores from the views that each message is expected to reach.

    A message fetched soon after it was sent has only part of its views. They are divided by the share that messages
    of that age usually have, and then compared within the channel and day as for the plain ``score``.
    """
    growth = view_growth(spark, root).filter(F.col("average_share") > 0).select("age_days", "average_share")
    aged = scored_messages(spark, root).select("channel_id", "message_id", "day", "views", "score",
                                               whole_days("date_sent", "fetched_at").alias("age_days"))
    expected = aged.join(growth, "age_days", "left").withColumns({
        "expected_views": F.col("views") / F.coalesce("average_share", F.lit(1.0)), "plain_score": F.col("score")})
    return score_against_daily_average(expected.drop("score"), views="expected_views").select(
        "channel_id", "message_id", "age_days", "expected_views", F.col("plain_score").alias("score"),
        F.col("score").alias("settled_score"))


def rising_terms(spark: SparkSession, root: str, days: int = DAYS_BEFORE, most: int = TERMS_PER_DAY) -> DataFrame:
    """Per day, the terms that stand in a larger share of its messages than in the ``days`` before, strongest first.

    The strength is the log-likelihood ratio of the two shares, so that a rare term needs a clearer rise. Nearly every
    term of a message is a count of its own at first, so terms are spread over partitions by the number of fetched
    rows before they are counted, and no task counts more of them in a larger table.
    """
    rows = read_table(spark, root, "fetched_messages").count()
    partitions = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    messages = scored_messages(spark, root).select("channel_id", "day", "message_text")
    terms = F.array_distinct(F.filter(split_tokens(clean_text("message_text")), lambda t: F.length(t) >= MIN_TERM_LENGTH))
    stops = read_table(spark, root, "stop_terms").select(F.lower("term").alias("_stop")).distinct()
    counts = (
        messages.select("channel_id", "day", F.explode_outer(terms).alias("term")).filter(F.col("term").isNotNull())
        .repartition(partitions, "day", "term", "channel_id")
        .groupBy("day", "term", "channel_id").agg(F.count(F.lit(1)).alias("messages"))
        .groupBy("day", "term").agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("channels"))
        .join(stops, F.lower("term") == F.col("_stop"), "left_anti")
    )
    totals = messages.groupBy("day").agg(F.count(F.lit(1)).alias("m"))
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    before = totals.select("m", "day", later.alias("_after")).groupBy(F.date_add("day", F.col("_after")).alias("day")).agg(
        F.sum("m").alias("n"))
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days, -1)  # one row per day at most
    a, b, m, n = (F.col(c) for c in ("messages", "messages_before", "m", "n"))
    q = (a + b) / (m + n)
    strength = 2 * (a * F.log(a / (m * q)) + F.when(b > 0, b * F.log(b / (n * q))).otherwise(0.0))
    rising = counts.withColumn("messages_before", F.coalesce(F.sum("messages").over(week), F.lit(0))) \
        .join(totals.join(before, "day"), "day").filter(a / m > b / n).withColumn("strength", strength)
    strongest = Window.partitionBy("day").orderBy(F.desc("strength"), F.asc("term"))
    return rising.withColumn("_place", F.row_number().over(strongest)).filter(F.col("_place") <= most).select(
        "day", "term", "messages", "messages_before", "channels", "strength")


# Expected results as DuckDB SQL over the same tables (default parameters).
SETTLED_SCORES_SQL = f"""
WITH aged AS (
  SELECT *, CAST(floor((epoch_us(fetched_at) - epoch_us(date_sent)) / 86400000000) AS INTEGER) AS age_days FROM {SCORED}),
expected AS (
  SELECT a.*, views / CASE WHEN average_share > 0 THEN average_share ELSE 1 END AS expected_views
  FROM aged a LEFT JOIN ({VIEW_GROWTH_SQL}) g USING (age_days)),
means AS (SELECT *, avg(expected_views) OVER (PARTITION BY channel_id, day) AS mean FROM expected)
SELECT channel_id, message_id, age_days, expected_views, score,
  CASE WHEN mean > 0 THEN coalesce(expected_views, 0) / mean ELSE 0 END AS settled_score
FROM means"""
RISING_TERMS_SQL = f"""
WITH msgs AS (SELECT channel_id, day, list_distinct({TOKENS}) AS terms FROM {SCORED}),
found AS (SELECT channel_id, day, unnest(terms) AS term FROM msgs),
counts AS (
  SELECT day, term, count(*) AS a, count(DISTINCT channel_id) AS channels FROM found
  WHERE length(term) >= 2 AND lower(term) NOT IN (SELECT lower(term) FROM stop_terms WHERE term IS NOT NULL) GROUP BY ALL),
totals AS (SELECT day, count(*) AS m FROM msgs GROUP BY ALL),
weeks AS (
  SELECT t.day, t.m, sum(e.m) AS n FROM totals t JOIN totals e ON e.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY ALL),
pairs AS (
  SELECT c.day, c.term, c.a, c.channels, w.m, w.n, coalesce(sum(e.a), 0) AS b
  FROM counts c JOIN weeks w ON w.day = c.day
  LEFT JOIN counts e ON e.term = c.term AND e.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY ALL),
strengths AS (
  SELECT *, 2 * (a * ln(a / (m * ((a + b) / (m + n)))) + CASE WHEN b > 0 THEN b * ln(b / (n * ((a + b) / (m + n))))
    ELSE 0 END) AS strength FROM pairs WHERE a / m > b / n)
SELECT day, term, a AS messages, b AS messages_before, channels, strength FROM strengths
QUALIFY row_number() OVER (PARTITION BY day ORDER BY round(strength, 9) DESC, term) <= 20"""
