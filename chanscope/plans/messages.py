"""Jobs over the raw fetched messages: snapshots, daily averages, scores,
media types, links and channel details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.functions.links import LINK_BASE, POST_ATTRIBUTE, WIDGET_SOURCE, embed_snippet, message_url
from chanscope.functions.media import media_type as media_type_of
from chanscope.functions.values import channel_title
from chanscope.operators.scoring import daily_average, score_against_daily_average, with_day
from chanscope.operators.snapshot import latest_messages, latest_snapshot as snapshot_of, media_first, pick_one_per_key
from chanscope.plans.expected_sql import LATEST_DATED as _LATEST, SCORED as _SCORED, channel as _channel, scored as _scored
from chanscope.session import scratch_dir
from chanscope.sinks.files import EXPORT_COMPRESSION, write_csv, write_json_lines, write_parquet
from chanscope.sources.tables import read_table


def fetched(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_messages")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest fetch of every message, with fetch count and first fetch time."""
    return snapshot_of(fetched(spark, root)).select(
        "channel_id", "message_id", "fetch_run_id", "date_sent", "views", "fetch_count", "first_fetched_at")


def scored_messages(spark: SparkSession, root: str, tie_break=()) -> DataFrame:
    """Newest fetch of every dated message scored against its channel-day average."""
    return score_against_daily_average(with_day(latest_messages(fetched(spark, root), tie_break=tie_break)))


def daily_average_views(spark: SparkSession, root: str) -> DataFrame:
    """Mean views per channel and calendar day of sending, over the newest fetch of each message."""
    return daily_average(with_day(latest_messages(fetched(spark, root)))).select(
        "channel_id", "day", "average_views", "messages", "with_views")


def score_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message's views against its channel-day average."""
    return scored_messages(spark, root).select(
        "channel_id", "message_id", "day", "views", "average_views", "average_difference", "score")


def channel_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and day: messages, average views, best score and the best message."""
    scored = scored_messages(spark, root)
    per_day = scored.groupBy("channel_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.first("average_views").alias("average_views"),
        F.max("score").alias("max_score"),
        # highest score, ties by the smaller message id
        F.max_by("message_id", F.struct(F.col("score"), -F.col("message_id"))).alias("best_message_id"),
    )
    directory = read_table(spark, root, "channel_directory").select("channel_id", "title")
    return per_day.join(directory, "channel_id", "left").select(
        "channel_id", "day", channel_title("title").alias("title"), "messages", "average_views",
        "max_score", "best_message_id")


def media_type(spark: SparkSession, root: str) -> DataFrame:
    """Simplified media type, size and caption of every message (newest fetch)."""
    rows = pick_one_per_key(fetched(spark, root), ("channel_id", "message_id"),
                            [F.col("fetch_run_id").desc(), F.col("fetched_at").desc(), F.col("views").desc_nulls_last(),
                             *media_first()])
    return rows.select(
        "channel_id", "message_id", media_type_of("media").alias("media_type"),
        F.col("media.size").alias("media_size"), F.col("media.caption").alias("media_caption"))


def media_mix_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and media type: message count and mean score."""
    scored = scored_messages(spark, root, tie_break=media_first()).withColumn("media_type", media_type_of("media"))
    return scored.groupBy("channel_id", "media_type").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("average_score"))


def message_urls(spark: SparkSession, root: str, base: str = LINK_BASE, source: str = WIDGET_SOURCE,
                 attribute: str = POST_ATTRIBUTE) -> DataFrame:
    """Public link and embed snippet of every distinct message, for a link base, widget script and post attribute."""
    keys = fetched(spark, root).select("channel_id", "channel_username", "message_id").distinct()
    u, c, m = F.col("channel_username"), F.col("channel_id"), F.col("message_id")
    return keys.select("channel_id", "channel_username", "message_id",
                       message_url(u, c, m, base).alias("url"),
                       embed_snippet(u, c, m, source, attribute).alias("embed"))


def with_channel_details(messages: DataFrame, directory: DataFrame) -> DataFrame:
    """Channel details on every message row, with defaults for missing values.

    The directory has one row per channel; adaptive execution broadcasts it
    when its measured size allows.
    """
    details = directory.select(
        "channel_id", "username", "title", "description", "creation_date", "verified",
        "restricted", "members_count")
    return messages.join(details, "channel_id", "left").select(
        messages["*"], "username", "title",
        F.coalesce("description", F.lit("N/A")).alias("description"),
        "creation_date",
        F.coalesce("verified", F.lit(False)).alias("verified"),
        F.coalesce("restricted", F.lit(False)).alias("restricted"),
        F.coalesce("members_count", F.lit(0).cast("long")).alias("members_count"),
    )


def channel_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched row with its channel's details."""
    rows = fetched(spark, root).select("message_id", "channel_id", "fetch_run_id", "fetched_at")
    return with_channel_details(rows, read_table(spark, root, "channel_directory")).select(
        "message_id", "channel_id", "fetch_run_id", "fetched_at", "username", "title", "description",
        "creation_date", "verified", "restricted", "members_count")


def message_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows as message records: empty text and zero views when missing."""
    return fetched(spark, root).select(
        "message_id", "channel_id", "fetch_run_id",
        F.coalesce("message_text", F.lit("")).alias("message_text"), "date_sent",
        F.coalesce("views", F.lit(0).cast("long")).alias("views"),
        "forwarded_from", "reply_to", "mentioned", "edit_date", "sender_id")


def recent_per_channel(spark: SparkSession, root: str, cutoff=dt.datetime(2025, 4, 1),
                       days: int = 7, limit: int = 500, mode: str = "since") -> DataFrame:
    """Per channel the newest messages sent in the ``days`` before ``cutoff``, at most ``limit``.

    ``mode="before"`` instead selects the newest messages sent before ``cutoff - days``
    (an offset date read as "older than"), at most ``limit`` per channel.
    """
    cutoff = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff))
    since = cutoff - dt.timedelta(days=days)
    since_lit = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff_lit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    if mode == "since":
        in_range = (F.col("date_sent") >= since_lit) & (F.col("date_sent") < cutoff_lit)
    elif mode == "before":
        in_range = F.col("date_sent") < since_lit
    else:
        raise ValueError(f"mode must be 'since' or 'before', got {mode!r}")
    window_rows = fetched(spark, root).filter(in_range)
    messages = latest_messages(window_rows)
    w = Window.partitionBy("channel_id").orderBy(F.col("date_sent").desc(), F.col("message_id").desc())
    return messages.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).select(
        "channel_id", "message_id", "date_sent", "views", "rank")


def channel_outperformers(spark: SparkSession, root: str, factor: float = 2.0) -> DataFrame:
    """Per channel: messages, how many drew at least ``factor`` times the views expected
    for their channel-day, their share, and the best and mean score; ranks channels by
    standout posts rather than by raw views."""
    scored = scored_messages(spark, root)
    per_channel = scored.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("score") >= factor).alias("outperforming"),
        F.max("score").alias("best_score"),
        F.avg("score").alias("mean_score"))
    directory = read_table(spark, root, "channel_directory").select("channel_id", "title")
    return per_channel.join(directory, "channel_id", "left").select(
        "channel_id", channel_title("title").alias("title"), "messages", "outperforming",
        (F.col("outperforming") / F.col("messages")).alias("outperforming_share"), "best_score", "mean_score")


def whole_days(start: str, end: str) -> Column:
    """Whole periods of 24 hours between two times, rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(86_400_000_000)).cast("int")


def view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Share of their latest views that messages had at each age in whole days: when a score is settled.

    Every fetch run's last look at a message counts once, except its newest one, which the others are compared with.
    """
    looks = pick_one_per_key(
        fetched(spark, root).filter(F.col("date_sent").isNotNull() & F.col("views").isNotNull())
        .select("channel_id", "message_id", "fetch_run_id", "fetched_at", "date_sent", "views"),
        ("channel_id", "message_id", "fetch_run_id"),
        [F.col("fetched_at").desc(), F.col("views").desc(), F.col("date_sent").desc()])
    message = Window.partitionBy("channel_id", "message_id")
    return (
        looks.withColumns({"_last_run": F.max("fetch_run_id").over(message),
                           "_last_views": F.max_by("views", "fetch_run_id").over(message)})
        .filter((F.col("fetch_run_id") < F.col("_last_run")) & (F.col("_last_views") > 0))
        .groupBy(whole_days("date_sent", "fetched_at").alias("age_days"))
        .agg(F.count(F.lit(1)).alias("snapshots"), F.avg(F.col("views") / F.col("_last_views")).alias("average_share"))
    )


def repost_flow(spark: SparkSession, root: str) -> DataFrame:
    """Which channels forward whose posts, how many, and how well these do there (mean score)."""
    flows = scored_messages(spark, root).filter(F.col("forwarded_from").isNotNull()) \
        .groupBy(F.col("forwarded_from").alias("source_id"), "channel_id") \
        .agg(F.count(F.lit(1)).alias("messages"), F.avg("score").alias("average_score"))
    titles = read_table(spark, root, "channel_directory").groupBy(F.col("channel_id").alias("source_id")) \
        .agg(F.max("title").alias("title"))
    return flows.join(titles, "source_id", "left").select(
        "source_id", "channel_id", channel_title("title").alias("source_title"), "messages", "average_score")


def complete_records(spark: SparkSession, root: str) -> DataFrame:
    """Newest fetch of every dated message with channel details, links, score and media."""
    u, c, m = F.col("channel_username"), F.col("channel_id"), F.col("message_id")
    ties = [*media_first(), F.col("forwards").desc_nulls_last(), F.col("replies").desc_nulls_last()]
    scored = scored_messages(spark, root, tie_break=ties)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return with_channel_details(scored, read_table(spark, root, "channel_directory")).select(
        "channel_id", u.alias("username"), "title", "description", "creation_date", "verified", "restricted",
        "members_count", "message_id", F.coalesce("message_text", F.lit("")).alias("message_text"), "date_sent",
        "edit_date", zero("views"), zero("forwards"), zero("replies"), "forwarded_from", "reply_to", "mentioned",
        "sender_id", message_url(u, c, m).alias("url"), embed_snippet(u, c, m).alias("embed"), "average_views",
        "average_difference", "score", media_type_of("media").alias("media_type"),
        F.col("media.size").alias("media_size"), F.col("media.caption").alias("media_caption"))


def write_message_export(spark: SparkSession, root: str, out_root: str) -> str:
    """Publish the complete records as Parquet, and as JSON lines and CSV in gzip files, under ``out_root``; returns the
    Parquet folder."""
    path = write_parquet(complete_records(spark, root), f"{out_root}/parquet")
    records = spark.read.parquet(path)
    write_json_lines(records, f"{out_root}/json", compression=EXPORT_COMPRESSION)
    write_csv(records, f"{out_root}/csv", compression=EXPORT_COMPRESSION)
    return path


def message_export(spark: SparkSession, root: str) -> DataFrame:
    """The published records of all messages."""
    return spark.read.parquet(write_message_export(spark, root, scratch_dir(spark, "export")))


# Expected results as DuckDB SQL over the same tables (default parameters).
_SCORED_MEDIA = _scored(", media IS NULL")
VIEW_GROWTH_SQL = (
    "WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, message_id, fetch_run_id ORDER BY "
    "fetched_at DESC, views DESC, date_sent DESC) AS rn FROM fetched_messages WHERE date_sent IS NOT NULL AND views IS "
    "NOT NULL) WHERE rn = 1), l AS (SELECT channel_id, message_id, max(fetch_run_id) AS run, arg_max(views, "
    "fetch_run_id) AS last FROM s GROUP BY ALL) SELECT CAST(floor((epoch_us(fetched_at) - epoch_us(date_sent)) / "
    "86400000000) AS INTEGER) AS age_days, count(*) AS snapshots, avg(views / last) AS average_share FROM s JOIN l "
    "USING (channel_id, message_id) WHERE fetch_run_id < run AND last > 0 GROUP BY ALL")
LATEST_SNAPSHOT_SQL = (
    "SELECT channel_id, message_id, fetch_run_id, date_sent, views, fetch_count, first_fetched_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY channel_id, message_id ORDER BY fetch_run_id DESC, fetched_at DESC, "
    "views DESC NULLS LAST) AS rn, count(DISTINCT fetch_run_id) OVER (PARTITION BY channel_id, message_id) AS "
    "fetch_count, min(fetched_at) OVER (PARTITION BY channel_id, message_id) AS first_fetched_at "
    "FROM fetched_messages) WHERE rn = 1")
DAILY_AVERAGE_VIEWS_SQL = (
    f"SELECT channel_id, CAST(date_sent AS DATE) AS day, coalesce(avg(views), 0) AS average_views, "
    f"count(*) AS messages, count(views) AS with_views FROM {_LATEST} GROUP BY ALL")
SCORE_MESSAGES_SQL = (f"SELECT channel_id, message_id, day, views, average_views, average_difference, score "
                      f"FROM {_SCORED}")
CHANNEL_ACTIVITY_REPORT_SQL = (
    f"SELECT s.channel_id, s.day, {_channel('d.title')} AS title, count(*) AS messages, "
    f"any_value(s.average_views) AS average_views, max(s.score) AS max_score, "
    f"arg_max(s.message_id, [s.score, -s.message_id]) AS best_message_id "
    f"FROM {_SCORED} s LEFT JOIN channel_directory d ON s.channel_id = d.channel_id GROUP BY s.channel_id, s.day, d.title")
MEDIA_FLAT = ("CASE WHEN media IS NULL THEN '' WHEN media.class = 'Document' THEN coalesce(CASE "
               "list_filter(media.attributes, lambda a: a.kind IN ('video', 'audio', 'sticker', 'gif'))[1].kind "
               "WHEN 'video' THEN 'Video' WHEN 'audio' THEN CASE WHEN coalesce(list_filter(media.attributes, "
               "lambda a: a.kind IN ('video', 'audio', 'sticker', 'gif'))[1].voice, false) THEN 'Voice' ELSE 'Audio' END "
               "WHEN 'sticker' THEN 'Sticker' WHEN 'gif' THEN 'GIF' END, 'Document') "
               "WHEN media.class = 'WebPage' THEN 'Webpage' ELSE media.class END")
MEDIA_TYPE_SQL = (
    f"SELECT channel_id, message_id, {MEDIA_FLAT} AS media_type, media.size AS media_size, "
    f"media.caption AS media_caption FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, message_id "
    f"ORDER BY fetch_run_id DESC, fetched_at DESC, views DESC NULLS LAST, media IS NULL) AS rn "
    f"FROM fetched_messages) WHERE rn = 1")
MEDIA_MIX_BY_CHANNEL_SQL = (f"SELECT channel_id, {MEDIA_FLAT} AS media_type, count(*) AS messages, "
                            f"avg(score) AS average_score FROM {_SCORED_MEDIA} GROUP BY ALL")
MESSAGE_URLS_SQL = (
    "SELECT channel_id, channel_username, message_id, "
    "'https://channels.example/s/' || h || '/' || message_id AS url, "
    "'<script async src=\"https://widgets.example/post.js?22\" data-channel-post=\"' || h || '/' || message_id "
    "|| '\" data-width=\"100%\"></script>' AS embed FROM (SELECT DISTINCT channel_id, channel_username, message_id, "
    "CASE WHEN channel_username IS NULL OR channel_username = '' THEN CAST(channel_id AS VARCHAR) "
    "ELSE channel_username END AS h FROM fetched_messages)")
CHANNEL_ENRICH_SQL = (
    "SELECT f.message_id, f.channel_id, f.fetch_run_id, f.fetched_at, d.username, d.title, "
    "coalesce(d.description, 'N/A') AS description, d.creation_date, coalesce(d.verified, false) AS verified, "
    "coalesce(d.restricted, false) AS restricted, coalesce(d.members_count, 0) AS members_count "
    "FROM fetched_messages f LEFT JOIN channel_directory d ON f.channel_id = d.channel_id")
MESSAGE_RECORDS_SQL = (
    "SELECT message_id, channel_id, fetch_run_id, coalesce(message_text, '') AS message_text, date_sent, "
    "coalesce(views, 0) AS views, forwarded_from, reply_to, mentioned, edit_date, sender_id FROM fetched_messages")
RECENT_PER_CHANNEL_SQL = (
    "SELECT channel_id, message_id, date_sent, views, rank FROM (SELECT *, row_number() OVER (PARTITION BY "
    "channel_id ORDER BY date_sent DESC, message_id DESC) AS rank FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, "
    "row_number() OVER (PARTITION BY channel_id, message_id ORDER BY fetch_run_id DESC, fetched_at DESC, views DESC "
    "NULLS LAST) AS rn FROM fetched_messages WHERE date_sent >= TIMESTAMP '2025-03-25 00:00:00' AND date_sent < "
    "TIMESTAMP '2025-04-01 00:00:00') WHERE rn = 1)) WHERE rank <= 500")
REPOST_FLOW_SQL = (
    f"SELECT f.forwarded_from AS source_id, s.channel_id, {_channel('any_value(d.title)')} AS source_title, count(*) AS "
    f"messages, avg(s.score) AS average_score FROM {_SCORED} s JOIN {_LATEST} f ON f.channel_id = s.channel_id AND "
    f"f.message_id = s.message_id LEFT JOIN channel_directory d ON d.channel_id = f.forwarded_from "
    f"WHERE f.forwarded_from IS NOT NULL GROUP BY ALL")
CHANNEL_OUTPERFORMERS_SQL = (
    f"SELECT s.channel_id, {_channel('d.title')} AS title, count(*) AS messages, count(*) FILTER (WHERE s.score >= 2.0) "
    f"AS outperforming, count(*) FILTER (WHERE s.score >= 2.0) / count(*) AS outperforming_share, max(s.score) AS "
    f"best_score, avg(s.score) AS mean_score FROM {_SCORED} s LEFT JOIN channel_directory d ON s.channel_id = "
    f"d.channel_id GROUP BY s.channel_id, d.title")
MESSAGE_EXPORT_SQL = (
    f"SELECT s.channel_id, s.channel_username AS username, d.title, coalesce(d.description, 'N/A') AS description, "
    f"d.creation_date, coalesce(d.verified, false) AS verified, coalesce(d.restricted, false) AS restricted, "
    f"coalesce(d.members_count, 0) AS members_count, s.message_id, coalesce(message_text, '') AS message_text, "
    f"date_sent, edit_date, coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, coalesce(replies, 0) AS "
    f"replies, forwarded_from, reply_to, mentioned, sender_id, url, embed, average_views, average_difference, score, "
    f"{MEDIA_FLAT} AS media_type, media.size AS media_size, media.caption AS media_caption FROM "
    f"{_scored(', media IS NULL, forwards DESC NULLS LAST, replies DESC NULLS LAST')} s "
    f"JOIN ({MESSAGE_URLS_SQL}) u ON u.channel_id = s.channel_id AND u.message_id = s.message_id AND "
    f"u.channel_username IS NOT DISTINCT FROM s.channel_username "
    f"LEFT JOIN channel_directory d ON d.channel_id = s.channel_id")
