"""Value-rule jobs over the stored table: titles, dates, numbers, display scores
and post references, one output row per stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.links import post_ref
from chanscope.functions.values import channel_title, display_score as shown_score, finite_number, wall_clock
from chanscope.plans import expected_sql as _sql
from chanscope.sources.tables import read_table


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_archive")


def clean_title(spark: SparkSession, root: str) -> DataFrame:
    """Channel as shown: missing or empty titles become 'Desconocido'."""
    return _archive(spark, root).select("archive_row", "title", channel_title("title").alias("channel"))


def parse_dates(spark: SparkSession, root: str, failures: Observation | None = None) -> DataFrame:
    """Date text parsed as wall clock (offset dropped); ``failed`` marks text that did not parse.

    ``failures.get["failed"]`` is the number of those texts once the result has been written or collected.
    """
    date = wall_clock("date_sent")
    rows = _archive(spark, root).select(
        "archive_row", "date_sent", date.alias("date"), (F.col("date_sent").isNotNull() & date.isNull()).alias("failed"))
    return rows.observe(failures, F.count_if("failed").alias("failed")) if failures else rows


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Score and label text as numbers; anything not a finite number is missing."""
    return _archive(spark, root).select(
        "archive_row", "score", finite_number("score").alias("score_num"), finite_number("label").alias("label_num"))


def display_score(spark: SparkSession, root: str) -> DataFrame:
    """Score as shown on a card ('1.50x', or 'N/A')."""
    score = finite_number("score")
    return _archive(spark, root).select("archive_row", score.alias("score"), shown_score(score).alias("shown"))


def embed_post_ref(spark: SparkSession, root: str, attribute: str = "data-channel-post") -> DataFrame:
    """The post reference (handle/id) inside each stored embed snippet."""
    ref = post_ref(F.col("embed"), attribute)
    slash = F.length(ref) - F.locate("/", F.reverse(ref)) + 1
    has_slash = F.locate("/", ref) > 0
    handle = F.when(has_slash, F.substring(ref, F.lit(1), slash - 1))
    tail = F.when(has_slash, F.substring_index(ref, "/", -1))
    post_id = F.when(tail.rlike(r"^[+-]?\d{1,18}$"), tail.try_cast("long"))
    return _archive(spark, root).select("archive_row", ref.alias("post_ref"), handle.alias("handle"),
                                        post_id.alias("post_id"))


# Expected results as DuckDB SQL over the same tables.
CLEAN_TITLE_SQL = f"SELECT archive_row, title, {_sql.channel('title')} AS channel FROM message_archive"
PARSE_DATES_SQL = (f"SELECT archive_row, date_sent, {_sql.wall_clock('date_sent')} AS date, date_sent IS NOT NULL "
                   f"AND {_sql.wall_clock('date_sent')} IS NULL AS failed FROM message_archive")
COERCE_NUMERIC_SQL = (f"SELECT archive_row, score, {_sql.number('score')} AS score_num, {_sql.number('label')} "
                      f"AS label_num FROM message_archive")
DISPLAY_SCORE_SQL = (f"SELECT archive_row, {_sql.number('score')} AS score, CASE WHEN {_sql.number('score')} IS NULL "
                     f"THEN 'N/A' ELSE printf('%.2fx', {_sql.number('score')}) END AS shown FROM message_archive")
_REF = "(CASE WHEN regexp_matches(embed, 'data-channel-post=\"[^\"]*\"') THEN regexp_extract(embed, 'data-channel-post=\"([^\"]*)\"', 1) END)"
EMBED_POST_REF_SQL = (
    f"SELECT archive_row, r AS post_ref, CASE WHEN contains(r, '/') THEN regexp_extract(r, '^(.*)/[^/]*$', 1) END "
    f"AS handle, CASE WHEN regexp_matches(regexp_extract(r, '/([^/]*)$', 1), '^[+-]?[0-9]{{1,18}}$') THEN "
    f"CAST(regexp_extract(r, '/([^/]*)$', 1) AS BIGINT) END AS post_id FROM (SELECT archive_row, {_REF} AS r "
    f"FROM message_archive)")
