"""Search, sort and paging jobs over the stored message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.values import finite_number
from chanscope.operators.archive import stored_view
from chanscope.operators.ranking import with_global_rank, with_page_rank
from chanscope.operators.search import (
    LANDING_SIZE,
    LOAD_MORE_STEP,
    SearchRequest,
    channel_predicate,
    normalise_per_page,
    page_of,
    parse_channels,
    search_predicate,
    sort_order,
)
from chanscope.plans.expected_sql import STORED_VIEW as _V, TIES as _T, number as _num
from chanscope.sources.tables import read_table


def card_columns() -> list:
    """Fields of a message card."""
    return ["archive_row", "message_id", "username", F.col("score_value").alias("score"),
            "url", "embed", "label"]


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with its typed view columns."""
    return stored_view(read_table(spark, root, "message_archive"))


def search_messages(spark: SparkSession, root: str, start=None, end=None, channel=None,
                    score_min=None, score_max=None, media_type=None, sort_by=None,
                    page=None, per_page=None) -> DataFrame:
    """One page of message cards for a search, with the rank of every row in the
    whole sorted result and the total number of matching rows."""
    req = SearchRequest.of(start, end, channel, score_min, score_max, media_type, sort_by, page, per_page)
    matches = stored(spark, root).filter(search_predicate(req))
    total = matches.agg(F.count(F.lit(1))).scalar()
    rows = page_of(matches, sort_order(req.sort), req.offset, req.per_page)
    return rows.select("rank", *card_columns(), total.alias("total"))


def landing_page(spark: SparkSession, root: str) -> DataFrame:
    """The 48 best-scored stored messages as cards."""
    rows = page_of(stored(spark, root), sort_order("score"), 0, LANDING_SIZE)
    return rows.select(F.col("rank").cast("int").alias("rank"), *card_columns())


def load_more(spark: SparkSession, root: str, offset: int = LANDING_SIZE, start=None, end=None,
              channel=None, score_min=None, score_max=None, media_type=None) -> DataFrame:
    """The next 24 rows of the score order from ``offset`` (empty past the end)."""
    if offset is None or offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset!r}")
    req = SearchRequest.of(start, end, channel, score_min, score_max, media_type)
    rows = page_of(stored(spark, root).filter(search_predicate(req)), sort_order("score"),
                   int(offset), LOAD_MORE_STEP)
    return rows.select("rank", "archive_row", "message_id", "username",
                       F.col("score_value").alias("score"), "url", "label")


def filtered_total(spark: SparkSession, root: str, start=None, end=None, channel=None,
                   score_min=None, score_max=None, media_type=None) -> DataFrame:
    """Number of stored rows matching the filters, independent of any page."""
    req = SearchRequest.of(start, end, channel, score_min, score_max, media_type)
    return stored(spark, root).filter(search_predicate(req)).agg(F.count(F.lit(1)).alias("total"))


def page_info(spark: SparkSession, root: str, page=None, per_page=None, start=None, end=None,
              channel=None, score_min=None, score_max=None, media_type=None) -> DataFrame:
    """Page count, shown range and whether more rows follow, for one page of a search."""
    req = SearchRequest.of(start, end, channel, score_min, score_max, media_type,
                           page=page, per_page=per_page)
    p, n = req.page, req.per_page
    total = F.col("total")
    first = F.lit((p - 1) * n + 1).cast("long")
    shown = first <= total
    return filtered_total(spark, root, start, end, channel, score_min, score_max, media_type).select(
        total,
        F.lit(p).cast("int").alias("page"),
        F.lit(n).cast("int").alias("per_page"),
        F.when(total == 0, F.lit(0)).otherwise(F.ceil(total / F.lit(n))).cast("long").alias("pages"),
        F.when(shown, first).alias("first"),
        F.when(shown, F.least(F.lit(p * n).cast("long"), total)).alias("last"),
        (F.lit(p * n).cast("long") < total).alias("has_more"),
    )


def filter_date_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored rows sent between two days, both included."""
    req = SearchRequest.of(start=start, end=end)
    return stored(spark, root).filter(search_predicate(req)).select(
        "archive_row", "message_id", "username", "date")


def filter_channels_in(spark: SparkSession, root: str, channels=None) -> DataFrame:
    """Stored rows of the given channel titles (exact match; 'Desconocido' = no title)."""
    wanted = parse_channels(channels)
    rows = stored(spark, root)
    if wanted:
        rows = rows.filter(channel_predicate(wanted))
    return rows.select("archive_row", "message_id", "username", "channel")


def filter_score_range(spark: SparkSession, root: str, score_min=None, score_max=None) -> DataFrame:
    """Stored rows whose score lies within the given bounds (0 is a real bound)."""
    req = SearchRequest.of(score_min=score_min, score_max=score_max)
    return stored(spark, root).filter(search_predicate(req)).select(
        "archive_row", "message_id", "username", F.col("score_value").alias("score"))


def filter_media_type(spark: SparkSession, root: str, kind=None) -> DataFrame:
    """Stored rows of one media type, case-insensitive ('text' = none, 'link' = webpage)."""
    req = SearchRequest.of(media_type=kind)
    return stored(spark, root).filter(search_predicate(req)).select(
        "archive_row", "message_id", "username", "media_type")


RANKED_COLUMNS = ("archive_row", "message_id", "username", "score_value", "views", "date", "channel")


def _ranked(spark: SparkSession, root: str, sort: str, *columns) -> DataFrame:
    """Only the columns of keys and sort orders are sorted and checkpointed."""
    return with_global_rank(stored(spark, root).select(*RANKED_COLUMNS), sort_order(sort)).select(*columns, "rank")


def top_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row ranked by score (missing last) with a stable tie order."""
    return _ranked(spark, root, "score", "archive_row", "message_id", "username",
                   F.col("score_value").alias("score"))


def top_by_views(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "views", "archive_row", "message_id", "username", "views")


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "date", "archive_row", "message_id", "username", "date")


def sort_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "channel", "archive_row", "message_id", "username", "channel")


def page_index(spark: SparkSession, root: str, per_page=None) -> DataFrame:
    """Page number and position of every row in the score ranking, for a paged export."""
    n = normalise_per_page(per_page)
    ranked = with_global_rank(stored(spark, root).select(*RANKED_COLUMNS), sort_order("score"))
    page = F.ceil(F.col("rank") / F.lit(n)).cast("long")
    return ranked.select(
        "archive_row", "message_id", "username", "rank", page.alias("page"),
        (F.col("rank") - (page - 1) * n).cast("int").alias("position"),
    )


def keyset_page(spark: SparkSession, root: str, after=None, size: int = 24) -> DataFrame:
    """The ``size`` rows that follow ``after`` = (score, message_id, username, archive_row)
    in the score ranking; ``None`` gives the first page."""
    rows = stored(spark, root)
    if after is not None:
        rows = rows.filter(_after_in_score_order(*after))
    order = sort_order("score")
    top = rows.orderBy(*order).limit(int(size))
    return with_page_rank(top, order, 0).select(
        "archive_row", "message_id", "username", F.col("score_value").alias("score"), "rank")


def _after_in_score_order(score, message_id, username, archive_row):
    """Rows strictly after the given row in (score desc nulls last, message_id,
    username nulls first, archive_row)."""
    s, m, u, a = (F.col("score_value"), F.col("message_id"), F.col("username"), F.col("archive_row"))
    if username is None:
        user_after, user_same = u.isNotNull(), u.isNull()
    else:
        user_after, user_same = u.isNotNull() & (u > F.lit(username)), u == F.lit(username)
    tie_after = (m > F.lit(message_id)) | (
        (m == F.lit(message_id)) & (user_after | (user_same & (a > F.lit(archive_row)))))
    if score is None:
        return s.isNull() & tie_after
    return s.isNull() | (s < F.lit(float(score))) | ((s == F.lit(float(score))) & tie_after)


def channels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct channel titles in binary order, numbered."""
    distinct = stored(spark, root).select("channel").distinct()
    return with_global_rank(distinct, [F.col("channel").asc()], "n").select("n", "channel")


def channels_preview(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The first ``size`` channels plus how many more there are."""
    distinct = stored(spark, root).select("channel").distinct()
    more = distinct.agg(F.greatest(F.count(F.lit(1)) - size, F.lit(0))).scalar()
    top = distinct.orderBy("channel").limit(size)
    return with_page_rank(top, [F.col("channel").asc()], 0, "n").select(
        F.col("n").cast("int").alias("n"), "channel", more.cast("long").alias("more"))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest sending day as yyyy-MM-dd (unparsable dates ignored)."""
    return stored(spark, root).agg(
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("first_day"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("last_day"),
    )


def message_stats(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures: total rows, rows labelled relevant, mean score."""
    return stored(spark, root).agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.col("label_value") == 1).alias("relevant_messages"),
        F.avg("score_value").alias("average_score"),
    )


def messages_api(spark: SparkSession, root: str) -> DataFrame:
    """All stored messages with text, channel, views, average views and label."""
    return stored(spark, root).select(
        "archive_row", "message_id",
        F.coalesce("message_text", F.lit("")).alias("message_text"),
        F.col("channel").alias("title"), "views", "average_views",
        finite_number("label").alias("label"),
    )


# Expected results as DuckDB SQL over the same tables (default parameters).

TOP_BY_SCORE_SQL = (f"SELECT archive_row, message_id, username, score_value AS score, "
                    f"row_number() OVER (ORDER BY score_value DESC NULLS LAST, {_T}) AS rank FROM {_V}")
TOP_BY_VIEWS_SQL = (f"SELECT archive_row, message_id, username, views, "
                    f"row_number() OVER (ORDER BY views DESC NULLS LAST, {_T}) AS rank FROM {_V}")
SORT_BY_DATE_SQL = (f"SELECT archive_row, message_id, username, date, "
                    f"row_number() OVER (ORDER BY date DESC NULLS LAST, {_T}) AS rank FROM {_V}")
SORT_BY_CHANNEL_SQL = (f"SELECT archive_row, message_id, username, channel, "
                       f"row_number() OVER (ORDER BY channel ASC, {_T}) AS rank FROM {_V}")
_CARDS = (f"(SELECT row_number() OVER (ORDER BY score_value DESC NULLS LAST, {_T}) AS rank, archive_row, "
          f"message_id, username, score_value AS score, url, embed, label FROM {_V})")
LANDING_PAGE_SQL = f"SELECT * FROM {_CARDS} WHERE rank <= 48"
LOAD_MORE_SQL = (f"SELECT rank, archive_row, message_id, username, score, url, label FROM {_CARDS} "
                 f"WHERE rank > 48 AND rank <= 72")
SEARCH_MESSAGES_SQL = (f"SELECT *, (SELECT count(*) FROM message_archive) AS total FROM {_CARDS} "
                       f"WHERE rank <= 24")
FILTERED_TOTAL_SQL = "SELECT count(*) AS total FROM message_archive"
PAGE_INFO_SQL = ("SELECT total, 1 AS page, 24 AS per_page, CASE WHEN total = 0 THEN 0 ELSE ceil(total / 24) END "
                 "AS pages, CASE WHEN total >= 1 THEN 1 END AS first, CASE WHEN total >= 1 THEN least(24, total) "
                 "END AS last, 24 < total AS has_more FROM (SELECT count(*) AS total FROM message_archive)")
PAGE_INDEX_SQL = (f"SELECT archive_row, message_id, username, rank, CAST(ceil(rank / 24) AS BIGINT) AS page, "
                  f"CAST(rank - (ceil(rank / 24) - 1) * 24 AS INTEGER) AS position FROM "
                  f"(SELECT *, row_number() OVER (ORDER BY score_value DESC NULLS LAST, {_T}) AS rank FROM {_V})")
KEYSET_PAGE_SQL = (f"SELECT archive_row, message_id, username, score, rank FROM {_CARDS} WHERE rank <= 24")
CHANNELS_SQL = "SELECT row_number() OVER (ORDER BY channel) AS n, channel FROM (SELECT DISTINCT channel FROM " + _V + ")"
CHANNELS_PREVIEW_SQL = ("SELECT n, channel, greatest((SELECT count(DISTINCT channel) FROM " + _V + ") - 10, 0) AS more "
                        "FROM (" + CHANNELS_SQL + ") WHERE n <= 10")
DATE_BOUNDS_SQL = (f"SELECT strftime(min(date), '%Y-%m-%d') AS first_day, strftime(max(date), '%Y-%m-%d') AS last_day "
                   f"FROM {_V}")
MESSAGE_STATS_SQL = (f"SELECT count(*) AS total_messages, count(*) FILTER (WHERE label_value = 1) AS relevant_messages, "
                     f"avg(score_value) AS average_score FROM {_V}")
MESSAGES_API_SQL = (f"SELECT archive_row, message_id, coalesce(message_text, '') AS message_text, channel AS title, "
                    f"views, average_views, {_num('label')} AS label FROM {_V}")
FILTER_DATE_RANGE_SQL = f"SELECT archive_row, message_id, username, date FROM {_V}"
FILTER_CHANNELS_IN_SQL = f"SELECT archive_row, message_id, username, channel FROM {_V}"
FILTER_SCORE_RANGE_SQL = f"SELECT archive_row, message_id, username, score_value AS score FROM {_V}"
FILTER_MEDIA_TYPE_SQL = f"SELECT archive_row, message_id, username, media_type FROM {_V}"
