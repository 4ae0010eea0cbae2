"""Saved search request jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanscope.operators.archive import stored_view
from chanscope.plans import expected_sql as _sql
from chanscope.operators.requests import answer_requests, validate_requests
from chanscope.sources.tables import read_table


def search_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every saved request normalised; invalid ones carry the reason."""
    return validate_requests(read_table(spark, root, "search_requests"))


def quarantined_requests(spark: SparkSession, root: str) -> DataFrame:
    """Invalid saved requests with their reason, set aside from answering."""
    return search_request_validation(spark, root).filter("not valid")


def batch_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requested page of stored messages for every valid saved request."""
    validated = search_request_validation(spark, root)
    return answer_requests(validated, stored_view(read_table(spark, root, "message_archive")))


# Expected result as DuckDB SQL over the same tables.
_TRIMMED = ("(SELECT *, trim(date_start) AS ds, trim(date_end) AS de, trim(score_min) AS smin, trim(score_max) AS smax, "
            "lower(trim(media_type)) AS mt, lower(trim(sort_by)) AS sb, trim(page) AS pg, trim(per_page) AS pp "
            "FROM search_requests)")
_PARSED = (r"(SELECT *, CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(ds AS DATE) END AS sd, "
           r"CASE WHEN regexp_matches(de, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(de AS DATE) END AS ed, "
           + f"{_sql.number('smin')} AS lo, {_sql.number('smax')} AS hi FROM {_TRIMMED})")
SEARCH_REQUEST_VALIDATION_SQL = (
    "SELECT request_id, reason IS NULL AS valid, reason, sd AS start_day, ed AS end_day, lo AS score_min, "
    "hi AS score_max, CASE WHEN channel_list IS NOT NULL THEN channel_list WHEN channel IS NOT NULL AND channel <> '' "
    "THEN list_filter(string_split(channel, ','), lambda p: p <> '') END AS channels, CASE WHEN mt IS NULL OR "
    "mt = '' THEN NULL WHEN mt = 'text' THEN '' WHEN mt = 'link' THEN 'webpage' ELSE mt END AS media, CASE WHEN "
    "sb IN ('score', 'views', 'date', 'channel') THEN sb ELSE 'score' END AS sort, "
    r"CASE WHEN regexp_matches(pg, '^[+-]?\d+$') AND CAST(pg AS DOUBLE) >= 1 THEN CAST(least(CAST(pg AS DOUBLE), "
    "2147483647) AS INTEGER) "
    r"ELSE 1 END AS page, CASE WHEN regexp_matches(pp, '^[+-]?\d+$') THEN least(greatest(CAST(greatest(least("
    "CAST(pp AS DOUBLE), 100), 1) AS INTEGER), "
    "1), 100) ELSE 24 END AS per_page FROM (SELECT *, CASE WHEN (ds <> '' AND sd IS NULL) OR (de <> '' AND "
    "ed IS NULL) THEN 'bad_date' WHEN (smin <> '' AND lo IS NULL) OR (smax <> '' AND hi IS NULL) THEN 'bad_score' "
    f"WHEN sd > ed THEN 'date_order' WHEN lo > hi THEN 'score_order' END AS reason FROM {_PARSED})")
QUARANTINED_REQUESTS_SQL = f"SELECT * FROM ({SEARCH_REQUEST_VALIDATION_SQL}) WHERE NOT valid"
