"""Batched answers to saved search requests equal one search per request."""

import pytest
from pyspark.sql import functions as F

from chanscope.operators import requests as operators
from chanscope.operators.archive import stored_view
from chanscope.operators.search import SORT_KEYS
from chanscope.plans import requests, search
from chanscope.sources.tables import read_table


def test_batch_equals_single_searches(spark, sf001):
    validated = requests.search_request_validation(spark, sf001).collect()
    batch = requests.batch_search_requests(spark, sf001).collect()
    got = {}
    for r in batch:
        got.setdefault(r.request_id, []).append((r.rank, r.archive_row))
    for req in validated:
        if not req.valid:
            assert req.request_id not in got
            continue
        media = "text" if req.media == "" else req.media
        rows = search.search_messages(
            spark, sf001, start=req.start_day, end=req.end_day, channel=list(req.channels) if req.channels else None,
            score_min=req.score_min, score_max=req.score_max, media_type=media, sort_by=req.sort, page=req.page,
            per_page=req.per_page).collect()
        assert sorted((r.rank, r.archive_row) for r in rows) == sorted(got.get(req.request_id, []))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_short_bands_give_the_same_answers(spark, request, scale, monkeypatch):
    root = request.getfixturevalue(scale)
    usual = sorted(requests.batch_search_requests(spark, root).collect())
    monkeypatch.setattr(operators, "FIRST_BAND", 8)
    assert sorted(requests.batch_search_requests(spark, root).collect()) == usual


def test_no_requests_and_no_rows(spark, sf001):
    validated, rows = requests.search_request_validation(spark, sf001), stored_view(
        read_table(spark, sf001, "message_archive"))
    assert operators.answer_requests(validated.filter("false"), rows).count() == 0
    assert operators.answer_requests(validated, rows.filter("false")).count() == 0


def test_searches_leave_lists_early(spark, sf001, monkeypatch):
    """Ten times the rows: an unfiltered first page finds no more candidates than before."""
    monkeypatch.setattr(operators, "FIRST_BAND", 32)
    rows = stored_view(read_table(spark, sf001, "message_archive")).withColumn("date", F.lit("2025-01-05").cast(
        "timestamp_ntz"))
    anything = [F.lit(None).cast(kind).alias(name) for name, kind in {
        "start_day": "date", "end_day": "date", "score_min": "double", "score_max": "double", "channels": "array<string>",
        "media": "string"}.items()]
    validated = spark.range(4).select(
        F.col("id").alias("request_id"), F.lit(True).alias("valid"), *anything,
        F.element_at(F.array(*map(F.lit, SORT_KEYS)), (F.col("id") + 1).cast("int")).alias("sort"),
        F.lit(1).alias("page"), F.lit(24).alias("per_page"))

    def candidates(stored):
        searches = operators._searches(validated)
        lists = operators._ranked_lists(stored, list(SORT_KEYS))
        return operators._matches(operators._wanted_lists(searches, stored), lists).groupBy("search").count().agg(
            F.max("count")).first()[0]

    more = rows.withColumn("archive_row", F.explode(F.sequence(F.col("archive_row") * 10, F.col("archive_row") * 10 + 9)))
    assert candidates(more) == candidates(rows) == 32


def test_searches_of_many_days_keep_few_rows(spark, monkeypatch):
    """A first page takes one band of the ranking, and not one of every day."""
    monkeypatch.setattr(operators, "FIRST_BAND", 32)
    rows = spark.range(3000).select(
        F.col("id").alias("archive_row"), F.col("id").alias("message_id"), F.lit("a").alias("username"),
        (F.col("id") % 7).cast("double").alias("score_value"), F.lit(1).cast("long").alias("views"), F.lit("A").alias("channel"),
        F.lit("photo").alias("media_type"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 30).cast("int"))
        .cast("timestamp_ntz").alias("date"))
    validated = spark.sql("""SELECT 1L AS request_id, true AS valid, DATE'2025-01-01' AS start_day, DATE'2025-01-30' AS end_day,
        CAST(NULL AS double) AS score_min, CAST(NULL AS double) AS score_max, CAST(NULL AS array<string>) AS channels,
        CAST(NULL AS string) AS media, 'score' AS sort, 1 AS page, 24 AS per_page""")
    searches = operators._searches(validated)
    lists = operators._ranked_lists(rows, ["score"])
    assert operators._matches(operators._wanted_lists(searches, rows), lists).count() == 32
    best = [r.archive_row for r in operators.answer_requests(validated, rows).orderBy("rank").collect()]
    assert best == list(range(6, 6 + 24 * 7, 7))
