"""Search arguments, filters and paging on small hand-made tables."""


import pytest
from pyspark.sql import functions as F

from chanscope.operators.archive import stored_view
from chanscope.operators.ranking import with_global_rank
from chanscope.operators.search import SearchRequest, page_of, search_predicate, sort_order

ARCHIVE = ("archive_row long, message_id long, username string, title string, date_sent string, views long, "
           "score string, media_type string, label string, url string, embed string")


def archive(spark, rows):
    return stored_view(spark.createDataFrame(rows, ARCHIVE))


def test_paging_arguments():
    assert [SearchRequest.of(page=p).page for p in (0, -1, "x", None, "3", 2)] == [1, 1, 1, 1, 3, 2]
    assert [SearchRequest.of(per_page=n).per_page for n in (0, 1000, None, "x", "50")] == [1, 100, 24, 24, 50]
    assert SearchRequest.of(sort_by="VIEWS").sort == "views"
    assert SearchRequest.of(sort_by="nonsense").sort == "score"
    assert SearchRequest.of(media_type=" Text ").media == ""
    assert SearchRequest.of(media_type="LINK").media == "webpage"
    assert SearchRequest.of(channel="a,,b,").channels == ("a", "b")
    assert SearchRequest.of(score_min=0).score_min == 0.0


@pytest.mark.parametrize("kwargs", [
    {"start": "2025-01-05", "end": "2025-01-04"},
    {"score_min": 2, "score_max": 1},
    {"score_min": "abc"},
    {"start": "2025-13-40"},
])
def test_bad_arguments_raise(kwargs):
    with pytest.raises(ValueError):
        SearchRequest.of(**kwargs)


def test_end_day_inclusive_and_null_dates(spark):
    df = archive(spark, [
        (1, 1, "a", "t", "2025-01-05 23:59:59", 1, "1", "", None, None, None),
        (2, 2, "a", "t", "NaT", 1, "1", "", None, None, None),
        (3, 3, "a", "t", "2025-01-06 00:00:00+05:00", 1, "1", "", None, None, None),
    ])
    bounded = df.filter(search_predicate(SearchRequest.of(end="2025-01-05")))
    assert [r.archive_row for r in bounded.collect()] == [1]
    assert df.filter(search_predicate(SearchRequest.of())).count() == 3


def test_score_bounds_and_media(spark):
    df = archive(spark, [
        (1, 1, "a", "t", None, 1, "0", "Photo", None, None, None),
        (2, 2, "a", "t", None, 1, "NaN", "", None, None, None),
        (3, 3, "a", "t", None, 1, "2.5", None, None, None, None),
        (4, 4, "a", "t", None, 1, "n/a", "WebPage", None, None, None),
    ])
    assert [r.archive_row for r in df.filter(search_predicate(SearchRequest.of(score_min=0))).collect()] == [1, 3]
    assert [r.archive_row for r in df.filter(search_predicate(SearchRequest.of(media_type="text"))).collect()] == [2]
    assert [r.archive_row for r in df.filter(search_predicate(SearchRequest.of(media_type="link"))).collect()] == [4]
    assert df.filter(search_predicate(SearchRequest.of(media_type="nan"))).count() == 0


def test_missing_scores_sort_last_and_pages(spark):
    rows = [(i, i % 3, None if i % 4 == 0 else f"u{i % 2}", "t", None, i, s, "", None, None, None)
            for i, s in enumerate(["1", "NaN", "3", "", "2", "x", "3", "0.5", "bad", "3"], start=1)]
    df = archive(spark, rows)
    ranked = [r.archive_row for r in with_global_rank(df, sort_order("score")).orderBy("rank").collect()]
    scores = {r.archive_row: r.score_value for r in df.collect()}
    assert all(scores[a] is not None for a in ranked[:6]) and all(scores[a] is None for a in ranked[6:])
    pages = [page_of(df, sort_order("score"), o, 3).orderBy("rank").collect() for o in (0, 3, 6, 9, 12)]
    flat = [r.archive_row for p in pages for r in p]
    assert flat == ranked and pages[-1] == []
    assert [r.rank for p in pages for r in p] == list(range(1, 11))


def test_global_rank_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id"))
    order = [F.col("k").desc(), F.col("id").asc()]
    one = {r.id: r.rank for r in with_global_rank(df.coalesce(1), order).collect()}
    many = {r.id: r.rank for r in with_global_rank(df.repartition(7), order).collect()}
    assert one == many and sorted(one.values()) == list(range(1, 501))
