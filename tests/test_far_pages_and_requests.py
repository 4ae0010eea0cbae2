"""Pages far down a ranking, saved requests with extreme values, and other edges of shared rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanscope.functions.links import post_ref
from chanscope.operators.archive import stored_view
from chanscope.operators.requests import answer_requests, validate_requests
from chanscope.operators.search import page_of, sort_order
from chanscope.plans import io, model, search
from chanscope.schema import FETCHED
from chanscope.session import ensure_checkpoint_dir
from chanscope.sources.tables import read_table

REQUEST = ("request_id long, submitted_at timestamp_ntz, date_start string, date_end string, channel string, "
           "channel_list array<string>, score_min string, score_max string, media_type string, sort_by string, "
           "page string, per_page string")


def requests(spark, *changes):
    rows = []
    for number, change in enumerate(changes, 1):
        row = dict.fromkeys(["date_start", "date_end", "channel", "channel_list", "score_min", "score_max",
                             "media_type", "sort_by", "page", "per_page"]) | change
        rows.append((number, dt.datetime(2025, 1, 1), *row.values()))
    return validate_requests(spark.createDataFrame(rows, REQUEST))


def test_requests_of_any_size(spark, sf001):
    rows = stored_view(read_table(spark, sf001, "message_archive"))
    channel = rows.groupBy("channel").count().orderBy(F.desc("count"), "channel").first()["channel"]
    validated = requests(spark, {"channel_list": [channel]}, {"channel_list": [channel, channel]},
                         {"page": "99999999", "per_page": "9999999999"}, {"page": "15", "per_page": "100"})
    assert [r["per_page"] for r in validated.orderBy("request_id").collect()] == [24, 24, 100, 100]
    found = {}
    for r in answer_requests(validated, rows).collect():
        found.setdefault(r["request_id"], []).append((r["rank"], r["archive_row"]))
    assert sorted(found[1]) == sorted(found[2])
    assert 3 not in found
    expected = rows.orderBy(*sort_order("score")).limit(1500).collect()[1400:]
    assert sorted(found[4]) == [(1401 + k, r["archive_row"]) for k, r in enumerate(expected)]


def test_far_pages_equal_near_ones(spark, sf001, monkeypatch):
    rows = stored_view(read_table(spark, sf001, "message_archive"))
    near = page_of(rows, sort_order("score"), 700, 24).select("rank", "archive_row").collect()
    monkeypatch.setattr("chanscope.operators.search.FAR_OFFSET", 100)
    far = page_of(rows, sort_order("score"), 700, 24).select("rank", "archive_row").collect()
    assert sorted(near) == sorted(far) and len(far) == 24
    assert search.search_messages(spark, sf001, page=30_000_000_000).count() == 0
    assert search.load_more(spark, sf001, offset=2**40).count() == 0


def test_rankings_leave_texts_behind(spark, sf001):
    plan = search.top_by_score(spark, sf001)._jdf.queryExecution().toString()
    assert "message_text" not in plan


def test_first_post_reference_counts(spark):
    embed = '<x data-channel-post="a/1" y="2"> <x data-channel-post="b/2">'
    rows = spark.createDataFrame([(embed,), ('data-channel-post="open',), (None,)], "embed string")
    assert [r[0] for r in rows.select(post_ref(F.col("embed"))).collect()] == ["a/1", None, None]


def test_round_trip_leaves_the_schema_alone(spark, sf001):
    before = FETCHED.names[:]
    for _ in range(2):
        io.parquet_roundtrip(spark, sf001)
    assert FETCHED.names == before


class Cluster:
    """Stands for a session on a cluster without a shared folder."""
    class sparkContext:
        master = "spark://somewhere"
        getCheckpointDir = staticmethod(lambda: None)

    class conf:
        get = staticmethod(lambda name, default=None: default)


def test_clusters_need_a_shared_folder(spark):
    assert ensure_checkpoint_dir(spark)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Cluster)


def test_model_run_writes_what_it_reports(spark, sf001):
    report = model.relevance_model_run(spark, sf001)
    labels = {r["label_predicted"] for r in report.collect()}
    assert labels <= {0, 1} and report.count() > 0
