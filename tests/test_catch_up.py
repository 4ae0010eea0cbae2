"""The stored table brought up to date with several fetch runs, at once and in steps."""

import pytest
from pyspark.sql import functions as F

from chanscope.plans import catch_up as plan
from chanscope.plans import labels, model, search
from chanscope.plans.catch_up import CATCH_UP_RUNS_SQL, catch_up
from chanscope.sources.tables import STORED_TABLE, read_parts, read_table
from chanscope.streaming.ingest import run_ingest_stream
from chanscope.streaming.runs import announce_runs
from tests.comparison import compare

RESULT = ["username", "message_id", "channel_id", "views", "average_views", "score", "label", "entry_run"]


@pytest.fixture(scope="module")
def runs(spark, odd, tmp_path_factory):
    """Folders with the fetch runs up to 4 and up to 7, and the other tables."""
    folders = {}
    for last in (4, 7):
        folders[last] = str(tmp_path_factory.mktemp(f"runs{last}"))
        for name in (STORED_TABLE, "channel_directory", "label_events", "lemma_forms", "stop_terms"):
            read_table(spark, odd, name).coalesce(1).write.parquet(f"{folders[last]}/{name}.parquet")
        read_table(spark, odd, "fetched_messages").where(F.col("fetch_run_id") <= last).coalesce(1).write.parquet(
            f"{folders[last]}/fetched_messages.parquet")
    return folders


def test_runs_append_and_equal_a_single_merge(spark, runs, tmp_path):
    first = catch_up(spark, runs[4], str(tmp_path / "out"))
    second = catch_up(spark, runs[7], str(tmp_path / "out"), stored=first.labelled)
    assert len(second.versions) == 1 + 3
    parts = [read_parts(spark, version, STORED_TABLE).folders for version in first.versions[1:]]
    for older, newer in zip(parts, parts[1:]):
        assert newer[:-1] == older  # older folders stay; only the last one is new
    result = read_table(spark, second.labelled, STORED_TABLE)
    ok, message = compare(result.select(RESULT), CATCH_UP_RUNS_SQL, runs[7])
    assert ok, message
    assert result.select("archive_row").distinct().count() == result.count()
    new = result.where("entry_run is not null")
    assert new.where("url like 'http%' and embed like '%data-%'").count() == new.count() > 0
    counted = second.counts.groupBy("fetch_run_id").agg(F.sum("new").alias("new")).collect()
    assert {r["fetch_run_id"]: r["new"] for r in counted if r["new"]} == {
        r["entry_run"]: r["count"] for r in new.where("entry_run > 4").groupBy("entry_run").count().collect()}


def test_every_version_is_read_like_the_stored_table(spark, runs, tmp_path):
    result = catch_up(spark, runs[4], str(tmp_path / "out"))
    last = read_table(spark, result.versions[-1], STORED_TABLE)
    for version, rows in ((result.versions[-1], last), (result.labelled, read_table(spark, result.labelled, STORED_TABLE))):
        assert search.filtered_total(spark, version).first()[0] == rows.count() == last.count()
        assert labels.label_distribution(spark, version).count() > 0
        assert model.train_val_split(spark, version).count() > 0


def test_runs_look_for_their_keys_only_in_what_earlier_runs_added(spark, runs, tmp_path, monkeypatch):
    looked_in, known_keys = [], plan.known_keys

    def noted(stored, rows):
        looked_in.append({file.rsplit("/", 1)[0].rsplit("/", 1)[1] for file in stored.inputFiles()})
        return known_keys(stored, rows)

    monkeypatch.setattr(plan, "known_keys", noted)
    result = catch_up(spark, runs[4], str(tmp_path / "out"))
    assert looked_in == [{f"run={run}" for run in range(1, last)} for last in range(2, len(result.versions))]


def test_a_run_of_the_stream_does_not_deal_out_the_stored_keys(spark, runs, tmp_path, monkeypatch):
    lookups, new_rows = [], plan.new_rows

    def noted(candidates, known):
        lookups.append(known._jdf.queryExecution().sparkPlan().toString())
        return new_rows(candidates, known)

    monkeypatch.setattr(plan, "new_rows", noted)
    fetched = read_table(spark, runs[4], "fetched_messages").where("fetch_run_id = 4").drop("fetch_run_id")
    fetched.write.parquet(str(tmp_path / "run4"))
    announce_runs(spark, str(tmp_path / "finished"), {4: str(tmp_path / "run4")})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # as small beside this run as the usual one beside a large run
    try:
        run_ingest_stream(spark, str(tmp_path / "finished"), runs[4], read_table(spark, runs[4], "channel_directory"),
                          str(tmp_path / "versions"), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(lookups) == 1 and "BroadcastHashJoin" in lookups[0] and "SortMergeJoin" not in lookups[0]
