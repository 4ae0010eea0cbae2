"""Age-corrected scores and rising terms against their SQL statement, and laws that hold for any data."""

import re

import pytest
from pyspark.sql import functions as F

from chanscope.plans import trends
from chanscope.sources.tables import read_table
from tests.comparison import compare, rows_of


@pytest.mark.parametrize("name,sql", [("settled_scores", trends.SETTLED_SCORES_SQL),
                                      ("rising_terms", trends.RISING_TERMS_SQL)])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    ok, message = compare(getattr(trends, name)(spark, root), sql, root)
    assert ok, message


def test_repeated_rows_and_words_change_nothing(spark, odd, tmp_path):
    fetched = read_table(spark, odd, "fetched_messages")
    text = F.concat_ws(" ", "message_text", "message_text")
    fetched.unionAll(fetched).withColumn("message_text", text).write.parquet(str(tmp_path / "fetched_messages.parquet"))
    read_table(spark, odd, "stop_terms").write.parquet(str(tmp_path / "stop_terms.parquet"))
    for job in (trends.settled_scores, trends.rising_terms):
        twice, once = (job(spark, root) for root in (str(tmp_path), odd))
        assert rows_of(twice.collect(), twice.columns, 9) == rows_of(once.collect(), once.columns, 9)


def test_terms_are_counted_in_more_tasks_as_tables_grow(spark, odd, monkeypatch, capsys):
    usual = trends.rising_terms(spark, odd)
    monkeypatch.setattr(trends, "ROWS_PER_PARTITION", 10)
    spread = trends.rising_terms(spark, odd)
    spread.explain()
    tasks = -(-read_table(spark, odd, "fetched_messages").count() // 10)
    assert re.search(rf"hashpartitioning\(day#\d+, term#\d+, channel_id#\d+L, {tasks}\)", capsys.readouterr().out)
    assert rows_of(spread.collect(), spread.columns, 9) == rows_of(usual.collect(), usual.columns, 9)
