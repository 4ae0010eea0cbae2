"""Pages from written rankings, and single messages found in written versions of the stored table."""

import pytest
from pyspark.sql import functions as F

from chanscope.plans import rankings, search
from chanscope.sinks.files import write_version
from chanscope.sources.tables import STORED_TABLE, read_table
from tests.comparison import compare


@pytest.mark.parametrize("sort", ["score", "channel"])
def test_pages_equal_searches(spark, sf001, tmp_path, sort):
    path = rankings.write_ranking(spark, sf001, str(tmp_path / sort), sort, rows_per_block=500)
    for page, size in [(1, 24), (5, 100), (6, 100), (21, 24), (10**12, 100)]:  # page 21 reaches into the next block
        expected = search.search_messages(spark, sf001, sort_by=sort, page=page, per_page=size).drop("total")
        found = rankings.ranked_page(spark, path, page, size)
        assert found.columns == expected.columns
        assert sorted(found.collect()) == sorted(expected.collect())


def test_a_page_opens_its_own_files_and_sorts_nothing(spark, sf001, tmp_path):
    path = rankings.write_ranking(spark, sf001, str(tmp_path / "ranking"), rows_per_block=100)
    page = rankings.ranked_page(spark, path, 12, 24)
    assert page.count() == 24
    files = {r[0] for r in page.select(F.input_file_name()).distinct().collect()}
    assert all("first_place=201" in f for f in files)
    plan = page._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert "PartitionFilters: [isnotnull(first_place" in physical
    assert "Sort" not in physical and "Exchange" not in physical


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_last_page(spark, request, scale):
    root = request.getfixturevalue(scale)
    ok, message = compare(rankings.last_page(spark, root), rankings.LAST_PAGE_SQL, root)
    assert ok, message


def test_single_messages_skip_most_row_groups(spark, tmp_path):
    """Ids are spread over all files and too many for a dictionary, so only the Bloom filters can rule files out."""
    ids = spark.range(1_600_000).select((F.col("id") * 7919 % 1_600_000 * 2).alias("message_id"))
    version = write_version(ids.repartition(8), str(tmp_path / "messages"))
    found = read_table(spark, version, STORED_TABLE).filter("message_id = 123456")
    assert found.count() == 1
    rows = found._jdf.queryExecution()
    plan = rows.executedPlan()
    rows.toRdd().count()
    while plan.children().size():
        plan = plan.children().head()
    assert plan.metrics().apply("numOutputRows").value() <= 400_000
