"""The channel list job: its report as SQL, and the table version that it leaves."""

import pytest

from chanscope.plans import watchlist
from chanscope.plans.search import landing_page
from chanscope.sources.tables import STORED_TABLE, read_table
from tests.comparison import compare


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql_and_new_messages_are_stored(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    version, report = watchlist.run_watchlist(spark, root, str(tmp_path))
    ok, message = compare(report, watchlist.WATCHLIST_RUN_SQL, root)
    assert ok, message
    stored = read_table(spark, version, STORED_TABLE)
    assert stored.filter("source = 'new'").count() == report.groupBy().sum("new").first()[0]
    assert landing_page(spark, version).count() > 0
