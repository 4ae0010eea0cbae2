"""Search, sort and paging jobs against their SQL statement of the result."""

import pytest

from chanscope.plans import search
from tests.comparison import compare

CASES = [
    ("top_by_score", search.TOP_BY_SCORE_SQL),
    ("top_by_views", search.TOP_BY_VIEWS_SQL),
    ("sort_by_date", search.SORT_BY_DATE_SQL),
    ("sort_by_channel", search.SORT_BY_CHANNEL_SQL),
    ("landing_page", search.LANDING_PAGE_SQL),
    ("load_more", search.LOAD_MORE_SQL),
    ("search_messages", search.SEARCH_MESSAGES_SQL),
    ("filtered_total", search.FILTERED_TOTAL_SQL),
    ("page_info", search.PAGE_INFO_SQL),
    ("page_index", search.PAGE_INDEX_SQL),
    ("keyset_page", search.KEYSET_PAGE_SQL),
    ("channels", search.CHANNELS_SQL),
    ("channels_preview", search.CHANNELS_PREVIEW_SQL),
    ("date_bounds", search.DATE_BOUNDS_SQL),
    ("message_stats", search.MESSAGE_STATS_SQL),
    ("messages_api", search.MESSAGES_API_SQL),
    ("filter_date_range", search.FILTER_DATE_RANGE_SQL),
    ("filter_channels_in", search.FILTER_CHANNELS_IN_SQL),
    ("filter_score_range", search.FILTER_SCORE_RANGE_SQL),
    ("filter_media_type", search.FILTER_MEDIA_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    ok, msg = compare(getattr(search, name)(spark, root), sql, root)
    assert ok, msg
