"""Jobs over raw fetched messages against their SQL statement of the result."""

import pytest

from chanscope.plans import messages
from tests.comparison import compare

CASES = [
    ("latest_snapshot", messages.LATEST_SNAPSHOT_SQL),
    ("daily_average_views", messages.DAILY_AVERAGE_VIEWS_SQL),
    ("score_messages", messages.SCORE_MESSAGES_SQL),
    ("channel_activity_report", messages.CHANNEL_ACTIVITY_REPORT_SQL),
    ("channel_outperformers", messages.CHANNEL_OUTPERFORMERS_SQL),
    ("media_type", messages.MEDIA_TYPE_SQL),
    ("media_mix_by_channel", messages.MEDIA_MIX_BY_CHANNEL_SQL),
    ("message_urls", messages.MESSAGE_URLS_SQL),
    ("channel_enrich", messages.CHANNEL_ENRICH_SQL),
    ("message_records", messages.MESSAGE_RECORDS_SQL),
    ("recent_per_channel", messages.RECENT_PER_CHANNEL_SQL),
    ("view_growth", messages.VIEW_GROWTH_SQL),
    ("repost_flow", messages.REPOST_FLOW_SQL),
    ("message_export", messages.MESSAGE_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    ok, msg = compare(getattr(messages, name)(spark, root), sql, root)
    assert ok, msg
