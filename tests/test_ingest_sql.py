"""Ingest and merge jobs against their SQL statement of the result."""

import pytest

from chanscope.plans import ingest
from tests.comparison import compare

CASES = [
    ("new_messages_anti_join", ingest.NEW_MESSAGES_ANTI_JOIN_SQL),
    ("ingest_counts", ingest.INGEST_COUNTS_SQL),
    ("carry_labels", ingest.CARRY_LABELS_SQL),
    ("keyed_update", ingest.KEYED_UPDATE_SQL),
    ("dedupe_keep_first", ingest.DEDUPE_KEEP_FIRST_SQL),
    ("merge_upsert", ingest.MERGE_UPSERT_SQL),
    ("ingest_run", ingest.INGEST_RUN_SQL),
    ("rescore_archive", ingest.RESCORE_ARCHIVE_SQL),
    ("rescore_recompute", ingest.RESCORE_RECOMPUTE_SQL),
    ("normalize_types", ingest.NORMALIZE_TYPES_SQL),
    ("empty_to_null", ingest.EMPTY_TO_NULL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    ok, msg = compare(getattr(ingest, name)(spark, root), sql, root)
    assert ok, msg
