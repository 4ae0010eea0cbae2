"""Label, value-rule and text jobs against their SQL statement of the result."""

import pytest

from chanscope.plans import labels, text, values
from tests.comparison import compare

CASES = [
    (labels, "latest_label", labels.LATEST_LABEL_SQL),
    (labels, "label_messages", labels.LABEL_MESSAGES_SQL),
    (labels, "apply_labels_by_id", labels.APPLY_LABELS_BY_ID_SQL),
    (labels, "label_requests_matched", labels.LABEL_REQUESTS_MATCHED_SQL),
    (labels, "labelled_split", labels.LABELLED_SPLIT_SQL),
    (labels, "label_distribution", labels.LABEL_DISTRIBUTION_SQL),
    (labels, "relevant_by_channel", labels.RELEVANT_BY_CHANNEL_SQL),
    (labels, "export_relevants", labels.EXPORT_RELEVANTS_SQL),
    (values, "clean_title", values.CLEAN_TITLE_SQL),
    (values, "parse_dates", values.PARSE_DATES_SQL),
    (values, "coerce_numeric", values.COERCE_NUMERIC_SQL),
    (values, "display_score", values.DISPLAY_SCORE_SQL),
    (values, "embed_post_ref", values.EMBED_POST_REF_SQL),
    (text, "clean_text", text.CLEAN_TEXT_SQL),
    (text, "tokens", text.TOKENS_SQL),
    (text, "tokens_no_stop", text.TOKENS_NO_STOP_SQL),
    (text, "tokens_lemma", text.TOKENS_LEMMA_SQL),
    (text, "vocabulary_top", text.VOCABULARY_TOP_SQL),
    (text, "tfidf", text.TFIDF_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, module, name, sql):
    root = request.getfixturevalue(scale)
    ok, msg = compare(getattr(module, name)(spark, root), sql, root)
    assert ok, msg
