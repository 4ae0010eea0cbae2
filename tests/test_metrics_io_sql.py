"""Metric, file, request and split jobs against their SQL statement of the result."""

import pytest

from chanscope.plans import io, metrics, model, requests
from tests.comparison import compare

CASES = [
    (metrics, "classification_metrics", metrics.CLASSIFICATION_METRICS_SQL),
    (metrics, "confusion_matrix", metrics.CONFUSION_MATRIX_SQL),
    (metrics, "roc_curve", metrics.ROC_CURVE_SQL),
    (metrics, "pr_curve", metrics.PR_CURVE_SQL),
    (metrics, "roc_auc", metrics.ROC_AUC_SQL),
    (metrics, "average_precision", metrics.AVERAGE_PRECISION_SQL),
    (metrics, "roc_curve_binned", metrics.ROC_CURVE_BINNED_SQL),
    (io, "csv_roundtrip", io.CSV_ROUNDTRIP_SQL),
    (io, "json_roundtrip", io.JSON_ROUNDTRIP_SQL),
    (io, "parquet_roundtrip", io.PARQUET_ROUNDTRIP_SQL),
    (io, "file_catalog_pick", io.FILE_CATALOG_PICK_SQL),
    (io, "channel_list", io.CHANNEL_LIST_SQL),
    (requests, "search_request_validation", requests.SEARCH_REQUEST_VALIDATION_SQL),
    (model, "train_val_split", model.TRAIN_VAL_SPLIT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, module, name, sql):
    root = request.getfixturevalue(scale)
    ok, msg = compare(getattr(module, name)(spark, root), sql, root)
    assert ok, msg
