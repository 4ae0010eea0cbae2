"""Metric jobs over (y_true, score, y_pred) pairs; by default the labelled
stored rows scored by their stored score with prediction score >= 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import metrics as mt
from chanscope.plans import expected_sql as _sql
from chanscope.sources.tables import read_table


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return mt.archive_pairs(read_table(spark, root, "message_archive"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.classification_metrics(pairs(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mt.confusion_matrix(pairs(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_curve(pairs(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return mt.pr_curve(pairs(spark, root))


def roc_curve_binned(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_curve_binned(pairs(spark, root))


def _scalars(spark: SparkSession, p: DataFrame, **columns) -> DataFrame:
    return p.agg(F.count(F.lit(1)).alias("_n")).select(*[c.alias(name) for name, c in columns.items()])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under ROC of the score and of the hard predictions."""
    p = pairs(spark, root)
    return _scalars(spark, p, auc_prob=mt.auc(p, "score"), auc_hard=mt.auc(p, "y_pred"))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision (step sum) of the score and of the hard predictions."""
    p = pairs(spark, root)
    return _scalars(spark, p, ap_prob=mt.average_precision(p, "score"),
                    ap_hard=mt.average_precision(p, "y_pred"))


# Expected results as DuckDB SQL over the same tables.
_P = _sql.ARCHIVE_PAIRS
_TOT = f"(SELECT count(*) FILTER (WHERE y_true = 1) AS P, count(*) FILTER (WHERE y_true = 0) AS N FROM {_P})"


def _steps(score: str) -> str:
    return (f"(SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn "
            f"FROM (SELECT {score} AS t, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER "
            f"(WHERE y_true = 0) AS neg FROM {_P} GROUP BY {score}))")


CLASSIFICATION_METRICS_SQL = (
    f"SELECT n, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy, pr AS precision, rc AS recall, "
    f"CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM (SELECT *, CASE WHEN tp + fp > 0 "
    f"THEN tp / (tp + fp) ELSE 0 END AS pr, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc FROM "
    f"(SELECT count(*) AS n, count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE "
    f"y_true = 0 AND y_pred = 1) AS fp, count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER "
    f"(WHERE y_true = 0 AND y_pred = 0) AS tn FROM {_P}))")
CONFUSION_MATRIX_SQL = (f"SELECT c.y_true, c.y_pred, count(p.y_true) AS count FROM (SELECT * FROM (VALUES (0, 0), "
                        f"(0, 1), (1, 0), (1, 1)) v(y_true, y_pred)) c LEFT JOIN {_P} p ON p.y_true = c.y_true "
                        f"AND p.y_pred = c.y_pred GROUP BY c.y_true, c.y_pred")
ROC_CURVE_SQL = (
    f"SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN P > 0 AND N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 "
    f"AND N > 0 THEN 0.0 END AS tpr FROM {_TOT} UNION ALL SELECT t, CASE WHEN P > 0 AND N > 0 THEN cn / N END, "
    f"CASE WHEN P > 0 AND N > 0 THEN cp / P END FROM {_steps('score')}, {_TOT}")
PR_CURVE_SQL = (
    f"SELECT t AS threshold, cp / (cp + cn) AS precision, CASE WHEN P > 0 THEN cp / P END AS recall FROM "
    f"{_steps('score')}, {_TOT} UNION ALL SELECT NULL, 1.0, CASE WHEN P > 0 THEN 0.0 END FROM {_TOT}")


def _auc(score: str) -> str:
    return (f"(SELECT CASE WHEN P > 0 AND N > 0 THEN sum(neg * (2 * cp - pos)) / 2.0 / (P * N) END "
            f"FROM {_steps(score)}, {_TOT} GROUP BY P, N)")


def _ap(score: str) -> str:
    return f"(SELECT CASE WHEN P > 0 THEN sum(pos * cp / (cp + cn)) / P END FROM {_steps(score)}, {_TOT} GROUP BY P)"


ROC_AUC_SQL = f"SELECT {_auc('score')} AS auc_prob, {_auc('y_pred')} AS auc_hard"
AVERAGE_PRECISION_SQL = f"SELECT {_ap('score')} AS ap_prob, {_ap('y_pred')} AS ap_hard"
ROC_CURVE_BINNED_SQL = (
    f"SELECT 0.0 + b * CAST(0.001 AS DOUBLE) AS bin, CASE WHEN P > 0 AND N > 0 THEN sum(neg) OVER w / N END AS fpr, CASE WHEN P > 0 "
    f"AND N > 0 THEN sum(pos) OVER w / P END AS tpr FROM (SELECT CAST(floor(least(greatest(score, 0.0), 10.0) / "
    f"0.001) AS BIGINT) AS b, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg "
    f"FROM {_P} GROUP BY b), {_TOT} WINDOW w AS (ORDER BY b DESC)")
