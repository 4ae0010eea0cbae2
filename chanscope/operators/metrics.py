"""Quality metrics of a binary relevance prediction.

Input: pairs ``(y_true, score, y_pred)`` with 0/1 labels, positive class 1.
Curves are computed per distinct score: pairs are first counted per score (a
partial aggregate), then cumulative counts follow from a distributed running
sum, so no step needs all pairs in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.values import finite_number, label_value
from chanscope.operators.ranking import with_running_totals

BIN_WIDTH = 0.001
SCORE_CLIP = (0.0, 10.0)


def archive_pairs(archive: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Pairs from the stored table: labelled rows, score text as number (else 0),
    prediction = score >= threshold."""
    score = F.coalesce(finite_number("score"), F.lit(0.0))
    return archive.select(label_value("label").alias("y_true"), score.alias("score")) \
        .filter(F.col("y_true").isNotNull()) \
        .withColumn("y_pred", (F.col("score") >= threshold).cast("int"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(pairs: DataFrame) -> DataFrame:
    t, p = F.col("y_true"), F.col("y_pred")
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((t == 1) & (p == 1)).alias("tp"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 0) & (p == 0)).alias("tn"))


def classification_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the hard predictions (0 on a zero denominator)."""
    c = confusion_counts(pairs)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        "n", _ratio(tp + tn, F.col("n")).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), _ratio(2 * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Exactly four rows (y_true, y_pred, count), zeros included."""
    c = confusion_counts(pairs)
    cells = F.array(*[F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("y_pred"), F.col(name).alias("count"))
                      for t, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(F.inline(cells))


def score_steps(pairs: DataFrame, score: str = "score") -> DataFrame:
    """Per distinct score (descending): pairs of each class at it and at or above it."""
    per_score = pairs.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") == 0).alias("neg"))
    return with_running_totals(per_score, [F.col("threshold").desc()], ["pos", "neg"])


def _class_totals(pairs: DataFrame) -> tuple[Column, Column]:
    totals = pairs.agg(F.count_if(F.col("y_true") == 1).alias("P"), F.count_if(F.col("y_true") == 0).alias("N"))
    return totals.select("P").scalar(), totals.select("N").scalar()


def roc_curve(pairs: DataFrame, score: str = "score") -> DataFrame:
    """ROC points per distinct threshold, plus the starting point (NULL, 0, 0)."""
    P, N = _class_totals(pairs)
    steps = score_steps(pairs, score)
    ok = (P > 0) & (N > 0)
    points = steps.select(
        "threshold", F.when(ok, F.col("cum_neg") / N).alias("fpr"), F.when(ok, F.col("cum_pos") / P).alias("tpr"))
    start = pairs.agg(F.lit(None).cast("double").alias("threshold"),
                      F.when(ok, F.lit(0.0)).alias("fpr"), F.when(ok, F.lit(0.0)).alias("tpr"))
    return start.unionByName(points)


def pr_curve(pairs: DataFrame, score: str = "score") -> DataFrame:
    """Precision-recall points per distinct threshold, plus the final point (NULL, 1, 0)."""
    P, _ = _class_totals(pairs)
    steps = score_steps(pairs, score)
    points = steps.select(
        "threshold", (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(P > 0, F.col("cum_pos") / P).alias("recall"))
    end = pairs.agg(F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                    F.when(P > 0, F.lit(0.0)).alias("recall"))
    return points.unionByName(end)


def auc(pairs: DataFrame, score: str = "score") -> Column:
    """Trapezoid area under the ROC points of ``score`` (ties half), as a scalar column.

    Each step adds neg/N * (previous tpr + tpr)/2, where previous tpr counts the
    positives strictly above the step.
    """
    P, N = _class_totals(pairs)
    steps = score_steps(pairs, score)
    area = steps.agg(F.sum(F.col("neg").cast("double") * (2.0 * F.col("cum_pos") - F.col("pos"))) / 2.0).scalar()
    return F.when((P > 0) & (N > 0), area / (P.cast("double") * N))


def average_precision(pairs: DataFrame, score: str = "score") -> Column:
    """Step sum of (recall increase) * precision over the distinct thresholds, as a scalar column."""
    P, _ = _class_totals(pairs)
    steps = score_steps(pairs, score)
    total = steps.agg(F.sum(F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))).scalar()
    return F.when(P > 0, total / P)


def roc_curve_binned(pairs: DataFrame, width: float = BIN_WIDTH, clip=SCORE_CLIP) -> DataFrame:
    """ROC points over fixed-width score bins (at most (hi-lo)/width + 1 rows).

    The binned table is bounded by construction, so its cumulative sums use a
    plain window.
    """
    lo, hi = clip
    clipped = F.least(F.greatest(F.col("score"), F.lit(lo)), F.lit(hi))
    index = F.floor((clipped - F.lit(lo)) / F.lit(width)).cast("long")
    bins = pairs.groupBy(index.alias("_bin")).agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") == 0).alias("neg"))
    w = Window.orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(F.lit(1))
    cum = bins.select("_bin", F.sum("pos").over(w).alias("cp"), F.sum("neg").over(w).alias("cn"),
                      F.sum("pos").over(totals).alias("P"), F.sum("neg").over(totals).alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return cum.select(
        (F.lit(lo) + F.col("_bin") * F.lit(width)).alias("bin"),
        F.when(ok, F.col("cn") / F.col("N")).alias("fpr"), F.when(ok, F.col("cp") / F.col("P")).alias("tpr"))
