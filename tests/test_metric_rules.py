"""Metrics on small made-up pairs against brute-force computations."""

import itertools
import random

from pyspark.sql import functions as F

from chanscope.operators import metrics as mt


def pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "y_true int, score double, y_pred int")


def brute_auc(pairs):
    pos = [s for y, s, _ in pairs if y == 1]
    neg = [s for y, s, _ in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(pairs):
    P = sum(1 for y, _, _ in pairs if y == 1)
    total, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s, _ in pairs}, reverse=True):
        tp = sum(1 for y, s, _ in pairs if s >= t and y == 1)
        fp = sum(1 for y, s, _ in pairs if s >= t and y == 0)
        recall = tp / P
        total += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return total


def test_auc_and_ap_with_ties(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 1), round(rng.random(), 1), 0) for _ in range(300)]
    df = pairs_df(spark, pairs)
    got_auc = df.agg(F.count(F.lit(1))).select(mt.auc(df)).first()[0]
    got_ap = df.agg(F.count(F.lit(1))).select(mt.average_precision(df)).first()[0]
    assert abs(got_auc - brute_auc(pairs)) < 1e-12
    assert abs(got_ap - brute_ap(pairs)) < 1e-12


def test_one_class_gives_null_areas(spark):
    df = pairs_df(spark, [(1, 0.5, 1), (1, 0.2, 0)])
    assert df.agg(F.count(F.lit(1))).select(mt.auc(df)).first()[0] is None
    roc = mt.roc_curve(df).collect()
    assert all(r.fpr is None for r in roc)


def test_confusion_matrix_has_four_cells(spark):
    df = pairs_df(spark, [(1, 0.5, 1), (1, 0.2, 1)])
    cells = {(r.y_true, r.y_pred): r["count"] for r in mt.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}
    m = mt.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (1.0, 1.0, 1.0, 1.0)


def test_binned_roc_within_bin_of_exact(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 1), rng.random() * 3, 0) for _ in range(500)]
    df = pairs_df(spark, pairs)
    exact = [(r.threshold, r.fpr, r.tpr) for r in mt.roc_curve(df).collect() if r.threshold is not None]
    for b in mt.roc_curve_binned(df).collect():
        assert any(abs(t - b.bin) <= 0.001 + 1e-12 and f == b.fpr and p == b.tpr for t, f, p in exact)
