"""The relevance model against the exact minimiser of its objective (Newton's
method on the same features), and the split's repeatability."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from chanscope.operators.model import RelevanceModel, predict, train
from chanscope.plans import model as model_jobs
from chanscope.sources.tables import STORED_TABLE, read_table


def exact_minimiser(X, y):
    """Newton's method for 0.5*|w|^2 + sum log(1 + exp(-y (w.x + b))), intercept unpenalised."""
    A = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(A.shape[1])
    penalty = np.ones(A.shape[1])
    penalty[-1] = 0.0
    for _ in range(50):
        m = A @ w
        p = 1.0 / (1.0 + np.exp(y * m))
        grad = -(A.T @ (y * p)) + penalty * w
        hess = (A.T * (p * (1 - p))) @ A + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def objective(w, X, y):
    A = np.hstack([X, np.ones((len(X), 1))])
    return 0.5 * np.sum(w[:-1] ** 2) + np.sum(np.logaddexp(0, -y * (A @ w)))


def test_fit_matches_exact_minimiser_and_predictions_agree(spark, sf001):
    path = model_jobs.save_relevance_model(spark, sf001)
    fitted = RelevanceModel.load(path)
    archive = model_jobs._archive(spark, sf001).select("archive_row", "message_text")
    train = model_jobs.train_val_split(spark, sf001).filter("part = 'train'").join(archive, "archive_row")
    rows = fitted.features.transform(train).select("label", "features").collect()
    X = np.array([r.features.toArray() for r in rows])
    y = np.array([1.0 if r.label == 1 else -1.0 for r in rows])
    exact = exact_minimiser(X, y)
    got = np.concatenate([fitted.regression.coefficients.toArray(), [fitted.regression.intercept]])
    assert (objective(got, X, y) - objective(exact, X, y)) / objective(exact, X, y) < 1e-6
    assert np.all((np.abs(got - exact) <= 1e-3) | (np.abs(got - exact) <= 0.01 * np.abs(exact)))

    unlabelled = model_jobs.pseudo_label(spark, sf001, path).filter(F.col("label").isNull())
    scored = unlabelled.join(archive, "archive_row").collect()
    feats = fitted.features.transform(spark.createDataFrame(
        [(r.archive_row, r.message_text) for r in scored], "archive_row long, message_text string")).collect()
    by_row = {r.archive_row: r.features.toArray() for r in feats}
    agree = 0
    for r in scored:
        x = np.append(by_row[r.archive_row], 1.0)
        p = 1.0 / (1.0 + np.exp(-(x @ exact)))
        assert abs(p - r.probability) < 0.01
        agree += int((p > 0.5) == (r.label_predicted == 1))
    assert agree >= 0.99 * len(scored)

    held_out = model_jobs.hold_out_predictions(spark, sf001, path).collect()
    parts = {r.archive_row: r for r in model_jobs.train_val_split(spark, sf001).collect()}
    assert {r.archive_row for r in held_out} == {k for k, r in parts.items() if r.part == "validation"}
    report = model_jobs.model_report(spark, sf001, path).first()
    assert report.n == len(held_out)
    assert abs(report.accuracy - np.mean([r.y_true == r.y_pred for r in held_out])) < 1e-9

    new = model_jobs.predict_new_messages(spark, sf001, path)
    assert new.count() == new.select("channel_id", "message_id").distinct().count() > 0
    assert new.filter("probability IS NULL OR (probability > 0.5) != (label_predicted = 1)").count() == 0


def test_model_run_and_baseline_write_whole_tables(spark, odd, tmp_path):
    run = model_jobs.run_relevance_model(spark, odd, str(tmp_path))
    stored, updated = read_table(spark, odd, STORED_TABLE), read_table(spark, run.version, STORED_TABLE)
    assert updated.count() == stored.count() and set(stored.columns) < set(updated.columns)
    assert updated.filter("(label IS NULL) != (label_predicted IS NOT NULL)").count() == 0
    filled = model_jobs.random_label_baseline_run(spark, odd)
    assert filled.count() == stored.count() and filled.filter("label IS NULL").count() == 0


def test_trained_model_predicts_in_a_session_that_observed(spark):
    seen = Observation()
    rows = spark.range(40).select((F.col("id") % 2).alias("label"), array_to_vector(F.array(
        (F.col("id") % 2).cast("double"), (F.col("id") % 3).cast("double"))).alias("features"))
    assert rows.observe(seen, F.count(F.lit(1)).alias("n")).collect() and seen.get == {"n": 40}
    predicted = predict(train(rows), rows).collect()
    assert all(r.label_predicted == r.label for r in predicted)


def test_split_is_repeatable(spark, sf001):
    a = {r.archive_row: r.part for r in model_jobs.train_val_split(spark, sf001).collect()}
    b = {r.archive_row: r.part for r in model_jobs.train_val_split(spark, sf001).repartition(5).collect()}
    assert a == b
    share = sum(1 for p in a.values() if p == "validation") / len(a)
    assert 0.1 < share < 0.3
