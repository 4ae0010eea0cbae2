"""Relevance model jobs: split, training, predictions, quality report, full model
runs and the random-label baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.values import label_value
from chanscope.operators import metrics as mt
from chanscope.operators.labels import fill_random_labels
from chanscope.operators.merge import new_rows
from chanscope.operators.model import RelevanceModel, TextFeatures, split_part, train
from chanscope.operators.snapshot import latest_messages
from chanscope.plans import expected_sql as _sql
from chanscope.session import scratch_dir
from chanscope.sinks.files import write_csv, write_parquet, write_version
from chanscope.sources.tables import read_table

PREDICTION = ("label_predicted", "probability")  # columns of a predicted version


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_archive")


def train_val_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled stored rows assigned to 'train' or 'validation' (about 20 %)."""
    rows = _archive(spark, root).select("archive_row", label_value("label").alias("label"))
    return rows.filter(F.col("label").isNotNull()).withColumn("part", split_part())


def labelled_messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with labels as 0/1 or NULL and without earlier predictions."""
    return _archive(spark, root).withColumn("label", label_value("label")).drop(*PREDICTION)


def fit_relevance_model(messages: DataFrame) -> RelevanceModel:
    """Fit features on every message and the regression on the labelled ones of the 'train' part."""
    features = TextFeatures.fit(messages.select("archive_row", "message_text"))
    training = messages.filter(F.col("label").isNotNull() & (split_part() == "train")).select("label", "message_text")
    return RelevanceModel(features, train(features.transform(training)))


def save_relevance_model(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Fit the model on the stored table and save it with its vocabulary; returns the path for later predictions."""
    return fit_relevance_model(labelled_messages(spark, root)).save(path or scratch_dir(spark, "relevance-model"))


def train_relevance_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Coefficient of every vocabulary term plus the intercept (term NULL) of a newly fitted and saved model."""
    fitted = RelevanceModel.load(save_relevance_model(spark, root, path))
    weights = [(t, float(w)) for t, w in zip(fitted.features.terms, fitted.regression.coefficients.toArray())]
    weights.append((None, float(fitted.regression.intercept)))
    return spark.createDataFrame(weights, "term string, coefficient double")


def _model(spark: SparkSession, root: str, path: str | None) -> RelevanceModel:
    return RelevanceModel.load(path or save_relevance_model(spark, root))


def write_predicted_version(messages: DataFrame, fitted: RelevanceModel, out_root: str) -> str:
    """Write the stored table with all its columns and a prediction for every row without a label as a new
    version; returns its folder."""
    known = messages.filter(F.col("label").isNotNull())
    predicted = fitted.predict(messages.filter(F.col("label").isNull()))
    return write_version(known.unionByName(predicted, allowMissingColumns=True), f"{out_root}/messages")


def pseudo_label(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Labelled rows keep their label; unlabelled rows get the prediction of the saved model, or of a new one.
    The whole table is written as a new version."""
    version = write_predicted_version(labelled_messages(spark, root), _model(spark, root, model_path),
                                      scratch_dir(spark, "predictions"))
    return _archive(spark, version).select("archive_row", "label", "label_predicted", "probability")


def predict_new_messages(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predictions of the saved model (or of a new one) for fetched messages that are not stored yet.

    They are written with text, channel and views; the newest dated fetch of every message counts.
    """
    fresh = latest_messages(new_rows(read_table(spark, root, "fetched_messages"), _archive(spark, root)))
    predicted = _model(spark, root, model_path).predict(
        fresh.select("channel_id", "channel_username", "message_id", "date_sent", "message_text", "views"))
    path = write_parquet(predicted, scratch_dir(spark, "new-messages"))
    return spark.read.parquet(path).select("channel_id", "message_id", "probability", "label_predicted")


def _hold_out(messages: DataFrame, fitted: RelevanceModel) -> DataFrame:
    """Predictions for the labelled validation rows, written once for all metrics."""
    rows = messages.filter(F.col("label").isNotNull() & (split_part() == "validation"))
    spark = messages.sparkSession
    return spark.read.parquet(write_parquet(
        fitted.predict(rows.select("archive_row", "label", "message_text")).select(
            "archive_row", F.col("label").alias("y_true"), "probability", F.col("label_predicted").alias("y_pred")),
        scratch_dir(spark, "hold-out")))


def hold_out_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predictions of the saved model, or of a new one, for the validation rows."""
    return _hold_out(labelled_messages(spark, root), _model(spark, root, model_path))


def _report(pairs: DataFrame) -> DataFrame:
    metrics = mt.classification_metrics(pairs)
    return metrics.select(
        "n", "accuracy", "precision", "recall", "f1",
        mt.auc(pairs, "score").alias("auc_prob"), mt.auc(pairs, "y_pred").alias("auc_hard"),
        mt.average_precision(pairs, "y_pred").alias("ap_hard"))


def model_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Hard-prediction metrics and areas of the model on the validation rows."""
    return _report(hold_out_predictions(spark, root, model_path).withColumnRenamed("probability", "score"))


def write_evaluation(messages: DataFrame, fitted: RelevanceModel, path: str) -> str:
    """Write metrics, confusion matrix, ROC and precision-recall points of the validation rows under ``path``."""
    pairs = _hold_out(messages, fitted).withColumnRenamed("probability", "score")
    write_csv(mt.roc_curve(pairs), f"{path}/roc")
    write_csv(mt.pr_curve(pairs), f"{path}/pr")
    write_csv(mt.confusion_matrix(pairs), f"{path}/confusion")
    write_csv(_report(pairs), f"{path}/report")
    return path


@dataclass
class ModelRun:
    """Where a model run wrote the updated table (a folder of tables), the model and its evaluation."""

    version: str
    model: str
    evaluation: str


def run_relevance_model(spark: SparkSession, root: str, out_root: str) -> ModelRun:
    """Train, predict the unlabelled rows, write the updated table, and write the hold-out evaluation."""
    messages = labelled_messages(spark, root)
    fitted = fit_relevance_model(messages)
    version = write_predicted_version(messages, fitted, out_root)
    return ModelRun(version, fitted.save(f"{version}-model"),
                    write_evaluation(messages, fitted, f"{version}-evaluation"))


def relevance_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Full model run into a fresh folder; returns the predictions of the unlabelled rows."""
    run = run_relevance_model(spark, root, scratch_dir(spark, "model-run"))
    return _archive(spark, run.version).filter(F.col("label").isNull()).select(
        "archive_row", "message_id", "username", "label_predicted")


def random_label_baseline_run(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Chance baseline: random labels at the observed rate, written as a table version, and the
    same text model trained and evaluated on them (evaluation written beside it)."""
    filled = fill_random_labels(labelled_messages(spark, root), seed)
    version = write_version(filled, f"{scratch_dir(spark, 'random-baseline')}/messages")
    messages = _archive(spark, version)
    write_evaluation(messages, fit_relevance_model(messages), f"{version}-evaluation")
    return messages.select("archive_row", "label", "filled")


# Expected result as DuckDB SQL over the same tables.
TRAIN_VAL_SPLIT_SQL = (
    f"SELECT archive_row, {_sql.label('label')} AS label, CASE WHEN substr(md5(CAST(archive_row AS VARCHAR) || "
    f"':42'), 1, 2) < '33' THEN 'validation' ELSE 'train' END AS part FROM message_archive "
    f"WHERE {_sql.label('label')} IS NOT NULL")
