"""Relevance model: TF-IDF features and an L2 logistic regression (MLlib).

Features are fitted on all stored rows (labelled or not): the vocabulary and
idf come from the long-form TF-IDF job, and the per-row vectors are built by
MLlib stages from that fixed vocabulary, so both forms agree. The model
minimises 0.5*|w|^2 + sum of log-losses (C = 1, intercept unpenalised), which
is MLlib's objective with regParam = 1/n_train and no standardisation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.text import clean_text, split_tokens
from chanscope.operators import textfeatures as tx
from chanscope.session import scratch_dir

SPLIT_SALT = ":42"
VALIDATION_BELOW = "33"   # first two hex digits of the md5 below this: about 20 % validation
MAX_ITERATIONS = 1000
TOLERANCE = 1e-10
ROWS_PER_PARTITION = 100_000


def split_part(id_col: str = "archive_row") -> Column:
    """'validation' or 'train' from the md5 of the row id, independent of partitioning."""
    digest = F.substring(F.md5(F.concat(F.col(id_col).cast("string"), F.lit(SPLIT_SALT))), 1, 2)
    return F.when(digest < VALIDATION_BELOW, F.lit("validation")).otherwise(F.lit("train"))


@dataclass
class TextFeatures:
    """Fitted feature stages: vocabulary terms (by rank) and their idf values."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(cls, docs: DataFrame, id_col: str = "archive_row", text_col: str = "message_text",
            size: int = tx.VOCABULARY_SIZE) -> TextFeatures:
        tf = tx.term_frequencies(docs, id_col, text_col)
        n = docs.agg(F.count(F.lit(1))).scalar()
        idf = F.log((F.lit(1.0) + n) / (F.col("docs") + 1.0)) + 1.0
        # The vocabulary is at most ``size`` rows: the model's parameters.
        vocab = tx.vocabulary(tf, size).select("rank", "term", idf.alias("idf")).orderBy("rank").collect()
        return cls([r["term"] for r in vocab], [float(r["idf"]) for r in vocab])

    def pipeline(self) -> PipelineModel:
        counts = CountVectorizerModel.from_vocabulary(self.terms, inputCol="_terms", outputCol="_tf")
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_w")
        return PipelineModel(stages=[counts, scaled, Normalizer(p=2.0, inputCol="_w", outputCol="features")])

    def transform(self, docs: DataFrame, text_col: str = "message_text") -> DataFrame:
        terms = F.filter(split_tokens(clean_text(text_col)), lambda t: F.length(t) >= tx.MIN_TERM_LENGTH)
        out = self.pipeline().transform(docs.withColumn("_terms", terms))
        return out.drop("_terms", "_tf", "_w")


def train(features: DataFrame, label_col: str = "label", max_iter: int = MAX_ITERATIONS,
          tol: float = TOLERANCE) -> LogisticRegressionModel:
    """Fit the logistic regression on labelled feature rows (label 0/1).

    Every optimiser step is one Spark job over the training rows, so the rows
    are cached for the duration of the fit and then read in partitions of about
    ``ROWS_PER_PARTITION`` rows (many tiny partitions make every step slow).

    A fitted model keeps its training summary and with it the session, which
    cannot always be sent to tasks. The model is saved and loaded again without it.
    """
    rows = features.select(F.col(label_col).cast("double").alias("label"), "features").cache()
    n = rows.count()
    try:
        lr = LogisticRegression(maxIter=max_iter, tol=tol, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                standardization=False, fitIntercept=True, featuresCol="features",
                                labelCol="label")
        fitted = lr.fit(rows.coalesce(max(1, math.ceil(n / ROWS_PER_PARTITION))))
        path = scratch_dir(rows.sparkSession, "regression")
        fitted.save(path)
        return LogisticRegressionModel.load(path)
    finally:
        rows.unpersist()


def predict(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Probability of relevance and the hard prediction (probability > 0.5)."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability", prob).withColumn(
        "label_predicted", (F.col("probability") > 0.5).cast("int")) \
        .drop("rawPrediction", "prediction", "features")


@dataclass
class RelevanceModel:
    """The fitted regression with the text features it was fitted on."""

    features: TextFeatures
    regression: LogisticRegressionModel

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``probability`` and ``label_predicted`` from their ``message_text``."""
        return predict(self.regression, self.features.transform(docs))

    def save(self, path: str) -> str:
        PipelineModel(stages=[*self.features.pipeline().stages, self.regression]).write().save(path)
        return path

    @classmethod
    def load(cls, path: str) -> RelevanceModel:
        counts, scaled, _, regression = PipelineModel.load(path).stages
        return cls(TextFeatures(list(counts.vocabulary), [float(x) for x in scaled.getScalingVec()]), regression)
