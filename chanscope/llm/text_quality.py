"""Scores the quality of whole texts, learnt from trusted good documents and unlabelled ones.

No bad document is ever shown. The unlabelled documents hold good and bad ones alike; with the share of good ones among
them (the class prior), the loss on bad documents follows from the losses on unlabelled and on good ones. That estimate
can fall below 0 once a network knows the training texts too well; then it is raised again instead of lowered further
(non-negative unbiased risk).

The class prior is estimated first: among texts that a plain classifier finds most like the good ones, unlabelled
documents are as frequent as good ones times the prior.

A text is described by some shares of its characters and words, all taken over the whole text. Training reads samples
bounded by ``PER_KIND``; scoring is a map over documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.language_id import held_out
from chanscope.sources.tables import read_table

PER_KIND = 20_000  # good and unlabelled documents that training reads, on average over all choices
UNITS = 16  # of the hidden layer
EPOCHS = 60
BATCH = 256
LEARNING_RATE = 0.01
DECAY = 1e-3
LEAST_SCORE = 0.7  # from which a document counts as good

KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
         "blanks": b" \t", "lines": b"\n\r\x0b\x0c", "sentence": b".,;:?'\"-()", "shouts": b"!", "signs": b"#$%&*+/<=>@[\\]^_`{|}~"}
KIND_OF_BYTE = np.full(256, len(KINDS))  # other bytes belong to characters outside of ASCII
for _number, _bytes in enumerate(KINDS.values()):
    KIND_OF_BYTE[list(_bytes)] = _number
FEATURES = len(KINDS) + 5


def features(text: str | None) -> np.ndarray:
    """Square roots of shares: characters by kind, words that repeat the word before, distinct words, words without a
    letter or digit; and the mean length of words. All 0 without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(FEATURES)
    kinds = np.bincount(KIND_OF_BYTE[np.frombuffer(data, dtype=np.uint8)], minlength=len(KINDS) + 1) / len(data)
    distinct = set(words)
    repeated = sum(map(eq, words, words[1:])) / len(words)
    variety = np.log1p(len(distinct)) / np.log1p(len(words))  # falls slowly with the length of normal prose
    bare = sum(not any(word.translate(None, KINDS["signs"] + KINDS["sentence"] + b"!")) for word in distinct) / len(distinct)
    return np.sqrt([*kinds, repeated, variety, bare, len(data) / len(words) / 100])


@dataclass
class QualityNetwork:
    """One hidden layer over standardised features; ``prior`` is the estimated share of good documents."""

    mean: np.ndarray
    spread: np.ndarray
    parameters: list[np.ndarray]
    prior: float

    def standard(self, found: np.ndarray) -> np.ndarray:
        return np.clip((found - self.mean) / self.spread, -5, 5)

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Probability of being good."""
        return sigmoid(forward(self.parameters, self.standard(found))[1])


def sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def forward(parameters: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden, shift, out, bias = parameters
    active = np.tanh(rows @ hidden + shift)
    return active, active @ out + bias[0]


def gradient(parameters: list[np.ndarray], rows: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
    """Gradient of a loss whose derivative by the output of each row is ``slope``."""
    active, _ = forward(parameters, rows)
    back = slope[:, None] * parameters[2] * (1 - active ** 2)
    return [rows.T @ back, back.sum(axis=0), active.T @ slope, np.array([slope.sum()])]


def batches(rows: int, count: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Row numbers in ``count`` random batches; all rows in each batch where they are few."""
    return np.array_split(rng.permutation(rows), count) if rows >= 2 * count else [np.arange(rows)] * count


def fit(good: np.ndarray, unlabelled: np.ndarray, slopes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator) -> list[np.ndarray]:
    """Train with Adam on batches of both kinds; ``slopes`` gives the loss's derivatives from the outputs of a batch."""
    parameters = [rng.normal(0, 0.3, (good.shape[1], UNITS)), np.zeros(UNITS), rng.normal(0, 0.3, UNITS), np.zeros(1)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        count = max(1, max(len(good), len(unlabelled)) // BATCH)
        for some, others in zip(batches(len(good), count, rng), batches(len(unlabelled), count, rng)):
            step += 1
            found = slopes(forward(parameters, good[some])[1], forward(parameters, unlabelled[others])[1])
            gradients = [a + b for a, b in zip(gradient(parameters, good[some], found[0]),
                                               gradient(parameters, unlabelled[others], found[1]))]
            rate = LEARNING_RATE * (1 - epoch / EPOCHS)
            for p, g, m, s in zip(parameters, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8) + DECAY * p)
    return parameters


def separating(good: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the plain cross entropy between good and unlabelled documents."""
    return -sigmoid(-good) / len(good), sigmoid(unlabelled) / len(unlabelled)


def non_negative_risk(prior: float) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Slopes of the risk of taking good for bad and bad for good, with the latter kept from falling below 0."""
    def slopes(good: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bad = np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, good).mean()
        of_good, of_unlabelled = -prior * sigmoid(good) / len(good), sigmoid(unlabelled) / len(unlabelled)
        if bad < 0:
            return -of_good, -of_unlabelled
        return of_good - prior * sigmoid(-good) / len(good), of_unlabelled
    return slopes


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled ones, from scores of documents not trained on.

    For the texts above any score, it is at most their share of the unlabelled over their share of the good documents.
    The score is chosen where this bound, with its sampling error, is lowest.
    """
    levels = np.unique(good)
    of_good = 1 - np.searchsorted(np.sort(good), levels) / len(good)
    of_unlabelled = 1 - np.searchsorted(np.sort(unlabelled), levels) / len(unlabelled)
    error = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((of_unlabelled + error) / of_good)
    return float(np.clip(of_unlabelled[best] / of_good[best], 0.01, 0.99))


def train(good: np.ndarray, unlabelled: np.ndarray, seed: int = 11) -> QualityNetwork | None:
    """Fit the network to the features of both samples. None if one of them has fewer than two documents."""
    if min(len(good), len(unlabelled)) < 2:
        return None
    rng = np.random.default_rng(seed)
    network = QualityNetwork(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, [], 0.5)
    good, unlabelled = network.standard(good), network.standard(unlabelled)
    halves = fit(good[::2], unlabelled[::2], separating, rng)
    network.prior = estimated_prior(forward(halves, good[1::2])[1], forward(halves, unlabelled[1::2])[1])
    network.parameters = fit(good, unlabelled, non_negative_risk(network.prior), rng)
    return network


def training_ids(docs: DataFrame, labels: DataFrame, per_kind: int) -> DataFrame:
    """doc_id, good: about ``per_kind`` good documents and as many unlabelled ones, those with the lowest hashes.

    Held-out documents and those without an id take no part. Documents labelled as bad aren't used.
    """
    ids = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    kinds = ids.join(known, "doc_id", "left").where("good is null or good").select(
        "doc_id", F.coalesce("good", F.lit(False)).alias("good"))
    sizes = kinds.groupBy("good").agg(F.count(F.lit(1)).alias("size"))  # two rows
    place = F.xxhash64("doc_id", F.lit(7)) / F.lit(2.0 ** 64) + 0.5  # from 0 to 1
    return kinds.join(F.broadcast(sizes), "good").where(place * F.col("size") <= per_kind).select("doc_id", "good")


def train_on(docs: DataFrame, labels: DataFrame, per_kind: int = PER_KIND) -> QualityNetwork | None:
    """Train on documents that are not held out, of which ``labels`` (doc_id, quality) marks some as good with 1."""
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text).tolist())

    chosen = F.broadcast(training_ids(docs, labels, per_kind))  # at most some 2 * per_kind ids
    rows = sorted(docs.select("doc_id", "text").join(chosen, "doc_id").select("good", described("text").alias("found"))
                  .toLocalIterator())
    good, unlabelled = (np.array([r["found"] for r in rows if r["good"] == kind]).reshape(-1, FEATURES)
                        for kind in (True, False))
    return train(good, unlabelled)


def scores_of(network: QualityNetwork | None, texts: Iterable[str | None]) -> np.ndarray:
    found = np.array([features(text) for text in texts]).reshape(-1, FEATURES)
    return network.scores(found) if network else np.full(len(found), 0.5)


def with_quality(docs: DataFrame, network: QualityNetwork | None) -> DataFrame:
    """Add quality_score, from 0 to 1, to every row, from its text alone.

    Null counts as an empty text, and all texts without words get the same score. Where there was nothing to learn from,
    all texts get 0.5. An existing column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores_of(network, texts))

    return docs.withColumn("quality_score", score("text"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = train_on(docs, read_table(spark, tables_dir, "labels"))
    return with_quality(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LEAST_SCORE).cast("int").alias("predicted"))
