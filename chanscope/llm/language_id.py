"""Language of whole texts by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of two, three and four bytes slide over a window,
each keeps its highest value, and a softmax over those values gives the probability of every
language. A document gets the mean over its windows, weighted by their letters.

The network is trained with numpy on the driver, on a sample of labelled documents whose size is
bounded by ``PER_LANGUAGE``. Applying it is a map over documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.sources.tables import read_table

PER_LANGUAGE = 2000  # labelled documents per language that training reads, one passage of each
DRAWN = 4  # times as many documents are drawn before the final choice, so that it is never short
WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)  # bytes that a filter sees
FILTERS = 16  # of each width
EPOCHS = 12
BATCH = 64
LEARNING_RATE = 0.01
WINDOWS_AT_ONCE = 64
UNDETERMINED = "und"

# Letters in lower case and all bytes of non-ASCII characters count; everything else is a space.
BYTE_CLASSES = np.full(256, 32, dtype=np.uint8)
BYTE_CLASSES[128:] = np.arange(128, 256)
BYTE_CLASSES[97:123] = BYTE_CLASSES[65:91] = np.arange(97, 123)


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` byte classes, the last one filled up with spaces."""
    data = BYTE_CLASSES[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    return np.pad(data, (0, -len(data) % WINDOW), constant_values=32).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds, for byte class b at place j of a filter of width w, its share of the sum."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, FILTERS)
    weights: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        size = len(WIDTHS) * FILTERS
        return cls(languages,
                   {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                   rng.normal(0, 0.1, (size, len(languages))).astype(np.float32),
                   np.zeros(len(languages), dtype=np.float32))

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest value of each filter in each window, cut off at 0, and where it was found."""
        highest, places = [], []
        for width, table in self.filters.items():
            last = windows.shape[1] - width + 1
            values = np.take(table[0], windows[:, :last], axis=0)
            for j in range(1, width):
                values += np.take(table[j], windows[:, j:last + j], axis=0)
            places.append(values.argmax(axis=1))
            highest.append(np.take_along_axis(values, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(highest, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows) @ self.weights + self.bias)

    @cached_property
    def pairs(self) -> dict[int, list[np.ndarray]]:
        """Filters as tables over two neighbouring bytes (and one over the last byte of an odd width)."""
        return {width: [(table[j][:, None] + table[j + 1][None, :]).reshape(65536, FILTERS)
                        if j + 1 < width else table[j] for j in range(0, width, 2)]
                for width, table in self.filters.items()}

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """As ``features``, without the places."""
        two = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        highest = []
        for width, tables in self.pairs.items():
            last = windows.shape[1] - width + 1
            values = np.take(tables[0], two[:, :last], axis=0)
            for k, table in enumerate(tables[1:], 1):
                values += np.take(table, (two if 2 * k + 1 < width else windows)[:, 2 * k:last + 2 * k], axis=0)
            highest.append(values.max(axis=1))
        return np.maximum(np.concatenate(highest, axis=1), 0)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, in the order of ``parameters``."""
        features, places = self.features(windows)
        error = softmax(features @ self.weights + self.bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (features > 0)
        rows, found = np.arange(len(labels))[:, None], []
        for k, (width, table) in enumerate(self.filters.items()):
            gradient = np.zeros_like(table)
            for j in range(width):
                np.add.at(gradient[j], (windows[rows, places[k] + j], np.arange(FILTERS)[None, :]),
                          back[:, k * FILTERS:(k + 1) * FILTERS])
            found.append(gradient)
        return [*found, features.T @ error, error.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters.values(), self.weights, self.bias]


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 5) -> ByteNetwork | None:
    """Fit the network with Adam. In every pass each text is cut at a random length, so that short texts
    are learnt too. Returns None without labelled texts."""
    if not texts:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    windows = np.stack([windows_of(text or " ")[0] for text in texts])
    network = ByteNetwork.initial(languages, rng)
    means = [np.zeros_like(p) for p in network.parameters]
    squares = [np.zeros_like(p) for p in network.parameters]
    step = 0
    for _ in range(EPOCHS):
        kept = (WINDOW * rng.random(len(texts)) ** 1.5).astype(int).clip(12)
        seen = np.where(np.arange(WINDOW) < kept[:, None], windows, np.uint8(32))
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
            step += 1
            for p, g, m, s in zip(network.parameters, network.gradients(seen[batch], target[batch]), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def predict(network: ByteNetwork | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and its probability for each whole text; ``und`` and 0 where there is no letter."""
    languages = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    known = [i for i, text in enumerate(texts) if network and text and any(map(str.isalpha, text))]
    start = 0
    while start < len(known):
        batch, size = [], 0
        while start < len(known) and size < WINDOWS_AT_ONCE:
            batch.append((known[start], windows_of(texts[known[start]])))
            size += len(batch[-1][1])
            start += 1
        windows = np.concatenate([w for _, w in batch])
        found = np.concatenate([network.probabilities(windows[i:i + WINDOWS_AT_ONCE])
                                for i in range(0, len(windows), WINDOWS_AT_ONCE)])
        found *= (windows != 32).sum(axis=1, keepdims=True)
        first = np.cumsum([0] + [len(w) for _, w in batch[:-1]])
        mean = np.add.reduceat(found, first, axis=0)
        mean /= mean.sum(axis=1, keepdims=True)
        for (i, _), row in zip(batch, mean):
            languages[i], scores[i] = network.languages[int(row.argmax())], min(float(row.max()), 1.0)
    return languages, scores


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a hash of its id; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_passages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """text, lang: a passage of one window from up to ``per_language`` documents of every language.

    These are the documents with the lowest hashes of their ids. A share of the hashes that fits the size of the
    language is cut off first, so that the final choice ranks few rows, however many have the language.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna().where(~held_out(F.col("doc_id")))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))  # as many rows as the network has outputs
    place = (F.xxhash64("doc_id") / F.lit(2.0 ** 64)) + 0.5  # from 0 to 1
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    return (
        labelled.join(F.broadcast(sizes), "lang").where(place * F.col("_size") <= DRAWN * per_language)
        .select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
        .withColumn("_chosen", F.row_number().over(chosen)).where(F.col("_chosen") <= per_language)
        .select("text", "lang")
    )


def train_on(docs: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork | None:
    """Train on labelled documents that are not held out."""
    rows = sorted(labelled_passages(docs, per_language).toLocalIterator())  # in a fixed order
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add lang_pred and score to every row, from its text alone.

    Texts that are null or have no letter get ``und`` and score 0, as does everything when there was
    nothing to learn from. Existing columns of those names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(network, texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, language("text").alias("_language")).select(
        *kept, "_language.lang_pred", "_language.score")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(texts, train_on(docs)).select("doc_id", "held_out", "lang_pred", "score")
