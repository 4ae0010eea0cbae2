"""Packs tokenized documents into fixed-length training sequences by length patterns.

1. Every document is tokenized once; its pieces (document, start, length) are written to the
   shared checkpoint folder. Only they travel further, never the texts.
2. The histogram of piece lengths has at most ``capacity`` rows, whatever the number of documents.
   From it the repeat count of every pattern of up to three lengths that fills a sequence exactly
   is fitted by non-negative least squares and rounded; what the patterns leave over is packed
   best fit, longest first, again on counts of lengths.
3. The plan is a list of runs "the next n pieces of this length take this place of n consecutive
   sequences". Pieces are ranked by length across the cluster and look up their run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.tables import saved
from chanscope.llm.token_pieces import SEQUENCE_TOKENS, tokenized_pieces
from chanscope.operators.ranking import with_global_rank
from chanscope.sources.tables import read_table

FIT_STEPS = 300

Pattern = tuple[int, ...]


def exact_patterns(capacity: int) -> np.ndarray:
    """All (a >= b >= c), b and c possibly 0, with a + b + c = capacity."""
    a, b = np.meshgrid(np.arange(1, capacity + 1), np.arange(capacity + 1), indexing="ij")
    c = capacity - a - b
    keep = (b <= a) & (c <= b) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - histogram|^2, by multiplicative updates.

    Column p of A counts how often pattern p uses each length; it is never built.
    """
    target = histogram.astype(float)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], weights=x, minlength=len(histogram)) for k in range(3))
        total[0] = 0
        return total

    def score(y: np.ndarray) -> np.ndarray:
        return y[patterns[:, 0]] + y[patterns[:, 1]] + y[patterns[:, 2]]

    wanted = score(target)
    x = wanted / max(wanted.sum(), 1e-12) * target.sum()
    for _ in range(steps):
        x *= wanted / np.maximum(score(used(x)), 1e-12)
    return x


def rounded_patterns(histogram: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Fitted patterns with whole repeat counts that the histogram can serve; lowers ``histogram`` by them."""
    patterns = exact_patterns(capacity)
    fitted = fit_repeats(histogram, patterns)
    # Rounding the running total keeps the number of sequences although most counts are below one.
    repeats = np.diff(np.floor(np.cumsum(fitted) + 0.5), prepend=0).astype(np.int64)
    chosen = []
    for p in np.flatnonzero(repeats)[np.argsort(-repeats[repeats > 0], kind="stable")]:
        pattern = tuple(int(length) for length in patterns[p] if length)
        count = min(int(repeats[p]), *(int(histogram[length]) // pattern.count(length) for length in pattern))
        if count:
            chosen.append((pattern, count))
            for length in pattern:
                histogram[length] -= count
    return chosen


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, on counts: equal sequences are kept as one (pattern, count)."""
    free: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            space = next((s for s in range(length, capacity) if free[s]), capacity)
            pattern, count = free[space].pop() if space < capacity else ((), left)
            each = min(space // length, left)
            filled = min(count, left // each)
            if count > filled and space < capacity:
                free[space].append((pattern, count - filled))
            free[space - each * length].append((pattern + (length,) * each, filled))
            left -= filled * each
    return [entry for entries in free for entry in entries]


def plan_sequences(histogram: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """(lengths of a sequence, number of such sequences) for all pieces; ``histogram[n]`` counts length n."""
    left = histogram.astype(np.int64).copy()
    return rounded_patterns(left, capacity) + best_fit(left, capacity)


def runs_of(plan: list[tuple[Pattern, int]], histogram: np.ndarray) -> np.ndarray:
    """Rows (first rank, first sequence, offset), by rank: where pieces ranked by length go."""
    following = np.concatenate([[0], np.cumsum(histogram)[:-1]]).astype(np.int64)  # next free rank of each length
    runs, sequence = [], 0
    for pattern, count in plan:
        offset = 0
        for length in pattern:
            runs.append((following[length], sequence, offset))
            following[length] += count
            offset += length
        sequence += count
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``capacity``.

    Each sequence is filled from offset 0 without gaps. Rows with equal values are placed one by one.
    """
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    ranked = with_global_rank(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "_rank")
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    runs = runs_of(plan_sequences(histogram, capacity), histogram)

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        at = rank.to_numpy() - 1
        run = runs[np.searchsorted(runs[:, 0], at, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + at - run[:, 0], "offset": run[:, 2]})

    return ranked.withColumn("_place", place("_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, ranks_path: str | None = None) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens: one row per document piece with its place.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents longer than a
    sequence are cut. No documents give no rows; other columns of ``docs`` are ignored.
    """
    return pack_pieces(saved(tokenized_pieces(docs, capacity, ranks_path), texts=True), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table, packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
