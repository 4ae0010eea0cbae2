"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

Vectors are first turned so that their leading axes are those along which a sample varies most; inner products stay the
same. They are then cut into segments, of which only mean and standard deviation are compared. By the Cauchy-Schwarz
inequality ``length * (mean * mean' + deviation * deviation')`` is at least the segment's part of the inner product, as
it is at most its part of a squared distance. Each level has more segments of a single axis, whose part is exact, before
the few long ones. Pairs that can't reach the best scores found so far are ruled out; only the others are scored exactly.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one unit of
work, so no side has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.groups import as_matrix, frames, group_runs
from chanscope.llm.tables import saved
from chanscope.llm.vector_duplicates import comparable
from chanscope.sources.tables import read_table

TOP = 10
LEVELS = 1024  # steps of a unit that components are rounded down to
EVERY = 100  # rows whose id is a multiple of this are queries
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 32768
AT_ONCE = 64  # queries scored at once
SINGLE_AXES = (0.25, 0.5, 0.7, 0.85)  # share of the axes that are segments of their own, level by level
LONG_SEGMENTS = 4  # for the other axes
SAMPLE = 10_000  # vectors, on average, from which the axes are taken
LARGEST = 1e300  # components from which on a vector takes no part
LONGS = np.iinfo(np.int64)
LARGEST_EXACT = 2.0 ** 53  # doubles hold whole numbers up to here


def principal_axes(sample: np.ndarray, dimensions: int) -> np.ndarray:
    """Directions in columns, those along which the sampled vectors are longest first."""
    vectors = np.zeros((len(sample), dimensions))
    for row, vector in zip(vectors, sample):
        row[:len(vector)] = vector
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)  # none counts more for its size
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def segment_statistics(vectors: np.ndarray, singles: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that their inner product is the bound. Of the first ``singles``
    axes, each is a segment, without a deviation."""
    long = [part for part in np.array_split(vectors[:, singles:], LONG_SEGMENTS, axis=1) if part.shape[1]]
    scaled = [statistic(part, axis=1, keepdims=True) * np.sqrt(part.shape[1]) for part in long for statistic in (np.mean, np.std)]
    return np.concatenate([vectors[:, :singles], *scaled], axis=1)


def exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in Python's integers where doubles would round."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < LARGEST_EXACT:
        return queries @ candidates.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    return whole(queries) @ whole(candidates).T


def best_of(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores, ties to the smaller id."""
    if len(scores) > top:
        within = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], -scores[within]))][:top]


def search_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, axes: np.ndarray,
                 top: int = TOP) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query position, candidate ids, scores) of the best candidates other than the query itself."""
    levels = sorted({int(share * len(axes)) for share in SINGLE_AXES})
    with np.errstate(over="ignore", invalid="ignore"):  # bounds of huge vectors may overflow; they rule nothing out
        turned = candidates @ axes
        statistics = [segment_statistics(turned, singles) for singles in levels]
        lengths = np.linalg.norm(candidates, axis=1)
        for start in range(0, len(queries), AT_ONCE):
            asked, own = queries[start:start + AT_ONCE], query_ids[start:start + AT_ONCE]
            possible = own[:, None] != ids
            if len(ids) > top + 1:
                rounding = 1e-9 * np.outer(np.linalg.norm(asked, axis=1), lengths) + 1e-3  # never rules out a tie
                reached = np.full(len(asked), -np.inf)
                for singles, of_candidates in zip(levels, statistics):
                    left = np.flatnonzero(possible.any(axis=0))
                    if len(left) <= top + 1:
                        break
                    of_asked, of_left = segment_statistics(asked @ axes, singles), of_candidates[left]
                    # The most promising by their exact part; their scores are what others have to reach.
                    hopeful = np.argpartition(-(of_asked[:, :singles] @ of_left[:, :singles].T), top, axis=1)[:, :top + 1]
                    scores = np.stack([exact_scores(asked[k:k + 1], candidates[left[few]])[0] for k, few in enumerate(hopeful)])
                    scores = np.where(ids[left[hopeful]] == own[:, None], -np.inf, scores.astype(float))
                    reached = np.fmax(reached, np.sort(scores, axis=1)[:, -top])
                    possible[:, left] &= ~(of_asked @ of_left.T + rounding[:, left] < reached[:, None])
            for k, row in enumerate(possible):
                left = np.flatnonzero(row)
                scores = exact_scores(asked[k:k + 1], candidates[left])[0]
                best = best_of(scores, ids[left], top)
                yield start + k, ids[left[best]], scores[best]


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """id, digest, vector: components rounded down to steps of 1/1024 as bytes; missing ones are 0."""
    def rounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.zeros((len(batch), dimensions))
            for row, vector in zip(whole, batch["vector"]):
                row[:len(vector)] = vector
            np.floor(whole * LEVELS, out=whole)
            yield pd.DataFrame({"id": batch["id"], "digest": batch["digest"], "vector": [w.tobytes() for w in whole]})

    return vectors.mapInPandas(rounded, "id long, digest long, vector binary")


def top_matches(vectors: DataFrame, top: int = TOP, every: int = EVERY) -> DataFrame:
    """The ``top`` rows with the highest inner product for every vec_id divisible by ``every``.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and rows with the query's own
    id are no candidates. Null vectors, null ids and vectors that hold a null, a non-finite number or one of 1e300 or more
    take no part. A score outside of the range of a long counts as the nearest long.
    Repeated rows are candidates of their own, but one query. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        comparable(F.col("vector")) & F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < LARGEST)).withColumn("digest", F.xxhash64("vector"))
    rows, longest = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    dimensions = max(longest or 1, 1)
    candidates = saved(whole_vectors(usable, dimensions))
    place = F.xxhash64("digest") / F.lit(2.0 ** 64) + 0.5  # from 0 to 1
    axes = principal_axes([r["vector"] for r in usable.where(place * rows <= SAMPLE).select("vector").collect()], dimensions)
    queries = candidates.where(F.col("id") % every == 0).dropDuplicates(["id", "digest"])

    candidate_blocks = max(-(-rows // CANDIDATE_BLOCK), 4 * spark.sparkContext.defaultParallelism)
    query_blocks = max(-(-queries.count() // QUERY_BLOCK), 1)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", "digest"), F.lit(n)).cast("int")
    blocks = (
        candidates.select("*", F.lit(False).alias("asks"), dealt(candidate_blocks).alias("left"),
                          each(query_blocks).alias("right"))
        .unionByName(queries.select("*", F.lit(True).alias("asks"), dealt(query_blocks).alias("right"),
                                    each(candidate_blocks).alias("left")))
    )
    keys = ["left", "right"]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for block in group_runs(batches, keys):
            asks = block["asks"].astype(bool)
            if asks.all() or not asks.any():
                continue
            numbers = as_matrix(block["vector"], "f8")
            for k, ids, scores in search_block(numbers[asks], block["id"][asks], numbers[~asks], block["id"][~asks],
                                                   axes, top):
                query = np.full(len(ids), np.flatnonzero(asks)[k])
                yield {"query_id": block["id"][query], "digest": block["digest"][query], "vec_id": ids,
                       "score": np.array([min(max(int(x), LONGS.min), LONGS.max) for x in scores], dtype=np.int64)}

    best = Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "vec_id")
    return (
        blocks.repartition(*keys).sortWithinPartitions(*keys)
        .mapInPandas(lambda batches: frames(searched(batches)), "query_id long, digest long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best matches among all rows of the ``embeddings`` table for every hundredth id."""
    return top_matches(read_table(spark, tables_dir, "embeddings"))
