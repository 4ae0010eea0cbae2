"""Near-duplicate documents by MinHash bands, sequential Bayesian comparison and exact sets.

1. Each text becomes a set of word shingles, of which only a digest, a signature and band keys are kept.
   Documents with equal sets are one item from here on.
2. Items that share a band key are candidates. Their signatures are compared in batches; after each
   batch, pairs are dropped whose posterior probability of reaching the wanted similarity is below
   ``MISS``. Large candidate groups are dealt into chunks, and first only the most similar pairs that
   hold a chunk together go on.
3. Those pairs are confirmed on the full shingle sets and give connected components.
4. What is still apart within a candidate group is compared with the whole group in the same way, now
   with the full sets at hand, so that every pair that could connect two components is decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.groups import (as_matrix, chunk_of, connected_components, frames, group_runs, shared_groups,
                                  spanning_links, unfinished_pairs)
from chanscope.llm.tables import rows_of, saved, unused_name
from chanscope.sources.tables import read_table

BANDS, BAND_ROWS = 20, 5  # found with probability 0.9996 at a similarity of 0.8
HASHES = 200  # the first of them make the bands
COMPARED = 20  # hashes compared before each decision
MISS = 1e-3  # posterior probability below which a pair is dropped
SHINGLES_AT_ONCE = 8192

_RANDOM = np.random.default_rng(3)
MULTIPLIERS = _RANDOM.integers(1 << 62, dtype=np.uint64, size=HASHES) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` words; of the whole text if it has fewer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    length = min(words, len(found))
    joined = np.full(len(found) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        joined = (joined ^ hashed[k:len(found) - length + 1 + k]) * MIX
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Lowest value of each hash function over the set."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[start:start + SHINGLES_AT_ONCE, None] * MULTIPLIERS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def band_keys(signed: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signed[:BANDS * BAND_ROWS].astype(np.uint64).reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.astype(np.int64)


def fewest_matches(similarity: float) -> dict[int, int]:
    """Matches needed after n compared hashes, so that the posterior probability of at least ``similarity``
    (uniform before) is ``MISS`` or more."""
    grid = (np.arange(4000) + 0.5) / 4000
    needed = {}
    for n in range(COMPARED, HASHES + 1, COMPARED):
        matches = np.arange(n + 1)[:, None]
        weight = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        reaching = weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)
        needed[n] = int(np.argmax(reaching >= MISS))
    return needed


def similar_pairs(signatures: np.ndarray, asks: np.ndarray, needed: dict[int, int]
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, row, matches) of pairs with an asking row that no batch of hashes rules out."""
    asking = np.flatnonzero(asks)
    equal = np.zeros((len(asking), len(signatures)), dtype=np.int16)
    for k in range(COMPARED):
        equal += signatures[asking, k][:, None] == signatures[:, k]
    left, right = np.nonzero(equal >= needed[COMPARED])
    matches = equal[left, right]
    left = asking[left]
    once = (left < right) | ~asks[right]
    left, right, matches = left[once], right[once], matches[once]
    for n in range(COMPARED, HASHES, COMPARED):
        matches = matches + (signatures[left, n:n + COMPARED] == signatures[right, n:n + COMPARED]).sum(axis=1)
        keep = matches >= needed[n + COMPARED]
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right, matches


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest (of the shingle set; null if empty), signature, bands."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            found = []
            for doc_id, text in rows:
                shingles = shingle_set(text, words)
                if len(shingles):
                    values = signature(shingles)
                    found.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                                  values.astype(np.uint8).tobytes(), band_keys(values)))
                else:
                    found.append((doc_id, 0, None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>")


def reaches(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two shingle sets have 100 * intersection >= percent * union."""
    shared = len(np.intersect1d(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), assume_unique=True))
    return 100 * shared >= percent * ((len(x) + len(y)) // 8 - shared)


def likely_links(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs (a, b) of the most similar signatures that hold each group of id, signature together."""
    needed = fewest_matches(percent / 100)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in group_runs(batches, keys):
            signatures, ids = as_matrix(group["signature"], "u1"), group["id"]
            left, right, matches = similar_pairs(signatures, np.ones(len(ids), dtype=bool), needed)
            kept = spanning_links(left, right, matches)
            if len(kept):
                a, b = ids[left[kept]], ids[right[kept]]
                yield {"a": np.minimum(a, b), "b": np.maximum(a, b)}

    return (groups.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "id", "signature")
            .mapInPandas(lambda batches: frames(compared(batches)), "a long, b long").distinct())


def links_between_components(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) that connect components within groups of id, component, asks, signature, shingles.

    Every pair in different components that the signatures leave is confirmed on the full sets here, unless
    links found before it connect the two already.
    """
    needed = fewest_matches(percent / 100)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in group_runs(batches, keys):
            component, sets = group["component"], group["shingles"]
            left, right, matches = similar_pairs(as_matrix(group["signature"], "u1"), group["asks"].astype(bool), needed)
            kept = spanning_links(component[left], component[right], matches,
                                  lambda at: reaches(sets[left[at]], sets[right[at]], percent))
            if len(kept):
                yield {"a": group["id"][left[kept]], "b": group["id"][right[kept]]}

    return (groups.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "id", "component", "asks", "signature", "shingles")
            .mapInPandas(lambda batches: frames(compared(batches)), "a long, b long"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that the full shingle sets confirm."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[reaches(x, y, percent) for x, y in zip(batch["x"], batch["y"])], ["a", "b"]]

    return (
        pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
        .mapInPandas(confirm, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles overlap by ``percent`` % or more.

    Returns for every row doc_id, n_shingles (size of its set), component_id (smallest doc_id that links lead
    to) and kept (whether that is its own). Texts that are null or have no word link with nothing. Rows with the
    same doc_id count as one document in links. Other columns are ignored.
    """
    signed = saved(signed_documents(docs, words), texts=True)
    items = saved(signed.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull()).groupBy("digest")
             .agg(F.min(F.struct("doc_id", "signature", "bands")).alias("first"))
             .select("digest", F.col("first.doc_id").alias("id"), "first.signature", "first.bands"))

    meeting = saved(shared_groups(items.select("id", F.explode("bands").alias("band")), "band"))
    compared = saved(meeting.select("id").distinct())
    signatures = items.join(compared, "id", "left_semi").select("id", "signature")

    @F.pandas_udf("binary")
    def set_bytes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, words).tobytes())

    sets = saved(docs.select(F.col("doc_id").alias("id"), "text").join(compared, "id", "left_semi")
            .select("id", set_bytes("text").alias("shingles")), texts=True)

    chunks = meeting.select("id", "band", chunk_of(F.col("id"), F.col("band"), F.col("members")).alias("chunk"))
    links = saved(confirmed(likely_links(chunks.join(signatures, "id"), ["band", "chunk"], percent), sets, percent), texts=True)
    apart = unfinished_pairs(meeting.select("id", "band"), "band", saved(connected_components(links)))
    links = links.union(saved(links_between_components(apart.join(signatures, "id").join(sets, "id"),
                                                       ["band", "part", "other"], percent), texts=True))
    components = items.select("digest", "id").join(connected_components(links), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(components, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest doc_id; of rows equal in
    doc_id and text one stays.

    Each text counts by itself, also where texts share a doc_id. Those without a doc_id stay only if their group has
    none with one.
    """
    own = unused_name(docs, "row")
    keyed = docs.withColumn(own, F.xxhash64("doc_id", "text"))
    rows = keyed.select(F.col(own).alias("row"), "doc_id", "text")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), words, percent)
    members = saved(groups.select(F.col("doc_id").alias("row"), "component_id")
                    .groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("times"))
                    .join(rows.select("row", "doc_id").distinct(), "row"))
    first = (members.groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")).alias("first"),
                  F.count(F.lit(1)).alias("size"))
             .where("size > 1").select("component_id", F.col("first.row").alias("first")))
    # Only documents that are dropped or occur in several rows need more than a look at their key.
    special = saved(members.join(first, "component_id", "left").withColumn("dropped", F.col("row") != F.col("first"))
                    .where("dropped or times > 1").select(F.col("row").alias(own), "dropped"))
    once = keyed.join(special, own, "left_anti")
    repeated = (keyed.join(special.where("dropped is null or not dropped"), own, "left_semi")
                .dropDuplicates(["doc_id", "text"]))
    return once.union(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the ``documents`` table with 85 % or more of their three-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
