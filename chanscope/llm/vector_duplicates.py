"""Near-duplicate vectors by lattice hashing and exact cosines.

1. Equal vectors are one item with a count.
2. Every item is projected at random into 8 dimensions, several times over, and decoded to the nearest
   point of the E8 lattice, its cell. It also looks into the neighbouring cells that it lies closest to.
3. Items that meet in a cell are compared by cosine; links that hold parts of a cell together give the
   connected components.
4. Within a component, chunks of items are compared with each other, and only the number of links of
   each item leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.groups import (CHUNK, as_matrix, chunk_of, connected_components, frames, group_runs,
                                  shared_groups, spanning_links, unfinished_pairs)
from chanscope.llm.tables import saved
from chanscope.sources.tables import read_table

LEAST_COSINE = 0.95
TABLES = 5
PROBES = 4  # neighbouring cells looked into, per table
SCALE = 1.0  # lattice units per unit of distance: larger cells for smaller values
SEED = 11


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or all of +-1/2 with an even number of minuses."""
    pairs = [[s if k == i else t if k == j else 0.0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s in (1.0, -1.0) for t in (1.0, -1.0)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array([*pairs, *map(list, halves)])


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum: where the sum is odd, the worst rounding is turned."""
    near = np.rint(points)
    error = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """E8 is the whole-number points with even sum, and the same moved by one half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells_of(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """(items, tables * (1 + probes)) cell numbers; in each table the own cell comes first."""
    rng = np.random.default_rng(SEED)
    neighbours = lattice_neighbours()
    found = []
    for _ in range(tables):
        points = units @ rng.normal(0, scale, (units.shape[1], 8))
        own = nearest_lattice_point(points)
        toward = np.argsort(-((points - own) @ neighbours.T), axis=1, kind="stable")[:, :probes]
        cells = np.concatenate([own[:, None], own[:, None] + neighbours[toward]], axis=1)
        mixed = np.rint(2 * cells).astype(np.int64) @ rng.integers(1 << 40, 1 << 62, 8)  # wraps around
        found.append(mixed ^ rng.integers(1 << 62))
    return np.concatenate(found, axis=1)


def comparable(vector: Column) -> Column:
    """Whether a vector has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def with_cells(items: DataFrame, dimensions: int) -> DataFrame:
    """id, copies, unit (float64 bytes), cells; shorter vectors are filled up with zeros."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            units = np.zeros((len(batch), dimensions))
            for row, vector in zip(units, batch["vector"]):
                row[:len(vector)] = vector
            units /= np.abs(units).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "unit": [u.tobytes() for u in units],
                                "cells": list(cells_of(units))})

    return items.mapInPandas(hashed, "id long, copies long, unit binary, cells array<long>")


def links_within(groups: DataFrame, keys: list[str], least: float) -> DataFrame:
    """Links (a, b) that connect what cosines of at least ``least`` connect within each group of
    id, unit, asks. Only pairs with an asking item count."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in group_runs(batches, keys):
            units = as_matrix(group["unit"], "f8")
            asks = np.flatnonzero(group["asks"])
            row, column = np.nonzero(units[asks] @ units.T >= least)
            a, b = group["id"][asks[row]], group["id"][column]
            kept = spanning_links(a, b, np.zeros(len(a)))
            if len(kept):
                yield {"a": a[kept], "b": b[kept]}

    return groups.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "id", "unit", "asks").mapInPandas(
        lambda batches: frames(linked(batches)), "a long, b long")


def links_per_item(items: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """id, links: copies of other vectors with a cosine of at least ``least`` in the same component."""
    placed = items.join(components, "id")
    sizes = components.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("_chunks"))
    own = F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int")
    dealt = placed.join(sizes, "component").select(
        "id", "copies", "unit", "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_with")
    ).withColumn("low", F.least("own", "_with")).withColumn("high", F.greatest("own", "_with"))
    keys = ["component", "low", "high"]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for group in group_runs(batches, keys):
            units, copies, own = as_matrix(group["unit"], "f8"), group["copies"], group["own"]
            near = units @ units.T >= least
            if group["low"][0] != group["high"][0]:
                near &= own[:, None] != own  # pairs within a chunk are counted where it meets itself
            else:
                np.fill_diagonal(near, False)
            yield {"id": group["id"], "links": near @ copies}

    return (
        dealt.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "own", "id", "copies", "unit")
        .mapInPandas(lambda batches: frames(counted(batches)), "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors (vec_id, embedding) with a cosine of at least ``least``.

    Returns for every row vec_id, n_links (other rows linked directly), component_id (smallest vec_id that
    links lead to) and kept (whether that is its own). Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing, not even with their equals. Repeated rows are linked. Other columns
    are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = comparable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    items = saved(rows.where(usable).groupBy("vector")
             .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    dimensions = items.agg(F.max(F.size("vector"))).first()[0] or 1
    hashed = saved(with_cells(items, dimensions))
    units = hashed.select("id", "unit")

    meeting = saved(shared_groups(hashed.select("id", F.explode(F.array_distinct("cells")).alias("cell")), "cell"))
    first = meeting.select("id", "cell", chunk_of(F.col("id"), F.col("cell"), F.col("members")).alias("chunk"),
                           F.lit(True).alias("asks"))
    links = saved(links_within(first.join(units, "id"), ["cell", "chunk"], least))
    large = meeting.where(F.col("members") > CHUNK).select("id", "cell")
    open_pairs = unfinished_pairs(large, "cell", connected_components(links)).join(units, "id")
    more = links_within(open_pairs, ["cell", "part", "other"], least)
    components = saved(connected_components(links.union(more)))

    found = (
        items.join(components, "id", "left")
        .join(links_per_item(hashed.select("id", "copies", "unit"), components, least), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    key = F.when(usable, F.col("vector"))
    return (
        rows.select("vec_id", key.alias("vector")).join(found, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links of all rows of the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
