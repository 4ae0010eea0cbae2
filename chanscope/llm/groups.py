"""Helpers for similar items: candidate groups of any size, and connected components of links.

A candidate group may hold a large part of all items. It is dealt into chunks of bounded size, and only
links that join parts of a group are reported, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import saved

CHUNK = 512  # items that a task compares with each other at once


def group_runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each group, from rows sorted by ``keys``; a group may span batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        new = np.zeros(len(batch), dtype=bool)
        new[0] = True
        for key in keys:
            new[1:] |= columns[key][1:] != columns[key][:-1]
        starts = np.flatnonzero(new)
        for start, end in zip(starts[:-1], starts[1:]):
            yield {name: values[start:end] for name, values in columns.items()}
        rest = batch.iloc[starts[-1]:]
    if rest is not None:
        yield {name: rest[name].to_numpy() for name in rest.columns}


def frames(parts: Iterator[dict[str, np.ndarray]], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Small results joined to frames of about ``rows`` rows, as each frame costs a transfer."""
    waiting, count = [], 0
    for part in parts:
        waiting.append(part)
        count += len(next(iter(part.values())))
        if count >= rows:
            yield pd.DataFrame({name: np.concatenate([p[name] for p in waiting]) for name in part})
            waiting, count = [], 0
    if waiting:
        yield pd.DataFrame({name: np.concatenate([p[name] for p in waiting]) for name in waiting[0]})


def as_matrix(rows: np.ndarray, dtype: str) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(rows), dtype=dtype).reshape(len(rows), -1)


def spanning_links(left: np.ndarray, right: np.ndarray, strength: np.ndarray,
                   confirm: Callable[[int], bool] = lambda at: True) -> np.ndarray:
    """Positions of the strongest pairs that connect whatever all pairs connect (a maximum spanning forest).

    ``confirm`` is asked only for pairs that would connect something; those it refuses are no pairs.
    """
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for at in np.argsort(-strength, kind="stable").tolist():
        a, b = top(int(left[at])), top(int(right[at]))
        if a != b and confirm(at):
            parent[a] = b
            kept.append(at)
    return np.array(kept, dtype=int)


def shared_groups(rows: DataFrame, group: str) -> DataFrame:
    """Rows of groups with at least two members, with the size of the group as ``members``."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return rows.join(sizes, group)


def chunk_of(item: Column, group: Column, members: Column) -> Column:
    """Chunk of an item, by a hash that differs from group to group."""
    return F.pmod(F.xxhash64(item, group), F.ceil(members / F.lit(CHUNK)))


def unfinished_pairs(rows: DataFrame, group: str, components: DataFrame) -> DataFrame:
    """Deal what the components found so far leave open: (group, part, other, id, component, open).

    In each group the members outside of its largest component (``open``) are to be compared with all
    members. Both are dealt into chunks, and ``part`` and ``other`` name a pair of chunks. Every pair of
    members in different components meets in one of them. Groups within one component are finished.
    """
    known = rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = known.groupBy(group, "component").agg(F.count(F.lit(1)).alias("_size"))
    largest = (
        sizes.groupBy(group).agg(F.max(F.struct("_size", "component")).alias("_top"), F.sum("_size").alias("_all"))
        .where(F.col("_all") > F.col("_top._size"))
        .select(group, F.col("_top.component").alias("_largest"),
                F.ceil(F.col("_all") / CHUNK).cast("int").alias("_others"),
                F.ceil((F.col("_all") - F.col("_top._size")) / CHUNK).cast("int").alias("_parts"))
    )
    left = known.join(largest, group).withColumn("open", F.col("component") != F.col("_largest"))
    hashed = F.xxhash64("id", group)
    every = left.select("*", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"),
                        F.pmod(hashed, F.col("_others")).cast("int").alias("other"), F.lit(False).alias("asks"))
    asking = left.where("open").select("*", F.pmod(hashed, F.col("_parts")).cast("int").alias("part"),
                                       F.explode(F.sequence(F.lit(0), F.col("_others") - 1)).alias("other"),
                                       F.lit(True).alias("asks"))
    return every.unionByName(asking).select(group, "part", "other", "asks", "id", "component")


def connected_components(links: DataFrame) -> DataFrame:
    """id, component (the smallest id that links lead to) for every id in ``links`` (a, b).

    In every step each vertex joins the neighbour that comes first in a random order, and the graph is
    contracted; the number of vertices that still have links falls by a constant factor.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct())
    steps = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("h"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        joined = saved(
            both.groupBy("a").agg(F.min(order("b")).alias("_first"))
            .select(F.col("a").alias("vertex"), F.least(order("a"), F.col("_first"))["id"].alias("joins"))
        )
        steps.append(joined)
        edges = saved(
            edges.join(joined.toDF("a", "_a"), "a").join(joined.toDF("b", "_b"), "b")
            .where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    label = steps[0].toDF("id", "_label")
    for step in steps[1:]:
        label = (label.join(step.toDF("_label", "_next"), "_label", "left")
                 .select("id", F.coalesce("_next", "_label").alias("_label")))
    label = saved(label)
    smallest = label.groupBy("_label").agg(F.min("id").alias("component"))
    return label.join(smallest, "_label").select("id", "component")
