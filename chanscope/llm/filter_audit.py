"""Shows what each document filter removes, alone and after the others, for every order of the filters.

Every document fails some set of the filters. Spark counts the documents of each part by that set, so a part is at most
2^filters rows, whatever its size. From these counts a decision diagram is built per part: each level asks one filter,
equal subdiagrams are one node, and every node knows how many documents reach it. Swapping neighbouring levels turns
one order of filters into the next, until all have been seen. In each order the path of the documents that pass
everything shows what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.mixing import WORD
from chanscope.llm.tables import saved
from chanscope.sources.tables import read_table

LEAST_WORDS = 200
LEAST_DISTINCT = 50  # percent of the words
MOST_CAPITALS = 3  # percent of the characters
MARKS = "[#$%&*|]"

Counts = tuple[int, int, int]  # documents, good ones, toxic ones


class Diagram:
    """A decision diagram over ``filters`` levels. Nodes are numbers; a node is (passing, failing), a leaf is counts."""

    def __init__(self, filters: int, leaves: dict[int, Counts]):
        self.nodes: list[tuple] = []
        self.counts: list[Counts] = []
        self.known: dict[tuple, int] = {}
        self.order = list(range(filters))
        self.root = self._build(0, 0, leaves)

    def _build(self, level: int, failed: int, leaves: dict[int, Counts]) -> int:
        if level == len(self.order):
            return self._node(("leaf", *leaves.get(failed, (0, 0, 0))))
        return self._inner(self._build(level + 1, failed, leaves), self._build(level + 1, failed | 1 << level, leaves))

    def _node(self, content: tuple) -> int:
        if content not in self.known:
            self.known[content] = len(self.nodes)
            self.nodes.append(content)
            self.counts.append(content[1:] if content[0] == "leaf" else
                               tuple(a + b for a, b in zip(*(self.counts[child] for child in content))))
        return self.known[content]

    def _inner(self, passing: int, failing: int) -> int:
        return self._node((passing, failing))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        def swapped(node: int, above: int) -> int:
            passing, failing = self.nodes[node]
            if above:
                return self._inner(swapped(passing, above - 1), swapped(failing, above - 1))
            (both, second), (first, none) = self.nodes[passing], self.nodes[failing]
            return self._inner(self._inner(both, first), self._inner(second, none))

        self.root = swapped(self.root, level)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Counts, Counts, int]]:
        """Along the path of documents that pass: (filter, kept, removed, number that fail this filter alone)."""
        node = self.root
        for level, tested in enumerate(self.order):
            node, failing = self.nodes[node]
            alone = failing
            for _ in self.order[level + 1:]:
                alone = self.nodes[alone][0]
            yield tested, self.counts[node], self.counts[failing], self.counts[alone][0]


def neighbour_swaps(count: int) -> Iterator[int]:
    """Levels to swap with the next one, so that all orders of ``count`` items are seen once: the last item moves
    through each order of the others, from one end to the other and back."""
    if count < 2:
        return
    others, down = neighbour_swaps(count - 1), True
    while True:
        yield from range(count - 2, -1, -1) if down else range(count - 1)
        level = next(others, None)
        if level is None:
            return
        yield level + down  # the last item stands before the others after moving down
        down = not down


def audited_orders(filters: str, leaves: dict[int, Counts]) -> pd.DataFrame:
    """All orders and steps for one part."""
    diagram = Diagram(len(filters), leaves)
    rows, removed_in_all, failing = [], dict.fromkeys(filters, 0), {}
    for level in [None, *neighbour_swaps(len(filters))]:
        if level is not None:
            diagram.swap(level)
        order = "".join(filters[tested] for tested in diagram.order)
        for step, (tested, kept, removed, alone) in enumerate(diagram.steps(), 1):
            name = filters[tested]
            removed_in_all[name] += removed[0]
            if step == 1:
                failing[name] = removed[0]
            rows.append((order, step, name, kept[0], *removed, alone))
    found = pd.DataFrame(rows, columns=["filter_order", "step", "name", "kept", "removed", "good_lost", "toxic_lost",
                                        "unique_fails"])
    found["redundant"] = found["name"].map(failing) - found["removed"]
    found["shapley"] = found["name"].map(removed_in_all)
    return found.drop(columns="name")


def audit_filters(docs: DataFrame, filters: str) -> DataFrame:
    """What each filter removes in every order of the filters, for every part.

    ``docs`` has part, good, toxic (booleans) and one boolean column per letter of ``filters``: whether the document
    fails it. Null counts as false, a null part as ''. Returns part, filter_order, step, kept, removed, redundant
    (failing this step's filter, but removed before), unique_fails (failing it alone), good_lost, toxic_lost and shapley
    (removed by this filter, summed over all orders). No documents give no rows.
    """
    failed = reduce(Column.__add__, [F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)])
    counted = (
        docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed"))
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    def audited(rows: pd.DataFrame) -> pd.DataFrame:
        leaves = {row.failed: (row.documents, row.good, row.toxic) for row in rows.itertuples()}
        return audited_orders(filters, leaves).assign(part=rows["part"].iloc[0])

    return counted.groupBy("part").applyInPandas(
        audited, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                 "good_lost long, toxic_lost long, shapley long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id and lang of all documents, with the filters they fail.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 3 % capital letters A-Z.
    D: a character that tables and markup use. E: a smaller doc_id has the same text. A null text counts as empty. Equal
    or null ids are not smaller than each other, and null is larger than any number.
    """
    text = F.coalesce("text", F.lit(""))
    tested = saved(
        docs.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size("words") < LEAST_WORDS).alias("A"),
                (100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * F.size("words")).alias("B"),
                (100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS * F.length("text")).alias("C"),
                F.col("text").rlike(MARKS).alias("D"))
    )
    # Both keys of the join together occur in few rows, even where very many documents share a text.
    first = tested.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    return (
        tested.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
        .select("doc_id", "lang", "A", "B", "C", "D", F.col("same").isNull().alias("E"))
    )


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the five filters by language, with documents labelled as good or toxic. Repeated labels count once."""
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(docs)
    return audit_filters(failed.join(marked, failed["doc_id"] == marked["labelled"], "left")
                         .withColumnRenamed("lang", "part"), "ABCDE")


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of the five filters over the ``documents`` table."""
    return filter_orders(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
