"""Finds stretches of words that repeat with a fixed period, and collapses them to their first period.

A run is a stretch with smallest period q that keeps this period as far as it can. Its words, read from the right
place, are a Lyndon word (smaller than all of its own suffixes) again and again, under one of the two orders of words.
So runs are found from the longest Lyndon word at each place, under both orders:

1. The text is a row of factors, at first its single words. Equal factors form a group. From the highest group down,
   all factors of a group are joined to the smaller factor before them, which makes new groups just above that factor's
   own. When its turn comes, a factor is the longest Lyndon word at its place. This is the first phase of Baier's
   suffix sorting; suffixes need not be sorted any further.
2. Places where one Lyndon word follows itself often enough are extended to both sides as long as the words one period
   apart are equal.

Only stretches whose words all occur often enough in the stretch go through this; no run is outside of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.tables import rows_of

TIMES = 4  # fewest periods in a run
WORDS = 6  # fewest words in a run

Run = tuple[int, int, int]  # start, length, period


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    members: dict[int, list[int]] = {}
    for at, symbol in enumerate(symbols):
        members.setdefault(symbol, []).append(at)
    ordered = sorted(members)
    starts = [members[symbol] for symbol in ordered]  # of the factors of each group, ascending
    size = [1] * len(ordered)
    above, below = list(range(1, len(ordered) + 1)), list(range(-1, len(ordered) - 1))
    number = {symbol: group for group, symbol in enumerate(ordered)}
    group_of = [number[symbol] for symbol in symbols]
    before = list(range(-1, len(symbols)))  # start of the smaller factor that ends at a place, -1 without one
    longest = [0] * len(symbols)
    group = len(ordered) - 1
    while group >= 0:
        length, joined, end, begin, times = size[group], {}, -1, 0, 0
        for at in [*starts[group], -1]:
            if at >= 0 and group_of[at] != group:
                continue  # has grown into another group
            if at >= 0:
                longest[at] = length
                if at == end:
                    end, times = end + length, times + 1
                    continue
            if times:
                before[end] = smaller = before[begin]
                if smaller >= 0:
                    joined.setdefault((times, group_of[smaller]), []).append(smaller)
            begin, end, times = at, at + length, 1
        for times, smaller_group in sorted(joined, reverse=True):  # each just above the group it grew from
            new, grown = len(starts), joined[times, smaller_group]
            starts.append(grown)
            size.append(size[smaller_group] + times * length)
            higher = above[smaller_group]
            above.append(higher)
            below.append(smaller_group)
            above[smaller_group] = below[higher] = new
            for at in grown:
                group_of[at] = new
        group = below[group]
    return longest


def equal_ahead(symbols: np.ndarray, one: int, other: int) -> int:
    """Number of equal symbols from two places on; ``one`` is the lower place."""
    length, step = 0, 64
    while (size := min(step, len(symbols) - other - length)) > 0:
        differ = symbols[one + length:one + length + size] != symbols[other + length:other + length + size]
        at = int(differ.argmax())
        if differ[at]:
            return length + at
        length, step = length + size, 2 * step
    return length


def runs_of_stretch(symbols: np.ndarray, times: int = TIMES, words: int = WORDS) -> Iterator[Run]:
    """All runs with at least ``times`` periods and ``words`` symbols."""
    roots = []
    for order in (symbols, -symbols):
        lengths = np.array(lyndon_lengths(order.tolist()))
        at = np.flatnonzero(np.arange(len(lengths)) + (times - 1) * lengths <= len(lengths))
        for word in range(1, times - 1):  # a run holds this many full Lyndon words after its first one
            following = at + word * lengths[at]
            at = at[(lengths[following] == lengths[at]) & (symbols[following] == symbols[at])]
        roots.append(np.stack([lengths[at], at], axis=1))
    found = np.unique(np.concatenate(roots), axis=0)
    backwards, last = symbols[::-1], len(symbols) - 1
    for period in np.unique(found[:, 0]).tolist():
        places, at = found[found[:, 0] == period, 1], 0
        while at < len(places):
            root = int(places[at])
            start = root - (equal_ahead(backwards, last - (root + period - 1), last - (root - 1)) if root else 0)
            end = root + period + equal_ahead(symbols, root, root + period)
            if end - start >= max(words, times * period):
                yield start, end - start, period
            at = max(at + 1, int(np.searchsorted(places, end - period, side="right")))


def repetitive_stretches(symbols: np.ndarray, times: int, words: int) -> list[np.ndarray]:
    """Places of stretches in which every symbol occurs at least ``times`` times, ``words`` or longer.

    A run lies in one of them, as each of its symbols returns in every period.
    """
    places = np.flatnonzero(np.bincount(symbols)[symbols] >= times)
    while len(places):
        stretch = np.cumsum(np.diff(places, prepend=places[0]) > 1)
        _, same, count = np.unique(stretch * (symbols.max() + 1) + symbols[places], return_inverse=True, return_counts=True)
        kept = (count[same] >= times) & (np.bincount(stretch)[stretch] >= words)
        if kept.all():
            return np.split(places, np.flatnonzero(np.diff(stretch)) + 1)
        places = places[kept]
    return []


def runs_of_words(found: list[bytes], times: int = TIMES, words: int = WORDS) -> list[Run]:
    """All runs of a text, by start and period."""
    if len(found) < words:
        return []
    numbers: dict[bytes, int] = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in found], dtype=np.int64)
    return sorted((int(places[0]) + start, length, period)
                  for places in repetitive_stretches(symbols, times, words)
                  for start, length, period in runs_of_stretch(symbols[places], times, words))


def collapsed(found: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by single spaces, without what any run repeats after its first period."""
    if not runs:
        return b" ".join(found)
    kept = np.ones(len(found), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(found[at] for at in np.flatnonzero(kept).tolist())


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_runs(docs: DataFrame, times: int = TIMES, words: int = WORDS) -> DataFrame:
    """doc_id, runs (array of start, length, period, by start and period) and text without their repeats, for every row.

    Words are runs of characters other than ASCII white space, numbered from 0; upper and lower case differ. A run has
    ``times`` (2 or more) periods and ``words`` words at least. Null and texts without words have no runs and an empty
    text. Rows are independent of each other, so repeated rows give repeated results; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("runs", RUNS), ("text", pa.binary())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            split = [(text or b"").split() for _, text in rows]
            runs = [runs_of_words(one, times, words) for one in split]
            yield pa.RecordBatch.from_arrays([
                pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in one] for one in runs], RUNS),
                pa.array(map(collapsed, split, runs), pa.binary())], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary")
            .withColumn("text", F.col("text").cast("string")))


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; the first one, with the smallest period, of equally long ones."""
    best = F.array_max(F.transform(runs, lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    return F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        repeated_runs(docs).withColumn("longest", longest_run(F.col("runs")))
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    )
