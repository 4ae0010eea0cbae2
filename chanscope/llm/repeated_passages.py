"""Removes passages that repeat across documents, found as runs of consecutive units.

A unit is a sentence or, if that is long, a part of it. Long sentences are cut before words that nothing but the
words around them chooses, so that copies of a passage are cut alike whatever stands before and after. Every run
of several units gets a fingerprint, starting at each unit and ending at each unit. Runs meet by fingerprint across
all documents; the first occurrence (smallest doc_id, then place) stays, and the units that any other occurrence
covers are removed.

Every task compares the runs of its own documents first. Only the first occurrence of a fingerprint among some
thousand documents goes on to the comparison across tasks, so that a passage found everywhere stays a small group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.tables import rows_of, saved
from chanscope.sources.tables import read_table

SENTENCES = 2  # fewest in a run, or parts of long sentences
WORDS = 15  # fewest in a run

# Of each NEIGHBOURS places in a row within a sentence, that before the word with the lowest hash is a cut, but none
# within MARGIN words of either end. So sentences of 14 words or more are cut, and two copies of 47 words or more
# always share a run of WORDS words, wherever they start and end.
NEIGHBOURS = 7
MARGIN = 4

SLICE = 2000  # documents whose runs a task compares with each other before any of them is sent on
MIX = np.int64(0x1E3779B97F4A7C15)  # odd

# A sentence ends with a full stop, question or exclamation mark or a line, or where a capital letter
# follows: a passage pasted into the middle of a sentence starts there.
SENTENCE_END = re.compile(r"[.!?\n]+\s*|\s+(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])")
BASE = 0x9E3779B97F4A7C15  # odd, for polynomials over characters and words modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.array([chr(code).isspace() for code in range(0x3002)])  # none above


def sentence_starts(text: str) -> list[int]:
    """Where sentences start, and the end of the text."""
    return sorted({0, len(text), *(m.end() for m in SENTENCE_END.finditer(text))})


def powers(base: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` - 1, modulo 2^64."""
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


def hashed_words(text: str, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and their hashes; case doesn't count. White space and starts of sentences separate words."""
    same_length = text.replace("İ", "i").lower()  # only İ would become two characters
    codes = np.frombuffer(same_length.encode("utf-32-le", "surrogatepass"), np.uint32)
    solid = ~SPACE[np.minimum(codes, len(SPACE) - 1)]
    new = solid.copy()
    new[1:] &= ~solid[:-1]
    new[sentences] = solid[sentences]
    begins = np.flatnonzero(new)
    if not len(begins):
        return begins, np.empty(0, np.uint64)
    lengths = np.diff(begins, append=len(codes))
    place = np.arange(begins[0], len(codes)) - np.repeat(begins, lengths)
    values = (codes * solid)[begins[0]:] * powers(BASE, lengths.max())[place]
    hashes = np.add.reduceat(values, begins - begins[0])
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)
    return begins, hashes ^ (hashes >> np.uint64(29))


def unit_starts(hashes: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """Numbers of the words that start a sentence (given) or a part of a long one."""
    lengths = np.diff(sentences, append=len(hashes))
    before = np.arange(len(hashes)) - np.repeat(sentences, lengths)
    after = np.repeat(lengths, lengths) - before
    windows = np.flatnonzero((before >= MARGIN) & (after >= MARGIN + NEIGHBOURS - 1))
    backwards = hashes[windows[:, None] + np.arange(NEIGHBOURS)[::-1]]  # of equal words the last counts
    return np.union1d(sentences, windows + NEIGHBOURS - 1 - backwards.argmin(axis=1))


def runs(text: str, sentences: int = SENTENCES, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, fingerprint) of the shortest runs with enough units and words from each unit on and up to each
    unit; case and white space between words don't count."""
    starts = np.array(sentence_starts(text)[:-1], dtype=int)
    begins, hashes = hashed_words(text, starts)
    if not len(begins):
        return begins, begins, begins
    first_words = np.unique(np.searchsorted(begins, starts))
    count = np.append(unit_starts(hashes, first_words[first_words < len(begins)]), len(begins))
    every = np.arange(len(count))
    last = np.maximum(np.searchsorted(count, count + words), every + sentences)
    first = np.minimum(np.searchsorted(count, count - words, side="right") - 1, every - sentences)
    pairs = np.concatenate([(every * len(count) + last)[last < len(count)], (first * len(count) + every)[first >= 0]])
    first, last = np.divmod(np.unique(pairs), len(count))
    rolled = np.append(np.uint64(0), np.cumsum(hashes * powers(BASE, len(hashes))))[count]
    back = powers(INVERSE, len(hashes) + 1)[count]
    places = np.append(begins, len(text))[count]
    places[0] = 0
    return places[first], places[last], ((rolled[last] - rolled[first]) * back[first]).view(np.int64)


def later_places(place: np.ndarray, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows (fingerprint, doc_id, document, start), sorted, are not at the first place of their fingerprint;
    and which rows open a fingerprint. ``first`` is the first place of the fingerprint before them."""
    opens = np.ones(len(place), dtype=bool)
    opens[1:] = place["fingerprint"][1:] != place["fingerprint"][:-1]
    if first is not None and len(place):
        opens[0] = place["fingerprint"][0] != first["fingerprint"]
    at = np.maximum.accumulate(np.where(opens, np.arange(len(place)), -1))
    firsts = place[np.maximum(at, 0)]
    if first is not None:
        firsts[at < 0] = first
    return firsts != place, opens


PLACE = np.dtype([("fingerprint", "i8"), ("doc_id", "i8"), ("document", "i8"), ("start", "i4")])


def places(columns: dict[str, np.ndarray]) -> np.ndarray:
    found = np.empty(len(columns["start"]), dtype=PLACE)
    for name in PLACE.names:
        found[name] = columns[name]
    return found


def document_runs(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """The runs of all documents: fingerprint, doc_id, document, start, end, later.

    Where a fingerprint occurs several times in a slice of documents, all but its first place are marked as later;
    these carry a random fingerprint, as no other run has to meet them.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches, SLICE):
            every = [runs(text, sentences, words) for _, _, text in rows]
            count = [len(start) for start, _, _ in every]
            start, end, fingerprint = (np.concatenate(parts) for parts in zip(*every))
            columns = {"fingerprint": fingerprint, "start": start, "end": end,
                       "doc_id": np.repeat(np.array([row[0] for row in rows], dtype=np.int64), count),
                       "document": np.repeat(np.array([row[1] for row in rows], dtype=np.int64), count)}
            order = np.lexsort([columns[name] for name in reversed(PLACE.names)])
            columns = {name: values[order] for name, values in columns.items()}
            later, opens = later_places(places(columns))
            columns["fingerprint"] = np.where(later, columns["document"] ^ (columns["start"] * MIX), columns["fingerprint"])
            kept = later | opens
            yield pa.RecordBatch.from_pydict({
                "fingerprint": columns["fingerprint"][kept], "doc_id": columns["doc_id"][kept],
                "document": columns["document"][kept], "start": columns["start"][kept].astype(np.int32),
                "end": columns["end"][kept].astype(np.int32), "later": later[kept]})

    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))  # documents without an id come first
    return docs.where("text <> ''").select(first.alias("doc_id"), "document", "text").mapInArrow(
        found, "fingerprint long, doc_id long, document long, start int, end int, later boolean")


def later_runs(every: DataFrame) -> DataFrame:
    """document, start, end of runs whose fingerprint has an earlier place."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            columns = {name: column.to_numpy(zero_copy_only=False)
                       for name, column in zip(batch.schema.names, batch.columns)}
            later = columns["later"].copy()
            open_runs = np.flatnonzero(~later)
            if len(open_runs):
                place = places({name: values[open_runs] for name, values in columns.items()})
                later[open_runs], opens = later_places(place, first)
                if opens.any():
                    first = place[np.flatnonzero(opens)[-1]]
            yield batch.select(["document", "start", "end"]).filter(pa.array(later))

    return (every.repartition("fingerprint").sortWithinPartitions(*PLACE.names)
            .mapInArrow(found, "document long, start int, end int"))


def without(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the given ranges, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(zip(starts, ends)):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """doc_id, text without repeated passages, and removed (its number of characters less).

    A passage repeats if at least ``sentences`` whole sentences, or parts of long sentences, with ``words`` words or
    more occur elsewhere, in the same document too. White space separates words. Null and empty texts stay as they are.
    Rows equal in doc_id and text are one document and keep the same text. Rows with a null doc_id come first. Other
    columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    repeated = saved(later_runs(document_runs(keyed, sentences, words))
                     .groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([text if start is None else without(text, start, end)
                          for text, start, end in zip(texts, starts, ends)], dtype=object)

    return (
        keyed.join(repeated, "document", "left")
        .select("doc_id", F.col("text").alias("_whole"),
                F.when(F.col("ranges").isNull(), F.col("text"))
                .otherwise(cut("text", "ranges.start", "ranges.end")).alias("text"))
        .select("doc_id", "text", F.coalesce(F.length("_whole") - F.length("text"), F.lit(0)).alias("removed"))
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without passages that repeat across documents."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
