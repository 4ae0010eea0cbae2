"""Token ids of whole documents, as pieces that fit a training sequence.

The Python workers of this step load this module only, which keeps them small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.llm.bpe import default_ranks_path, encoder
from chanscope.llm.tables import rows_of

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, with the remainder first."""
    first = tokens % capacity or min(tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, tokens, capacity)]


def tokenized_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, ranks_path: str | None = None) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32.

    A null text counts as empty; every document ends with one end-of-document id, so an empty one is
    a piece of length 1. Repeated rows are documents of their own.
    """
    ranks_path = ranks_path or default_ranks_path()
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode
        for rows in rows_of(batches):
            found = []
            for doc_id, text in rows:
                ids = memoryview(encode(text or "") + end)
                found.extend((doc_id, number, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                             for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")
