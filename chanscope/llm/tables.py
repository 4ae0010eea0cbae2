"""Intermediate tables in the folder that all executors share, and helpers for rows that hold whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chanscope.session import scratch_dir


TEXTS_PER_BATCH = 1000  # whole texts, or their shingle sets, that travel to a Python worker together
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": TEXTS_PER_BATCH,
                "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def saved(df: DataFrame, texts: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Like ``checkpoint()`` it cuts the lineage, so that lost executors cost no earlier work. Unlike there, the
    planner then knows the true size, where estimates of repeated joins would multiply. With ``texts``, Python
    workers get smaller batches, as both sides hold a whole batch in memory.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    usual = {name: spark.conf.get(name) for name in BATCH_LIMITS} if texts else {}
    try:
        for name in usual:
            spark.conf.set(name, BATCH_LIMITS[name])
        df.write.parquet(path)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def rows_of(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[list[tuple]]:
    """The rows of Arrow batches in small lists, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield list(zip(*(column.to_pylist() for column in batch.slice(start, at_once).columns)))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
