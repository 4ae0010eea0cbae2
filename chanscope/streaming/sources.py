"""File stream sources with declared schemas.

Fetch runs and label events land as files in a folder; the file source reads
new files in modification-time order, ``files_per_batch`` at a time (one file
per fetch run gives one run per micro-batch). With None all new files are one
batch: for runs of any number of files, each processed once it has landed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from chanscope.schema import FETCHED, LABEL_EVENT


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def fetched_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    return file_stream(spark, path, FETCHED, files_per_batch)


def label_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    return file_stream(spark, path, LABEL_EVENT, files_per_batch)


def read_parquet_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing has been written there yet. With a ``schema`` no file is
    opened to find out its columns."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise


