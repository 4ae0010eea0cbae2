"""File sinks of message tables.

Timestamps without zone are written as wall-clock text with microseconds, so a
round trip is exact. CSV doubles quotes, keeps line breaks inside quoted
values and keeps surrounding white space. NULL is written as the marker
``\\N`` and the empty string as ``""``, so both stay distinct when read back.
Text that starts with a backslash gets one more, which the reader takes off
again, so that no text is mistaken for the marker.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.sources.tables import STORED_TABLE, table_path

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Opaque objects of a raw message that never go to a text export.
OPAQUE_COLUMNS = ("photo", "media", "entities")
EXPORT_COMPRESSION = "gzip"  # of text exports of whole tables, a quarter of their size; Spark's readers take both
SUPPORTED_FORMATS = ("csv", "json", "parquet")
LOOKED_UP = ("message_id",)  # columns of the stored table by which single messages are found

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_TEXT, "ignoreNullFields": "false", "encoding": "UTF-8"}


def new_version_path(table_root: str) -> str:
    """A fresh version folder of a table; versions are never written over."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{table_root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the stored message table and return the version's folder.

    That folder is a folder of tables like any other: every job that reads the stored table takes it.
    """
    version = new_version_path(table_root)
    write_parquet(df, table_path(version, STORED_TABLE), look_up_by=LOOKED_UP)
    return version


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> str:
    text = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df = df.withColumns({name: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
                         for name, c in text.items()})
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path, compression=compression)
    return path


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> str:
    """JSON records, one per line; opaque media objects are dropped first."""
    df.drop(*OPAQUE_COLUMNS).write.mode(mode).options(**JSON_OPTIONS).json(path, compression=compression)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None,
                  cluster_by=(), look_up_by=()) -> str:
    """Parquet, optionally partitioned into folders by ``partition_by``.

    Columns of ``look_up_by`` get Bloom filters, with which a search for single values skips most row groups.

    With partition columns the rows are first range-partitioned by them plus
    ``cluster_by``: each task then writes few folders, and a large partition
    value is split across tasks by the trailing columns, instead of every task
    writing a small file into every folder.
    """
    if partition_by:
        order = [*partition_by, *cluster_by]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if look_up_by:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the values of a row group
    for name in look_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(path)
    return path


def write_messages_documents(df: DataFrame, path: str, rows_per_document: int = 20_000) -> str:
    """``{"messages": [...]}`` documents of about ``rows_per_document`` records each, one per file.

    One task holds one document at a time, so a table of any size can be written.
    """
    records = df.drop(*OPAQUE_COLUMNS)
    documents = max(1, -(-records.count() // rows_per_document))
    (
        records.select(F.to_json(F.struct(*records.columns), JSON_OPTIONS).alias("record"),
                       F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(documents)).alias("document"))
        .groupBy("document").agg(F.concat(F.lit('{"messages": ['), F.concat_ws(",", F.collect_list("record")),
                                          F.lit("]}")).alias("value"))
        .write.mode("errorifexists").partitionBy("document").text(path)  # a reader takes one document per file
    )
    return path


def write(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> str:
    """Write in one of the supported formats; any other format is a ``ValueError``."""
    if fmt == "csv":
        return write_csv(df, path, mode)
    if fmt == "json":
        return write_json_lines(df, path, mode)
    if fmt == "parquet":
        return write_parquet(df, path, mode)
    raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
