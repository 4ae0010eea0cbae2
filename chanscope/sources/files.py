"""Readers of message files with declared schemas."""

from __future__ import annotations

import logging
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.functions.values import channel_title, empty_as_null, finite_number, label_value, wall_clock
from chanscope.schema import DOCUMENT, DOCUMENT_COLUMNS, STORED_CSV
from chanscope.sinks.files import CSV_OPTIONS, JSON_OPTIONS
from chanscope.sources.listing import EXPORT_PREFIX, pick_messages_file

LOG = logging.getLogger(__name__)
MAX_TEXT = 2**31 - 1  # longest text that Spark holds


def document_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of message documents as written, under the stored table's column names."""
    records = spark.read.schema(DOCUMENT).option("multiLine", "true").json(path).select(F.inline("messages"))
    return records.select(*[F.col(f"`{src}`").alias(dst) for src, dst in DOCUMENT_COLUMNS.items()])


def read_messages_json(spark: SparkSession, path: str) -> DataFrame:
    """Message documents ``{"messages": [record, ...]}`` as a typed message table.

    A document is one JSON value, so each file is read by one task; large
    exports should be written as JSON lines (or Parquet) instead.
    """
    return document_records(spark, path).select(
        "message_id", "username", "title", "message_text", wall_clock("date_sent").alias("date_sent"),
        "views", finite_number("score").alias("score"), label_value("label").alias("label"),
        "url", "embed", "media_type")


def read_stored_csv(spark: SparkSession, path: str, schema: T.StructType = STORED_CSV) -> DataFrame:
    """The stored table's CSV files as written (text columns as text)."""
    return read_csv(spark, path, schema)


def typed_messages(raw: DataFrame) -> DataFrame:
    """Stored rows typed: '' as missing in text columns, numbers, labels and dates parsed."""
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    cleaned = raw.select(*[empty_as_null(c).alias(c) if c in text else F.col(c) for c in raw.columns])
    return cleaned.select(
        "archive_row", "message_id", "username", "channel_id", "title", "members_count", "message_text",
        wall_clock("date_sent").alias("date_sent"), "views", "url", "embed", "average_views",
        finite_number("score").alias("score"), "media_type", "media_size", "media_caption",
        label_value("label").alias("label"))


def read_messages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stored message CSV (header, quoted multi-line text) as a typed table; malformed
    values become NULL, never an error."""
    return typed_messages(read_stored_csv(spark, path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a declared schema. The backslash that the writer puts before text starting with one is taken off."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    text = {f.name: F.col(f"`{f.name}`") for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.withColumns({name: F.when(c.startswith("\\\\"), F.substring(c, 2, MAX_TEXT)).otherwise(c)
                             for name, c in text.items()})


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def with_stored_columns(rows: DataFrame) -> DataFrame:
    """``typed_messages`` of rows that may lack some of the stored table's columns (NULL) or have others (left out)."""
    known = rows.select(*[name for name in STORED_CSV.names if name in rows.columns])
    stored = rows.sparkSession.createDataFrame([], STORED_CSV)
    return typed_messages(stored.unionByName(known, allowMissingColumns=True))


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Messages of a location in its own format, with the columns of ``typed_messages``.

    That is CSV with a header if all files are named ``.csv`` or ``.csv.gz``, else records as JSON lines, else message documents. CSV
    and JSON lines have the stored table's column names in any order; only ``message_id`` must be there. A location
    without files or without messages is a ``ValueError``.
    """
    names = spark.read.text(location).inputFiles()
    if not names:
        raise ValueError(f"no files in {location}")
    if all(name.lower().endswith((".csv", ".csv.gz")) for name in names):
        header = spark.read.options(**CSV_OPTIONS).csv(location).columns
        if "message_id" not in header:
            raise ValueError(f"{location} has other columns: {header}")
        types = {field.name: field.dataType for field in STORED_CSV}
        return with_stored_columns(read_stored_csv(
            spark, location, T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])))
    lines = read_json_lines(spark, location, STORED_CSV)
    if not lines.where(F.col("message_id").isNotNull()).isEmpty():
        return typed_messages(lines)
    documents = spark.read.schema(DOCUMENT).option("multiLine", "true").json(location)
    if documents.where(F.col("messages").isNotNull()).isEmpty():
        raise ValueError(f"no messages in {location}")
    return with_stored_columns(document_records(spark, location))


def read_messages_or_empty(spark: SparkSession, candidates: list[str]) -> tuple[DataFrame, str | None]:
    """Rows of the first candidate location that holds messages, else an empty table with the same columns
    and types; also returns the location used (``None`` for the empty table). Titles are normalised
    ('Desconocido')."""
    for location in candidates:
        try:
            return read_location(spark, location).withColumn("title", channel_title("title")), location
        except (ValueError, PySparkException, Py4JError) as error:  # missing, unreachable or no messages
            LOG.info("%s skipped: %s", location, error)
    empty = typed_messages(spark.createDataFrame([], STORED_CSV))
    return empty.withColumn("title", channel_title("title")), None


LOADED_COLUMNS = ["archive_row", "message_id", "username", "title", "message_text", "date_sent", "views", "score",
                  "media_type", "label"]


def picked_export(spark: SparkSession, location: str, prefix: str = EXPORT_PREFIX) -> str | None:
    """Path of the one file or folder right below ``location`` that ``pick_messages_file`` chooses."""
    base = location.rstrip("/")
    files = spark.read.option("recursiveFileLookup", "true").text(base).inputFiles()
    folder = urlparse(base).path + "/"
    below = [unquote(urlparse(name).path) for name in files]
    keys = sorted({name[len(folder):].split("/")[0] for name in below if name.startswith(folder)})
    picked = pick_messages_file(spark.createDataFrame([(key,) for key in keys], "object_key string"), prefix).first()
    return picked and f"{base}/{picked['object_key']}"


def load_message_store(spark: SparkSession, locations: list[str], prefix: str = EXPORT_PREFIX,
                       columns: list[str] = LOADED_COLUMNS) -> tuple[DataFrame, str | None]:
    """Messages of the first location that holds a readable export, and the path that was read.

    In each location one file or folder is read, the one that ``pick_messages_file`` chooses by name; others, older
    exports among them, are passed over. ``file_format`` tells its format. Without any export the table is empty and the
    path ``None``.
    """
    for location in locations:
        try:
            path = picked_export(spark, location, prefix)
        except (PySparkException, Py4JError) as error:  # missing or unreachable
            LOG.info("%s skipped: %s", location, error)
            continue
        found, used = read_messages_or_empty(spark, [path] if path else [])
        if used:
            LOG.info("messages loaded from %s", used)
            return found.select(*columns, F.lit(used.rsplit(".", 1)[1]).alias("file_format")), used
    empty, _ = read_messages_or_empty(spark, [])
    return empty.select(*columns, F.lit("").alias("file_format")), None
