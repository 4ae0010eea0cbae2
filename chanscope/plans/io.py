"""File jobs: round trips through CSV, JSON lines and day-partitioned Parquet,
the file pick from a storage listing, and the channel list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.schema import FETCHED, FETCHED_TEXT
from chanscope.session import scratch_dir
from chanscope.sinks.files import write_csv, write_json_lines, write_parquet
from chanscope.sources.files import read_csv, read_json_lines
from chanscope.sources.listing import EXPORT_PREFIX, channel_entries, pick_messages_file
from chanscope.sources.tables import read_table

ROUNDTRIP_COLUMNS = ["message_id", "channel_id", "channel_username", "fetch_run_id", "fetched_at", "date_sent",
                     "message_text", "views"]


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fetched rows (media dropped) written as CSV to a fresh folder and read back."""
    path = write_csv(read_table(spark, root, "fetched_messages").drop("media"), scratch_dir(spark, "csv"))
    return read_csv(spark, path, FETCHED_TEXT).select(*ROUNDTRIP_COLUMNS)


def json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fetched rows written as JSON lines (timestamps as text, media dropped) and read back."""
    path = write_json_lines(read_table(spark, root, "fetched_messages"), scratch_dir(spark, "json"))
    return read_json_lines(spark, path, FETCHED_TEXT).select(*ROUNDTRIP_COLUMNS)


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fetched rows stored as Parquet partitioned by day of sending and read back."""
    rows = read_table(spark, root, "fetched_messages").withColumn("day", F.to_date("date_sent"))
    path = write_parquet(rows, scratch_dir(spark, "parquet"), partition_by=["day"],
                         cluster_by=["channel_id", "message_id", "fetch_run_id"])
    schema = T.StructType([*FETCHED.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(
        "message_id", "channel_id", "fetch_run_id", "date_sent", "views", "message_text", "day")


def file_catalog_pick(spark: SparkSession, root: str, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """The message export to load from the storage listing (JSON before CSV)."""
    return pick_messages_file(read_table(spark, root, "object_listing"), prefix).select(
        "object_key", "size_bytes", "last_modified")


def channel_list(spark: SparkSession, root: str) -> DataFrame:
    """Channel names of the watch list, in line order."""
    return channel_entries(read_table(spark, root, "channel_watchlist")).select("line_no", "channel")


# Expected results as DuckDB SQL over the same tables.
_ROUNDTRIP = ("SELECT message_id, channel_id, channel_username, fetch_run_id, fetched_at, date_sent, message_text, views "
              "FROM fetched_messages")
CSV_ROUNDTRIP_SQL = _ROUNDTRIP
JSON_ROUNDTRIP_SQL = _ROUNDTRIP
PARQUET_ROUNDTRIP_SQL = ("SELECT message_id, channel_id, fetch_run_id, date_sent, views, message_text, "
                         "CAST(date_sent AS DATE) AS day FROM fetched_messages")
FILE_CATALOG_PICK_SQL = (
    "SELECT object_key, size_bytes, last_modified FROM object_listing WHERE contains(lower(object_key), "
    "'channel_messages') AND (suffix(object_key, '.json') OR suffix(object_key, '.csv')) ORDER BY "
    "CASE WHEN suffix(object_key, '.json') THEN 0 ELSE 1 END, object_key LIMIT 1")
CHANNEL_LIST_SQL = (r"SELECT line_no, c AS channel FROM (SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') "
                    r"AS c FROM channel_watchlist) WHERE c <> '' AND NOT starts_with(c, '#')")
