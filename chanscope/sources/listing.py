"""Storage listings and channel list files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_PREFIX = "channel_messages"   # name part of a message export file


def pick_messages_file(listing: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """The message file to load: keys containing ``prefix`` (any case); the first
    '.json' key in binary key order, else the first '.csv' key, else no row."""
    key = F.col("object_key")
    kind = F.when(key.endswith(".json"), F.lit(0)).when(key.endswith(".csv"), F.lit(1))
    candidates = listing.filter(F.lower(key).contains(prefix.lower())).withColumn("_kind", kind) \
        .filter(F.col("_kind").isNotNull())
    return candidates.orderBy("_kind", "object_key").limit(1).drop("_kind")


def channel_entries(lines: DataFrame, col: str = "entry") -> DataFrame:
    """Channel names from list lines: trimmed of white space, blank and '#' lines skipped."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return lines.withColumn("channel", trimmed).filter(
        (F.col("channel") != "") & ~F.col("channel").startswith("#"))
