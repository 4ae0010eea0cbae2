"""Named Parquet tables of a data folder (one ``<name>.parquet`` per table).

A folder may instead hold ``<name>.parts``, a short list of the folders that hold the table's rows. So a new version of a
table can keep the folders of the version before it and add one with its new rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORED_TABLE = "message_archive"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class TableParts:
    """The folders that hold a table's rows, all with columns of ``schema``; columns a folder lacks are NULL in its rows.

    ``notes`` are numbers that the writer needs to go on, such as the last run it took in.
    """

    folders: tuple[str, ...]
    schema: T.StructType
    notes: dict[str, int]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*self.folders)

    def with_folder(self, folder: str, schema: T.StructType, **notes: int) -> TableParts:
        """These parts and one more, whose own columns are added to the table."""
        added = [field for field in schema if field.name not in self.schema.names]
        return replace(self, folders=(*self.folders, folder), schema=T.StructType([*self.schema, *added]),
                       notes=self.notes | notes)


def write_parts(spark: SparkSession, root: str, name: str, parts: TableParts,
                mode: str = "errorifexists") -> None:
    """Make ``parts`` the table ``name`` of the folder ``root``."""
    text = json.dumps({"folders": parts.folders, "schema": parts.schema.jsonValue(), "notes": parts.notes})
    spark.range(1, numPartitions=1).select(F.lit(text)).write.mode(mode).text(f"{root.rstrip('/')}/{name}.parts")


def read_parts(spark: SparkSession, root: str, name: str) -> TableParts | None:
    """The parts of a table, or None if the folder doesn't hold the table as parts."""
    try:
        found = json.loads(spark.read.text(f"{root.rstrip('/')}/{name}.parts").first()["value"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return TableParts(tuple(found["folders"]), T.StructType.fromJson(found["schema"]), found["notes"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Parquet carries the schema, so nothing is inferred from rows."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as error:
        parts = read_parts(spark, root, name) if error.getCondition() == "PATH_NOT_FOUND" else None
        if parts is None:
            raise
        return parts.read(spark)
