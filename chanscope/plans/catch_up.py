"""Brings the stored message table up to date with all fetch runs since the last time.

Every run gives a version of the table that keeps the folders of the version before it and adds one with the run's new
messages. So a run writes what it brings, whatever the size of the table, and every version stays readable.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chanscope.operators.ingest import complete_rows, normalise_types, stored_part, with_run_average
from chanscope.operators.labels import apply_labels
from chanscope.operators.merge import FETCH_KEY, new_rows
from chanscope.operators.scoring import daily_average
from chanscope.operators.snapshot import pick_one_per_key
from chanscope.plans import expected_sql as _sql
from chanscope.session import scratch_dir
from chanscope.sinks.files import LOOKED_UP, new_version_path, write_csv, write_parquet, write_version
from chanscope.sources.tables import STORED_TABLE, TableParts, read_parts, read_table, table_path, write_parts


@dataclass
class CatchUp:
    """The versions that the runs left, the last of them with labels, and the messages of each run and channel."""

    versions: list[str]
    labelled: str
    counts: DataFrame


def _best_first() -> list[Column]:
    """Preference among a run's rows of one message."""
    return [F.col("fetched_at").desc(), F.col("views").desc_nulls_last(), F.col("channel_id")]


def run_candidates(fetched: DataFrame) -> DataFrame:
    """Per run and message, the row that would enter the stored table, with its channel-day average in that run.

    Rows without a sending date are ignored, rows repeated verbatim count once.
    """
    rows = fetched.where(F.col("date_sent").isNotNull()).dropDuplicates()
    scored = with_run_average(rows, per_run=True)
    return pick_one_per_key(scored, ("fetch_run_id", *FETCH_KEY), _best_first())


def _usable(fetched: DataFrame) -> DataFrame:
    """Rows that belong to a channel-day."""
    return fetched.where(F.col("date_sent").isNotNull() & F.col("channel_id").isNotNull())


def _key_text(username: Column, message_id: Column) -> Column:
    """A message key as one text, in which NULL usernames are equal and differ from all others."""
    return F.concat(message_id.cast("string"), F.coalesce(F.concat(F.lit("@"), username), F.lit("")))


def unseen_candidates(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``run_candidates`` of all runs whose keys ``stored`` doesn't hold.

    The fetched rows are dealt out once, by key: repeated rows, the choice per run and the stored keys all meet there. Only
    the rows that are left go on to their averages, which are taken over all rows.
    """
    rows = _usable(fetched).withColumns({
        "day": F.to_date("date_sent"), "_key": _key_text(F.col("channel_username"), F.col("message_id"))})
    # The join below asks for days on one side only; asked for here, both sides share one shuffle.
    rows = rows.where(F.col("day").isNotNull()).repartition("_key").dropDuplicates()
    group = ["fetch_run_id", "channel_id", "day"]
    averages = daily_average(rows, group).select(*group, "average_views")
    known = stored.select(_key_text(F.col("username"), F.col("message_id")).alias("_known"))
    picked = pick_one_per_key(rows, ("_key", "fetch_run_id", *FETCH_KEY), _best_first())
    return picked.join(known, F.col("_key") == F.col("_known"), "left_anti").drop("_key").join(averages, group)


def first_parts(spark: SparkSession, stored: str, out_root: str) -> TableParts:
    """The stored table as parts: those it has, or else one folder with its first row per key, typed."""
    parts = read_parts(spark, stored, STORED_TABLE)
    if parts is None:
        archive = read_table(spark, stored, STORED_TABLE)
        typed = normalise_types(stored_part(archive)).withColumn("entry_run", F.lit(None).cast("long"))
        folder = write_parquet(typed, f"{new_version_path(f'{out_root}/parts')}/stored", look_up_by=LOOKED_UP)
        last = archive.agg(F.max("archive_row")).first()[0]
        parts = TableParts((folder,), typed.schema, {"last_row": last or 0})
    return parts


def _key_hash(username: Column, message_id: Column) -> Column:
    return F.xxhash64(username, message_id.cast("long"))


def known_keys(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored keys with the hash of a key of ``rows``: all that both have, and rarely one more.

    Hashes of a run take so little room that Spark sends them to the stored keys, however many of these there are, instead
    of dealing out and sorting the whole table for every run.
    """
    hashes = rows.select(_key_hash(F.col("channel_username"), F.col("message_id")).alias("_hash"))
    keys = stored.select("username", "message_id")
    return keys.join(hashes, _key_hash(keys["username"], keys["message_id"]) == F.col("_hash"), "left_semi")


def append_run(spark: SparkSession, parts: TableParts, rows: DataFrame, candidates: DataFrame, directory: DataFrame,
               run: int, folder: str) -> TableParts:
    """Write the messages of a run that no part holds to ``folder`` and return the parts with it.

    ``rows`` are read for their keys alone: the run as it was fetched, or its ``candidates`` if these lie in files.
    A folder that an interrupted attempt left is written anew.
    """
    fresh = new_rows(candidates, known_keys(parts.read(spark), rows))
    return _append(parts, normalise_types(complete_rows(fresh, directory, F.lit(None))), run, folder)


def _append(parts: TableParts, fresh: DataFrame, run: int, folder: str) -> TableParts:
    """Number complete rows after the stored ones, write them to ``folder`` and return the parts with it."""
    fresh = fresh.withColumns({"archive_row": F.lit(parts.notes["last_row"] + 1) + F.monotonically_increasing_id(),
                               "entry_run": F.lit(run).cast("long")})
    last = Observation()
    write_parquet(fresh.observe(last, F.max("archive_row").alias("last_row")), folder, mode="overwrite",
                  look_up_by=LOOKED_UP)
    return parts.with_folder(folder, fresh.schema, last_run=run, last_row=last.get["last_row"] or parts.notes["last_row"])


def catch_up(spark: SparkSession, root: str, out_root: str, stored: str | None = None) -> CatchUp:
    """Merge every fetch run of ``root`` that the stored table doesn't have yet, in order, then apply all label events.

    ``stored`` is the labelled version that an earlier call left, or the last one of a call that was cut short; without
    it, the table in ``root`` is the first one. The runs are prepared together, in one pass over the fetched rows that also
    leaves out what the first table holds. Afterwards each run looks for its keys in what the version before it has more
    than the first table. The labelled version is a single folder again.
    """
    directory = read_table(spark, root, "channel_directory")
    parts = first_parts(spark, stored or root, out_root)
    fetched = read_table(spark, root, "fetched_messages").where(F.col("fetch_run_id") > parts.notes.get("last_run", -1 << 63))
    unseen = unseen_candidates(fetched, parts.read(spark))
    complete = normalise_types(complete_rows(unseen, directory, F.lit(None), "fetch_run_id"))
    prepared = write_parquet(complete, scratch_dir(spark, "runs"), partition_by=["fetch_run_id"],
                             cluster_by=["username", "message_id"])
    staged = spark.read.schema(complete.schema).parquet(prepared)
    filled = {row[0] for row in staged.select("fetch_run_id").distinct().collect()}
    dated = _usable(fetched)
    versions, first = [stored or root], len(parts.folders)
    for run in sorted(row[0] for row in dated.select("fetch_run_id").distinct().collect()):
        rows = staged.drop("fetch_run_id").where(F.lit(False))
        if run in filled:
            rows = spark.read.schema(rows.schema).parquet(f"{prepared}/fetch_run_id={run}")
        if len(parts.folders) > first:
            rows = rows.withColumnRenamed("username", "channel_username")
            added = replace(parts, folders=parts.folders[first:]).read(spark)
            rows = new_rows(rows, known_keys(added, rows)).withColumnRenamed("channel_username", "username")
        versions.append(new_version_path(f"{out_root}/messages"))
        parts = _append(parts, rows, run, f"{versions[-1]}/run={run}")
        write_parts(spark, versions[-1], STORED_TABLE, parts)
    merged = parts.read(spark).drop("label_event", "labelled_at")
    labelled = write_version(apply_labels(merged, read_table(spark, root, "label_events")), f"{out_root}/labelled")
    whole = table_path(labelled, STORED_TABLE)
    write_parts(spark, labelled, STORED_TABLE, TableParts((whole,), spark.read.parquet(whole).schema, parts.notes))
    counts = run_counts(dated, merged)
    write_csv(counts, f"{labelled}-counts")
    return CatchUp(versions, labelled, counts)


def run_counts(dated: DataFrame, merged: DataFrame) -> DataFrame:
    """Per run and channel, how many of its messages were stored before and how many it brought."""
    rows = dated.select("fetch_run_id", *FETCH_KEY, "fetched_at", "views", "channel_id")
    messages = pick_one_per_key(rows, ("fetch_run_id", *FETCH_KEY), _best_first()).groupBy("fetch_run_id", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"))
    entered = merged.where(F.col("entry_run").isNotNull()).select(
        F.col("entry_run").alias("fetch_run_id"), "channel_id", "username", "message_id").distinct()
    brought = entered.groupBy("fetch_run_id", "channel_id").agg(F.count(F.lit(1)).alias("brought"))
    new = F.coalesce("brought", F.lit(0))
    return messages.join(brought, ["fetch_run_id", "channel_id"], "left").select(
        "fetch_run_id", "channel_id", (F.col("messages") - new).alias("existing"), new.alias("new"))


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """The stored table after all fetch runs and label events."""
    result = catch_up(spark, root, scratch_dir(spark, "catch-up"))
    return read_table(spark, result.labelled, STORED_TABLE).select(
        "username", "message_id", "channel_id", "views", "average_views", "score", "label", "entry_run")


# Expected result as DuckDB SQL over the same tables.
CATCH_UP_RUNS_SQL = (
    "WITH b AS (SELECT DISTINCT * FROM fetched_messages WHERE date_sent IS NOT NULL), a AS (SELECT fetch_run_id, "
    "channel_id, CAST(date_sent AS DATE) AS d, coalesce(avg(views), 0) AS av FROM b GROUP BY ALL), f AS (SELECT "
    "b.*, a.av, row_number() OVER (PARTITION BY b.channel_username, b.message_id ORDER BY b.fetch_run_id, "
    "b.fetched_at DESC, b.views DESC NULLS LAST, b.channel_id) AS rn FROM b JOIN a ON b.fetch_run_id = a.fetch_run_id "
    "AND b.channel_id = a.channel_id AND CAST(b.date_sent AS DATE) = a.d), t AS (SELECT username, message_id, "
    f"channel_id, coalesce(views, 0) AS views, average_views, {_sql.label('label')} AS label, NULL AS entry_run FROM "
    f"{_sql.FIRST_STORED} UNION ALL SELECT channel_username, message_id, channel_id, coalesce(views, 0), av, NULL, "
    "fetch_run_id FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM message_archive m WHERE m.message_id = f.message_id "
    "AND m.username IS NOT DISTINCT FROM f.channel_username)), e AS (SELECT t.username, t.message_id, arg_max(e.label, "
    "(e.labelled_at, e.event_id)) AS label FROM t JOIN label_events e ON e.message_id = t.message_id AND e.label IN "
    "(0, 1) AND (e.username IS NULL OR e.username = t.username) GROUP BY ALL) SELECT t.username, t.message_id, "
    "channel_id, views, average_views, CASE WHEN average_views > 0 THEN views / average_views ELSE 0 END AS score, "
    "coalesce(e.label, t.label) AS label, entry_run FROM t LEFT JOIN e ON e.message_id = t.message_id AND e.username "
    "IS NOT DISTINCT FROM t.username")
