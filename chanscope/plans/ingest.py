"""Ingest and merge jobs: new keys of a fetch run, label carry-over, keyed
updates, de-duplication, upserts and full ingest runs into a new table version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.values import empty_as_null, finite_number, wall_clock
from chanscope.operators import ingest as ing
from chanscope.operators import merge as mg
from chanscope.operators.archive import first_row_per_key
from chanscope.operators.scoring import daily_average, score_columns
from chanscope.plans import expected_sql as _sql
from chanscope.session import scratch_dir
from chanscope.sinks.files import EXPORT_COMPRESSION, write_csv, write_json_lines, write_version
from chanscope.sources.listing import EXPORT_PREFIX
from chanscope.sources.tables import STORED_TABLE, read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def new_messages_anti_join(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Rows of fetch run ``run`` (default: the latest) whose key is not stored yet."""
    fetched, archive = _tables(spark, root, "fetched_messages", "message_archive")
    return mg.new_rows(mg.run_rows(fetched, run), archive).select(
        "message_id", "channel_id", "channel_username", "fetched_at", "views")


def ingest_counts(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Per channel, how many dated rows of a fetch run are already stored and how many are new."""
    fetched, archive = _tables(spark, root, "fetched_messages", "message_archive")
    batch = mg.run_rows(fetched, run).filter(F.col("date_sent").isNotNull()).dropDuplicates()
    return mg.ingest_counts(batch, archive)


def carry_labels(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Rows of a fetch run with the label stored for their key."""
    fetched, archive = _tables(spark, root, "fetched_messages", "message_archive")
    return mg.carry_labels(mg.run_rows(fetched, run), archive).select(
        "message_id", "channel_id", "channel_username", "fetched_at", "label")


def keyed_update(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Stored rows updated by key from a fetch run (views and text only)."""
    fetched, archive = _tables(spark, root, "fetched_messages", "message_archive")
    return mg.keyed_update(archive, mg.run_rows(fetched, run)).select(
        "archive_row", "message_id", "username", "views", "message_text", "label", "updated")


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One stored row per key, the first one written."""
    (archive,) = _tables(spark, root, "message_archive")
    return mg.dedupe_keep_first(archive).select(
        "archive_row", "message_id", "username", "views", "score", "label")


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """All fetched snapshots merged into the stored table (views and score refreshed), written as a new version."""
    archive, fetched, directory = _tables(spark, root, STORED_TABLE, "fetched_messages", "channel_directory")
    version = write_version(ing.upsert_snapshots(archive, fetched, directory), scratch_dir(spark, "upsert"))
    return read_table(spark, version, STORED_TABLE).select(
        "username", "message_id", "views", "average_views", "score", "label")


@dataclass
class IngestResult:
    """Where an ingest run wrote its outputs. ``version`` is a folder of tables that holds the merged one."""

    version: str
    csv: str
    json: str
    counts: DataFrame


def run_ingest(spark: SparkSession, root: str, out_root: str, run: int | None = None,
               stored: str | None = None) -> IngestResult:
    """Ingest one fetch run: merge it into the stored table, write the merged
    table as a new version plus CSV and JSON-lines exports, and count stored
    versus new messages per channel.

    ``stored`` is the version to build on, as returned by an earlier run; without it the table in ``root``.
    """
    fetched, directory = _tables(spark, root, "fetched_messages", "channel_directory")
    archive = read_table(spark, stored or root, STORED_TABLE)
    batch = mg.run_rows(fetched, run)
    version = write_version(ing.merge_run(archive, batch, directory), f"{out_root}/messages")
    merged = read_table(spark, version, STORED_TABLE)
    csv_path = write_csv(merged, f"{version}-export/csv", compression=EXPORT_COMPRESSION)
    json_path = write_json_lines(merged, f"{version}-export/json", compression=EXPORT_COMPRESSION)
    counts = mg.ingest_counts(batch.filter(F.col("date_sent").isNotNull()).dropDuplicates(), archive)
    write_csv(counts, f"{version}-export/counts")
    return IngestResult(version, csv_path, json_path, counts)


def ingest_run(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Run an ingest into a fresh folder and return the new table version."""
    result = run_ingest(spark, root, scratch_dir(spark, "ingest"), run)
    return read_table(spark, result.version, STORED_TABLE).select(
        "username", "message_id", "channel_id", "date_sent", "views", "average_views", "score",
        "label", "source")


def publish_version(spark: SparkSession, version: str, location: str, name: str = EXPORT_PREFIX) -> list[str]:
    """Write the stored table of ``version`` to ``location`` as the JSON and CSV exports that the application loads,
    in gzip files."""
    merged = read_table(spark, version, STORED_TABLE)
    return [write_json_lines(merged, f"{location.rstrip('/')}/{name}.json", compression=EXPORT_COMPRESSION),
            write_csv(merged, f"{location.rstrip('/')}/{name}.csv", compression=EXPORT_COMPRESSION)]


def rescore_archive(spark: SparkSession, root: str) -> DataFrame:
    """Score and difference of every stored row recomputed from its stored average."""
    (archive,) = _tables(spark, root, "message_archive")
    score, difference = score_columns(F.col("views"), F.col("average_views"))
    old = finite_number("score")
    rows = archive.select("archive_row", score.alias("score"), difference.alias("average_difference"),
                          old.alias("old_score"))
    changed = F.col("old_score").isNull() | (
        F.abs(F.col("old_score") - F.col("score"))
        > F.lit(1e-9) * F.greatest(F.abs("old_score"), F.abs("score")))
    return rows.withColumn("changed", changed)


def rescore_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows re-averaged per channel-day over the whole table and rescored."""
    (archive,) = _tables(spark, root, "message_archive")
    rows = first_row_per_key(archive).withColumn("date", wall_clock("date_sent")) \
        .filter(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
    averages = daily_average(rows).select("channel_id", "day", "average_views")
    joined = rows.drop("average_views").join(averages, ["channel_id", "day"], "inner")
    score, difference = score_columns(F.col("views"), F.col("average_views"))
    return joined.select("archive_row", "channel_id", "day", "average_views",
                         difference.alias("average_difference"), score.alias("score"))


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows as written: integers never NULL, text never NULL, labels as '0'/'1'."""
    (archive,) = _tables(spark, root, "message_archive")
    label = F.col("label")
    return archive.select(
        "archive_row",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("message_id", "views", "members_count")],
        *[F.coalesce(F.col(c), F.lit("")).alias(c)
          for c in ("message_text", "url", "embed", "media_type", "media_caption")],
        F.when(label.isNull(), F.lit("")).when(label == "1.0", F.lit("1")).when(label == "0.0", F.lit("0"))
        .otherwise(label).alias("label"),
    )


def empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of the stored table with '' read as missing."""
    (archive,) = _tables(spark, root, "message_archive")
    text = [f.name for f in archive.schema.fields if f.dataType.simpleString() == "string"]
    return archive.select(*[empty_as_null(c).alias(c) if c in text else F.col(c) for c in archive.columns]) \
        .select("archive_row", "username", "title", "message_text", "date_sent", "score", "media_type",
                "media_caption", "label")


# Expected results as DuckDB SQL over the same tables (default parameters: the latest run).
_RUN = f"(SELECT * FROM fetched_messages WHERE fetch_run_id = {_sql.LATEST_RUN})"
_STORED_KEY = ("EXISTS (SELECT 1 FROM message_archive m WHERE m.message_id = b.message_id "
               "AND m.username IS NOT DISTINCT FROM b.channel_username)")
NEW_MESSAGES_ANTI_JOIN_SQL = (f"SELECT message_id, channel_id, channel_username, fetched_at, views FROM {_RUN} b "
                              f"WHERE NOT {_STORED_KEY}")
INGEST_COUNTS_SQL = (f"SELECT channel_id, count(*) FILTER (WHERE {_STORED_KEY}) AS existing, "
                     f"count(*) FILTER (WHERE NOT {_STORED_KEY}) AS new FROM "
                     f"(SELECT DISTINCT * FROM {_RUN} WHERE date_sent IS NOT NULL) b GROUP BY channel_id")
CARRY_LABELS_SQL = (f"SELECT b.message_id, b.channel_id, b.channel_username, b.fetched_at, {_sql.label('s.label')} "
                    f"AS label FROM {_RUN} b LEFT JOIN {_sql.FIRST_STORED} s ON s.message_id = b.message_id "
                    f"AND s.username IS NOT DISTINCT FROM b.channel_username")
KEYED_UPDATE_SQL = (
    f"SELECT m.archive_row, m.message_id, m.username, CASE WHEN b.message_id IS NOT NULL THEN coalesce(b.views, "
    f"m.views) ELSE m.views END AS views, CASE WHEN b.message_id IS NOT NULL THEN coalesce(b.message_text, "
    f"m.message_text) ELSE m.message_text END AS message_text, m.label, b.message_id IS NOT NULL AS updated "
    f"FROM message_archive m LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_username, "
    f"message_id ORDER BY fetched_at DESC, views DESC NULLS LAST) AS rn FROM {_RUN}) WHERE rn = 1) b "
    f"ON m.message_id = b.message_id AND m.username IS NOT DISTINCT FROM b.channel_username")
DEDUPE_KEEP_FIRST_SQL = f"SELECT archive_row, message_id, username, views, score, label FROM {_sql.FIRST_STORED}"
_FRESH = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY channel_username, message_id "
          "ORDER BY fetch_run_id DESC, fetched_at DESC, views DESC NULLS LAST) AS rn FROM fetched_messages "
          "WHERE date_sent IS NOT NULL) WHERE rn = 1)")
MERGE_UPSERT_SQL = (
    f"WITH f AS {_FRESH}, fa AS (SELECT f.*, a.av FROM f JOIN (SELECT channel_id, CAST(date_sent AS DATE) AS d, "
    f"coalesce(avg(views), 0) AS av FROM f GROUP BY ALL) a ON f.channel_id = a.channel_id "
    f"AND CAST(f.date_sent AS DATE) = a.d), j AS (SELECT CASE WHEN s.message_id IS NOT NULL THEN s.username "
    f"ELSE fa.channel_username END AS username, coalesce(s.message_id, fa.message_id) AS message_id, "
    f"coalesce(fa.views, s.views, 0) AS views, CASE WHEN fa.message_id IS NOT NULL THEN fa.av "
    f"ELSE s.average_views END AS average_views, {_sql.label('s.label')} AS label "
    f"FROM {_sql.FIRST_STORED} s FULL OUTER JOIN fa ON s.message_id = fa.message_id "
    f"AND s.username IS NOT DISTINCT FROM fa.channel_username) "
    f"SELECT username, message_id, views, average_views, CASE WHEN average_views > 0 THEN views / average_views "
    f"ELSE 0 END AS score, label FROM j")
INGEST_RUN_SQL = (
    f"WITH b AS (SELECT DISTINCT * FROM {_RUN} WHERE date_sent IS NOT NULL), a AS (SELECT channel_id, "
    f"CAST(date_sent AS DATE) AS d, coalesce(avg(views), 0) AS av FROM b GROUP BY ALL), n AS (SELECT b.*, a.av "
    f"FROM b JOIN a ON b.channel_id = a.channel_id AND CAST(b.date_sent AS DATE) = a.d WHERE NOT {_STORED_KEY}), "
    f"n1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_username, message_id ORDER BY "
    f"fetched_at DESC, views DESC NULLS LAST) AS rn FROM n) WHERE rn = 1) "
    f"SELECT username, message_id, channel_id, {_sql.wall_clock('date_sent')} AS date_sent, coalesce(views, 0) "
    f"AS views, average_views, CASE WHEN average_views > 0 THEN coalesce(views, 0) / average_views ELSE 0 END "
    f"AS score, {_sql.label('label')} AS label, 'stored' AS source FROM {_sql.FIRST_STORED} UNION ALL "
    f"SELECT channel_username, message_id, channel_id, date_sent, coalesce(views, 0), av, CASE WHEN av > 0 "
    f"THEN coalesce(views, 0) / av ELSE 0 END, NULL, 'new' FROM n1")
RESCORE_ARCHIVE_SQL = (
    f"SELECT archive_row, score, average_difference, old_score, old_score IS NULL OR abs(old_score - score) > "
    f"1e-9 * greatest(abs(old_score), abs(score)) AS changed FROM (SELECT archive_row, CASE WHEN average_views > 0 "
    f"THEN coalesce(views, 0) / average_views ELSE 0 END AS score, CASE WHEN average_views > 0 THEN "
    f"coalesce(views, 0) - average_views ELSE 0 END AS average_difference, {_sql.number('score')} AS old_score "
    f"FROM message_archive)")
RESCORE_RECOMPUTE_SQL = (
    f"WITH r AS (SELECT *, CAST({_sql.wall_clock('date_sent')} AS DATE) AS day FROM {_sql.FIRST_STORED} "
    f"WHERE {_sql.wall_clock('date_sent')} IS NOT NULL), a AS (SELECT channel_id, day, coalesce(avg(views), 0) AS "
    f"av FROM r GROUP BY ALL) SELECT archive_row, r.channel_id, r.day, a.av AS average_views, CASE WHEN a.av > 0 "
    f"THEN coalesce(views, 0) - a.av ELSE 0 END AS average_difference, CASE WHEN a.av > 0 THEN coalesce(views, 0) "
    f"/ a.av ELSE 0 END AS score FROM r JOIN a ON r.channel_id = a.channel_id AND r.day = a.day")
NORMALIZE_TYPES_SQL = (
    "SELECT archive_row, coalesce(message_id, 0) AS message_id, coalesce(views, 0) AS views, "
    "coalesce(members_count, 0) AS members_count, coalesce(message_text, '') AS message_text, coalesce(url, '') "
    "AS url, coalesce(embed, '') AS embed, coalesce(media_type, '') AS media_type, coalesce(media_caption, '') "
    "AS media_caption, CASE WHEN label IS NULL THEN '' WHEN label = '1.0' THEN '1' WHEN label = '0.0' THEN '0' "
    "ELSE label END AS label FROM message_archive")
EMPTY_TO_NULL_SQL = (
    "SELECT archive_row, nullif(username, '') AS username, nullif(title, '') AS title, nullif(message_text, '') "
    "AS message_text, nullif(date_sent, '') AS date_sent, nullif(score, '') AS score, nullif(media_type, '') "
    "AS media_type, nullif(media_caption, '') AS media_caption, nullif(label, '') AS label FROM message_archive")
