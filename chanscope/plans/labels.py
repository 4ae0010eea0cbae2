"""Label jobs: applying label events, label statistics, exports of relevant messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.values import channel_title, label_value
from chanscope.operators import labels as lb
from chanscope.plans import expected_sql as _sql
from chanscope.session import scratch_dir
from chanscope.sinks.files import write_csv, write_version
from chanscope.sinks.targets import write_all
from chanscope.sources.tables import read_table

LOG = logging.getLogger(__name__)

ARCHIVE_EXPORT_COLUMNS = ["archive_row", "message_id", "username", "channel_id", "title", "message_text",
                          "date_sent", "views", "score", "url", "label"]


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_archive")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_events")


def latest_label(spark: SparkSession, root: str) -> DataFrame:
    """Current label of every labelled key: the last valid event wins."""
    return lb.latest_labels(_events(spark, root)).select(
        "username", "message_id", "label", "labelled_at", "event_id", "events", "conflicting")


def write_labelled_version(spark: SparkSession, root: str, out_root: str, stored: str | None = None) -> str:
    """Apply the label events of ``root`` to the stored table (of the version ``stored``, if given) and write it
    as a new version, whose folder is returned; events that match no message are written beside it."""
    archive = _archive(spark, stored or root).drop("label_event", "labelled_at")
    version = write_version(lb.apply_labels(archive, _events(spark, root)), f"{out_root}/messages")
    write_csv(unmatched_label_events(spark, root, stored), f"{version}-unmatched")
    return version


def label_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with label events applied, written as a new table version."""
    version = write_labelled_version(spark, root, scratch_dir(spark, "labels"))
    return _archive(spark, version).select("archive_row", "message_id", "username", "label", "labelled_at")


def unmatched_label_events(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Label events that refer to no stored message (reported, not applied)."""
    matched = lb.match_requests(_events(spark, root), _archive(spark, stored or root))
    return matched.filter(F.col("matched_rows") == 0).drop("matched_rows")


def apply_labels_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Id-only labelling: every stored row with the message id gets the label."""
    return lb.apply_labels_by_id(_archive(spark, root), _events(spark, root)).select(
        "archive_row", "message_id", "username", "label")


def label_requests_matched(spark: SparkSession, root: str) -> DataFrame:
    """Label events that refer to at least one stored row, with the number of rows."""
    matched = lb.match_requests(_events(spark, root), _archive(spark, root))
    return matched.filter(F.col("matched_rows") > 0).select(
        "event_id", "message_id", "username", "label", "matched_rows")


def labelled_split(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows split into labelled (training) and unlabelled (prediction) rows."""
    label = label_value("label")
    return _archive(spark, root).select(
        "archive_row", label.alias("label"),
        F.when(label.isNotNull(), F.lit("labelled")).otherwise(F.lit("unlabelled")).alias("part"))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and the prior probability of relevance."""
    label = label_value("label")
    counts = _archive(spark, root).agg(
        F.count_if(label == 1).alias("relevant"),
        F.count(label).alias("total_labelled"),
        F.count_if(label.isNull()).alias("unlabelled"))
    labelled = F.col("total_labelled")
    p = F.when(labelled > 0, F.col("relevant") / labelled)
    return counts.select(
        "relevant", (labelled - F.col("relevant")).alias("not_relevant"), "total_labelled", "unlabelled",
        p.alias("p_relevant"), (F.lit(1.0) - p).alias("p_not_relevant"))


def random_label_fill(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Missing labels filled by repeatable random draws at the observed relevance rate."""
    rows = _archive(spark, root).select("archive_row", label_value("label").alias("label"))
    return lb.fill_random_labels(rows, seed).select("archive_row", "label", "filled")


def relevant_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: rows, labelled rows, relevant rows and the relevant share."""
    label = label_value("label")
    per = _archive(spark, root).groupBy(channel_title("title").alias("channel")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(label).alias("labelled"),
        F.count_if(label == 1).alias("relevant"))
    return per.withColumn("relevant_share",
                          F.when(F.col("labelled") > 0, F.col("relevant") / F.col("labelled")))


def relevant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows labelled relevant (label text a number equal to 1), columns unchanged."""
    return _archive(spark, root).filter(label_value("label") == 1)


def export_relevants(spark: SparkSession, root: str, targets: list[str] | None = None) -> DataFrame:
    """Write every relevant stored row as CSV to each target and return the rows.

    Without targets, one fresh folder under the shared checkpoint folder is used.
    """
    rows = relevant_rows(spark, root)
    targets = targets or [scratch_dir(spark, "relevant-export")]
    statuses = write_all(rows, targets, "csv")
    for status in statuses:
        LOG.info("relevant export to %s: %s", status.target, "written" if status.ok else status.error)
    failed = [s for s in statuses if not s.ok]
    if len(failed) == len(statuses):
        raise RuntimeError(f"no export target could be written: {failed}")
    return rows.select(*ARCHIVE_EXPORT_COLUMNS)


def write_all_targets(spark: SparkSession, root: str, targets: list[str] | None = None) -> DataFrame:
    """Write the stored table to several targets and report a status per target.

    Without targets, a fresh local-style folder plus one unreachable target show
    both outcomes.
    """
    rows = _archive(spark, root)
    if targets is None:
        base = scratch_dir(spark, "targets")
        targets = [f"{base}/primary", "unreachable-store://no-such-bucket/remote"]
    statuses = write_all(rows, targets, "csv")
    data = [(s.target, s.format, s.ok, s.error) for s in statuses]
    return spark.createDataFrame(data, "target string, format string, ok boolean, error string")


# Expected results as DuckDB SQL over the same tables.
_VALID = "(SELECT * FROM label_events WHERE label IN (0, 1))"
LATEST_LABEL_SQL = (
    f"SELECT username, message_id, label, labelled_at, event_id, events, conflicting FROM (SELECT *, "
    f"row_number() OVER (PARTITION BY username, message_id ORDER BY labelled_at DESC, event_id DESC) AS rn, "
    f"count(*) OVER (PARTITION BY username, message_id) AS events, min(label) OVER (PARTITION BY username, "
    f"message_id) <> max(label) OVER (PARTITION BY username, message_id) AS conflicting FROM {_VALID}) WHERE rn = 1")
LABEL_MESSAGES_SQL = (
    f"SELECT m.archive_row, m.message_id, m.username, CAST(coalesce(e.label, {_sql.label('m.label')}) AS INTEGER) "
    f"AS label, e.labelled_at FROM message_archive m LEFT JOIN LATERAL (SELECT label, labelled_at FROM {_VALID} v "
    f"WHERE v.message_id = m.message_id AND (v.username IS NULL OR v.username = m.username) "
    f"ORDER BY labelled_at DESC, event_id DESC LIMIT 1) e ON true")
APPLY_LABELS_BY_ID_SQL = (
    f"SELECT m.archive_row, m.message_id, m.username, CAST(coalesce(e.label, {_sql.label('m.label')}) AS INTEGER) "
    f"AS label FROM message_archive m LEFT JOIN LATERAL (SELECT label FROM {_VALID} v WHERE v.message_id = "
    f"m.message_id ORDER BY labelled_at DESC, event_id DESC LIMIT 1) e ON true")
LABEL_REQUESTS_MATCHED_SQL = (
    "SELECT e.event_id, e.message_id, e.username, e.label, count(*) AS matched_rows FROM label_events e "
    "JOIN message_archive m ON m.message_id = e.message_id AND (e.username IS NULL OR e.username = m.username) "
    "GROUP BY e.event_id, e.message_id, e.username, e.label")
LABELLED_SPLIT_SQL = (f"SELECT archive_row, {_sql.label('label')} AS label, CASE WHEN {_sql.label('label')} IS NOT "
                      f"NULL THEN 'labelled' ELSE 'unlabelled' END AS part FROM message_archive")
LABEL_DISTRIBUTION_SQL = (
    f"SELECT relevant, total_labelled - relevant AS not_relevant, total_labelled, unlabelled, CASE WHEN "
    f"total_labelled > 0 THEN relevant / total_labelled END AS p_relevant, CASE WHEN total_labelled > 0 THEN "
    f"1 - relevant / total_labelled END AS p_not_relevant FROM (SELECT count(*) FILTER (WHERE l = 1) AS relevant, "
    f"count(l) AS total_labelled, count(*) FILTER (WHERE l IS NULL) AS unlabelled FROM (SELECT "
    f"{_sql.label('label')} AS l FROM message_archive))")
RELEVANT_BY_CHANNEL_SQL = (
    f"SELECT channel, count(*) AS messages, count(l) AS labelled, count(*) FILTER (WHERE l = 1) AS relevant, "
    f"CASE WHEN count(l) > 0 THEN count(*) FILTER (WHERE l = 1) / count(l) END AS relevant_share FROM (SELECT "
    f"{_sql.channel('title')} AS channel, {_sql.label('label')} AS l FROM message_archive) GROUP BY channel")
EXPORT_RELEVANTS_SQL = (f"SELECT archive_row, message_id, username, channel_id, title, message_text, date_sent, "
                        f"views, score, url, label FROM message_archive WHERE {_sql.number('label')} = 1")
UNMATCHED_LABEL_EVENTS_SQL = (
    "SELECT * FROM label_events e WHERE NOT EXISTS (SELECT 1 FROM message_archive m WHERE m.message_id = "
    "e.message_id AND (e.username IS NULL OR e.username = m.username))")
