"""DuckDB fragments of the value rules, used to state expected query results as
SQL beside each job (tests run that SQL over the same tables and compare)."""

from __future__ import annotations

from chanscope.functions.values import NUMBER_PATTERN, UNKNOWN_CHANNEL, WALL_CLOCK_PATTERN


def number(text: str) -> str:
    raw = f"try_cast(regexp_extract({text}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def label(text: str) -> str:
    return f"(CASE {number(text)} WHEN 1 THEN 1 WHEN 0 THEN 0 END)"


def wall_clock(text: str) -> str:
    day = f"regexp_extract({text}, '{WALL_CLOCK_PATTERN}', 1)"
    time = f"regexp_extract({text}, '{WALL_CLOCK_PATTERN}', 2)"
    return f"try_cast({day} || ' ' || {time} AS TIMESTAMP)"


def channel(title: str) -> str:
    return f"(CASE WHEN {title} IS NULL OR {title} = '' THEN '{UNKNOWN_CHANNEL}' ELSE {title} END)"


STORED_VIEW = (f"(SELECT *, {channel('title')} AS channel, {wall_clock('date_sent')} AS date, "
               f"{number('score')} AS score_value, {label('label')} AS label_value FROM message_archive)")
TIES = "message_id ASC, username ASC NULLS FIRST, archive_row ASC"
def latest_dated(tie_break: str = "") -> str:
    return ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, message_id "
            f"ORDER BY fetch_run_id DESC, fetched_at DESC, views DESC NULLS LAST{tie_break}) AS rn "
            "FROM fetched_messages WHERE date_sent IS NOT NULL) WHERE rn = 1)")


def scored(tie_break: str = "") -> str:
    latest = latest_dated(tie_break)
    return (f"(SELECT m.*, CAST(m.date_sent AS DATE) AS day, a.average_views, "
            f"CASE WHEN a.average_views > 0 THEN coalesce(m.views, 0) / a.average_views ELSE 0 END AS score, "
            f"CASE WHEN a.average_views > 0 THEN coalesce(m.views, 0) - a.average_views ELSE 0 END "
            f"AS average_difference FROM {latest} m JOIN (SELECT channel_id, CAST(date_sent AS DATE) AS day, "
            f"coalesce(avg(views), 0) AS average_views FROM {latest} GROUP BY ALL) a "
            f"ON m.channel_id = a.channel_id AND CAST(m.date_sent AS DATE) = a.day)")


LATEST_DATED = latest_dated()
SCORED = scored()
LATEST_RUN = "(SELECT max(fetch_run_id) FROM fetched_messages)"
FIRST_STORED = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY username, message_id "
                "ORDER BY archive_row) AS rn FROM message_archive) WHERE rn = 1)")
# Lower-casing: U+0130 becomes 'i' plus a combining dot in Java and Python, plain 'i' in DuckDB.
CLEANED = (r"trim(regexp_replace(regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace("
           r"coalesce(message_text, ''), '(http|www)\S+', '', 'g'), '[@#][\p{L}\p{N}_]+', '', 'g'), "
           r"'[^\p{L}\p{N}_]', ' ', 'g'), chr(304), 'i' || chr(775))), '\p{Nd}+', '', 'g'), '\s+', ' ', 'g'))")
TOKENS = f"list_filter(string_split({CLEANED}, ' '), lambda t: t <> '')"
ARCHIVE_PAIRS = (f"(SELECT {label('label')} AS y_true, coalesce({number('score')}, 0) AS score, "
                 f"CAST(coalesce({number('score')}, 0) >= 1.0 AS INTEGER) AS y_pred FROM message_archive "
                 f"WHERE {label('label')} IS NOT NULL)")
