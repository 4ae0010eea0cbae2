"""Saved search requests: validation as DataFrame expressions, and answering
all valid requests at once.

Requests that differ in their page only are one search. Stored rows are ranked
once for every sort in use. A search reads the top of its ranking and goes
further down only while its filters have left too few rows. What it keeps are
the places of the rows it finds, no more than its pages need, so that disk and
shuffles follow the length of the answers and not searches times rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.values import finite_number
from chanscope.operators.ranking import with_global_rank
from chanscope.operators.search import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE, MEDIA_ALIASES, SORT_KEYS, tie_order
from chanscope.session import ensure_checkpoint_dir

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_TEXT = r"^[+-]?\d+$"
LARGEST_PAGE = 2**31 - 1  # of the page column; no table has more pages
FIRST_BAND = 1024  # rows of a ranking that every search of it reads
GROWTH = 64
PIECE = 1 << 18  # most rows of a ranking that one task looks through at a time
NO_DAY = -(1 << 31)  # stands for the day of rows without a date
LAST_DAY = (1 << 31) - 1


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _day(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def _integer(text: Column) -> Column:
    """Whole number of any length, kept within the range of the int type."""
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("double"))
    within = F.greatest(F.least(value, F.lit(float(LARGEST_PAGE))), F.lit(-float(LARGEST_PAGE)))
    return F.when(value.isNotNull(), within).cast("int")


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: normalised values, ``valid`` and the first failed check as ``reason``."""
    t = {c: F.trim(F.col(c)) for c in ("date_start", "date_end", "score_min", "score_max", "media_type",
                                       "sort_by", "page", "per_page")}
    start, end = _day(t["date_start"]), _day(t["date_end"])
    lo, hi = finite_number(t["score_min"]), finite_number(t["score_max"])
    bad_date = (_given(t["date_start"]) & start.isNull()) | (_given(t["date_end"]) & end.isNull())
    bad_score = (_given(t["score_min"]) & lo.isNull()) | (_given(t["score_max"]) & hi.isNull())
    reason = (
        F.when(bad_date, F.lit("bad_date"))
        .when(bad_score, F.lit("bad_score"))
        .when(start > end, F.lit("date_order"))
        .when(lo > hi, F.lit("score_order"))
    )
    channel = F.col("channel")
    split = F.filter(F.split(channel, ",", -1), lambda p: p != "")
    channels = F.when(F.col("channel_list").isNotNull(), F.col("channel_list")).when(_given(channel), split)
    media_text = F.lower(t["media_type"])
    media = F.when(_given(t["media_type"]), media_text)
    for word, stored in MEDIA_ALIASES.items():
        media = F.when(media_text == word, F.lit(stored)).otherwise(media)
    media = F.when(_given(t["media_type"]), media)
    sort = F.lower(t["sort_by"])
    sort = F.when(sort.isin(*SORT_KEYS), sort).otherwise(F.lit("score"))
    page = _integer(t["page"])
    page = F.when(page >= 1, page).otherwise(F.lit(1))
    per_page = _integer(t["per_page"])
    per_page = F.when(per_page.isNull(), F.lit(DEFAULT_PAGE_SIZE)).otherwise(
        F.least(F.greatest(per_page, F.lit(1)), F.lit(MAX_PAGE_SIZE)))
    return requests.select(
        "request_id", reason.isNull().alias("valid"), reason.alias("reason"),
        start.alias("start_day"), end.alias("end_day"), lo.alias("score_min"), hi.alias("score_max"),
        channels.alias("channels"), media.alias("media"), sort.alias("sort"),
        page.cast("int").alias("page"), per_page.cast("int").alias("per_page"))


def _searches(validated: DataFrame) -> DataFrame:
    """Valid requests with ``search``, equal for requests that differ in their page only."""
    channels = F.when(F.size("channels") > 0, F.array_sort(F.array_distinct("channels")))
    valid = validated.filter("valid").withColumn("channels", channels)
    alike = Window.partitionBy("start_day", "end_day", "score_min", "score_max", "channels", "media", "sort")
    return valid.withColumn("search", F.min("request_id").over(alike)).withColumn(
        "last", F.col("page").cast("long") * F.col("per_page"))


def _order(sort: Column) -> list[Column]:
    """Order of rows under their ``sort``: numbers descending for score, views and date, else the channel ascending."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("date"))
    number = (
        F.when(sort == "score", F.col("score_value"))
        .when(sort == "views", F.col("views").cast("double"))
        .when(sort == "date", micros.cast("double"))
    )
    text = F.when(sort == "channel", F.col("channel"))
    return [number.desc_nulls_last(), text.asc_nulls_last(), *tie_order()]


def _ranked_lists(rows: DataFrame, sorts: list[str]) -> DataFrame:
    """Every row in the ranking of each sort in use, with its ``place``, ``band`` and ``piece``.

    Band 0 holds the first ``FIRST_BAND`` rows of a ranking, and each further band reaches ``GROWTH`` times as far.
    Places come from one sort of all rankings, so they never repeat.
    """
    listed = rows.select("*", F.explode(F.array(*map(F.lit, sorts)).cast("array<string>")).alias("sort"))
    number, text, *ties = _order(F.col("sort"))
    slim = listed.select(
        "sort", "archive_row", "message_id", "username", "score_value", "views", "date", "channel",
        F.lower("media_type").alias("media_type"))
    ranked = with_global_rank(slim, [F.col("sort"), number, text, *ties], "place").select(
        "sort", "place", "archive_row", "message_id", "score_value", "channel", "media_type",
        F.coalesce(F.unix_date(F.to_date("date")), F.lit(NO_DAY)).alias("day"))
    starts = ranked.groupBy("sort").agg(F.min("place").alias("start"))  # one row per sort
    before = F.col("place") - F.col("start")
    reach = F.greatest((before + 1) / FIRST_BAND, F.lit(1.0))
    return ranked.join(F.broadcast(starts), "sort").withColumns({
        "band": F.ceil(F.log(float(GROWTH), reach) - F.lit(1e-9)).cast("int"),
        "piece": F.floor(before / PIECE).cast("int")}).drop("start")


def _wanted_lists(searches: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per search with the ranking it reads and its filters; none for media that no row has."""
    once = searches.groupBy("search").agg(
        F.max("last").alias("last"),
        *(F.first(c).alias(c) for c in ("start_day", "end_day", "score_min", "score_max", "channels", "media", "sort")))
    stored = rows.select(F.lower("media_type").alias("_media")).distinct()
    known = once.join(stored, F.col("media") == F.col("_media"), "left").filter("media IS NULL OR _media IS NOT NULL")
    unbounded = F.col("start_day").isNull() & F.col("end_day").isNull()  # then rows without a date count as well
    since = F.when(unbounded, F.lit(NO_DAY)).otherwise(F.coalesce(F.unix_date("start_day"), F.lit(NO_DAY + 1)))
    return known.select("search", "last", "sort", "channels", "media", "score_min", "score_max", since.alias("since"),
                        F.coalesce(F.unix_date("end_day"), F.lit(LAST_DAY)).alias("until"))


def _look_through(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Places of the rows that searches find in one piece of a ranking, the first ``most`` of each search."""
    rows = rows.sort_values("place", ignore_index=True)
    place, score, day = (rows[c].to_numpy() for c in ("place", "score_value", "day"))
    media, kinds = pd.factorize(rows["media_type"])
    code = {kind: i for i, kind in enumerate(kinds)}
    everything, nothing = np.arange(len(rows)), np.empty(0, dtype=np.int64)
    of_media = {kind: np.flatnonzero(media == i) for kind, i in code.items()}
    of_channel = rows.groupby("channel").indices
    found = [nothing]
    for s in searches.itertuples(index=False):
        if s.channels is not None:
            at = np.sort(np.concatenate([nothing, *(of_channel.get(c, nothing) for c in s.channels)]))
            if s.media is not None:
                at = at[media[at] == code.get(s.media, -2)]
        else:
            at = everything if s.media is None else of_media.get(s.media, nothing)
        if s.since > NO_DAY or s.until < LAST_DAY:
            days = day[at]
            at = at[(days >= s.since) & (days <= s.until)]
        if s.score_min == s.score_min:  # not NaN
            at = at[score[at] >= s.score_min]
        if s.score_max == s.score_max:
            at = at[score[at] <= s.score_max]
        found.append(place[at[:s.most]])
    lengths = np.array([len(f) for f in found[1:]], dtype=np.int64)
    return pd.DataFrame({"search": np.repeat(searches["search"].to_numpy(), lengths),
                         "place": np.concatenate(found)})


def _matches(wanted: DataFrame, lists: DataFrame) -> DataFrame:
    """(search, place) of the rows that searches find, band by band. A search leaves its ranking as soon as it has
    found enough rows."""
    found = []
    pieces = lists.select("sort", "band", "piece").distinct().checkpoint()
    last_band = pieces.agg(F.max("band")).first()[0] or 0
    pending = wanted.withColumn("found", F.lit(0).cast("long"))
    for band in range(last_band + 1):
        # No search takes more than it lacks, or than a first band holds.
        most = F.greatest(F.col("last") - F.col("found"), F.lit(FIRST_BAND))
        left = pending.withColumn("most", most).join(pieces.filter(F.col("band") == band), "sort")
        right = lists.filter(F.col("band") == band).select("sort", "piece", "place", "score_value", "day", "channel",
                                                           "media_type")
        hits = left.groupBy("sort", "piece").cogroup(right.groupBy("sort", "piece")).applyInPandas(
            _look_through, "search long, place long").checkpoint()
        found.append(hits)
        if band < last_band:
            more = hits.groupBy("search").agg(F.count(F.lit(1)).alias("_more"))
            pending = pending.join(more, "search", "left").withColumn(
                "found", F.col("found") + F.coalesce("_more", F.lit(0))).select(pending.columns).filter(
                F.col("found") < F.col("last")).checkpoint()
    return reduce(DataFrame.unionAll, found)


def answer_requests(validated: DataFrame, rows: DataFrame) -> DataFrame:
    """The requested page of every valid request over ``stored_view`` rows:
    (request_id, rank, archive_row, message_id, score)."""
    ensure_checkpoint_dir(rows.sparkSession)
    searches = _searches(validated).checkpoint()
    sorts = [r["sort"] for r in searches.select("sort").distinct().collect()]  # at most one per sort key
    lists = _ranked_lists(rows, sorts)
    ranked = with_global_rank(_matches(_wanted_lists(searches, rows), lists), [F.col("search"), F.col("place")], "nth")
    starts = ranked.groupBy("search").agg(F.min("nth").alias("start"))
    answers = ranked.join(starts, "search").select("search", "place", (F.col("nth") - F.col("start") + 1).alias("rank"))
    ranks = F.explode(F.sequence(F.col("last") - F.col("per_page") + 1, F.col("last")))  # at most a page of ranks
    asked = searches.select("request_id", "search", ranks.alias("rank")).join(answers, ["search", "rank"])
    return asked.join(lists, "place").select(
        "request_id", "rank", "archive_row", "message_id", F.col("score_value").alias("score"))
