"""Search of the stored messages: optional filters, sort orders and paging.

Arguments are validated on the driver before any Spark work (a bad bound is a
``ValueError``). Filters fold into one predicate over the typed columns of
``stored_view``; sorting a page is a top-k (``TakeOrderedAndProject``), and the
total is counted by an independent aggregate.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.values import UNKNOWN_CHANNEL
from chanscope.operators.ranking import with_global_rank, with_page_rank

DEFAULT_PAGE_SIZE = 24
MAX_PAGE_SIZE = 100
FAR_OFFSET = 50_000  # rows skipped from which a page comes from a full ranking
LANDING_SIZE = 48
LOAD_MORE_STEP = 24
SORT_KEYS = ("score", "views", "date", "channel")
# Media filter words of the search form and the stored media type they mean.
MEDIA_ALIASES = {"text": "", "link": "webpage"}

_INT_TEXT = re.compile(r"^[+-]?\d+$")
_NUM_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _given(value) -> bool:
    if value is None:
        return False
    if isinstance(value, str):
        return value.strip() != ""
    if isinstance(value, float) and math.isnan(value):
        return False
    return True


def _as_int(value) -> int | None:
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value.is_integer() else None
    if isinstance(value, str) and _INT_TEXT.match(value.strip()):
        return int(value.strip())
    return None


def normalise_page(page=None) -> int:
    """Page number: integer >= 1, anything else 1."""
    p = _as_int(page)
    return p if p is not None and p >= 1 else 1


def normalise_per_page(per_page=None) -> int:
    """Page size: integer clamped to 1..100, missing or non-integer 24."""
    n = _as_int(per_page)
    if n is None:
        return DEFAULT_PAGE_SIZE
    return min(max(n, 1), MAX_PAGE_SIZE)


def _as_day(value, what: str) -> dt.date | None:
    if not _given(value):
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"{what} is not a yyyy-MM-dd date: {value!r}") from exc


def _as_bound(value, what: str) -> float | None:
    if not _given(value):
        return None
    if isinstance(value, bool):
        raise ValueError(f"{what} is not a number: {value!r}")
    if isinstance(value, (int, float)):
        number = float(value)
    elif isinstance(value, str) and _NUM_TEXT.match(value):
        number = float(value)
    else:
        raise ValueError(f"{what} is not a number: {value!r}")
    if not math.isfinite(number):
        raise ValueError(f"{what} is not a finite number: {value!r}")
    return number


def parse_channels(channel) -> tuple[str, ...] | None:
    """A list of titles, or one comma-separated string (empty parts skipped, parts not trimmed)."""
    if channel is None:
        return None
    if isinstance(channel, str):
        parts = tuple(p for p in channel.split(",") if p != "")
    else:
        parts = tuple(str(c) for c in channel if c is not None and str(c) != "")
    return parts or None


def normalise_media(media) -> str | None:
    if not _given(media):
        return None
    kind = str(media).strip().lower()
    return MEDIA_ALIASES.get(kind, kind)


@dataclass(frozen=True)
class SearchRequest:
    """A validated search: every filter optional, sort and paging normalised."""

    start: dt.date | None = None
    end: dt.date | None = None
    channels: tuple[str, ...] | None = None
    score_min: float | None = None
    score_max: float | None = None
    media: str | None = None
    sort: str = "score"
    page: int = 1
    per_page: int = DEFAULT_PAGE_SIZE

    @classmethod
    def of(cls, start=None, end=None, channel=None, score_min=None, score_max=None,
           media_type=None, sort_by=None, page=None, per_page=None) -> SearchRequest:
        """Validate raw arguments; raises ``ValueError`` for bad or crossed bounds."""
        s, e = _as_day(start, "start"), _as_day(end, "end")
        lo, hi = _as_bound(score_min, "score_min"), _as_bound(score_max, "score_max")
        if s is not None and e is not None and s > e:
            raise ValueError(f"start {s} is after end {e}")
        if lo is not None and hi is not None and lo > hi:
            raise ValueError(f"score_min {lo} is above score_max {hi}")
        sort = str(sort_by).strip().lower() if _given(sort_by) else "score"
        return cls(
            start=s, end=e, channels=parse_channels(channel), score_min=lo, score_max=hi,
            media=normalise_media(media_type), sort=sort if sort in SORT_KEYS else "score",
            page=normalise_page(page), per_page=normalise_per_page(per_page),
        )

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.per_page


def date_predicate(start: dt.date | None, end: dt.date | None, date: Column | None = None) -> Column:
    """Day of ``date`` within start..end, both days whole; any bound drops NULL dates."""
    day = F.to_date(date if date is not None else F.col("date"))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def channel_predicate(channels) -> Column:
    """Channel in ``channels``, stated on the raw ``title`` so that it reaches the
    Parquet scan: the shown channel equals the title unless the title is NULL or
    '' (shown as 'Desconocido')."""
    names = list(channels)
    title = F.col("title")
    cond = title.isin(names)
    if UNKNOWN_CHANNEL in names:
        cond = cond | title.isNull() | (title == "")
    return cond


def search_predicate(req: SearchRequest) -> Column:
    """All given filters of ``req`` as one predicate over ``stored_view`` columns."""
    cond = date_predicate(req.start, req.end)
    if req.channels:
        cond = cond & channel_predicate(req.channels)
    if req.score_min is not None:
        cond = cond & (F.col("score_value") >= F.lit(req.score_min))
    if req.score_max is not None:
        cond = cond & (F.col("score_value") <= F.lit(req.score_max))
    if req.media is not None:
        cond = cond & (F.lower(F.col("media_type")) == F.lit(req.media))
    return cond


def tie_order() -> list[Column]:
    """Tie order of every ranking: message_id, username (NULL first), archive_row."""
    return [F.col("message_id").asc(), F.col("username").asc_nulls_first(), F.col("archive_row").asc()]


def sort_order(sort: str = "score") -> list[Column]:
    """Total order of a sort key: the key (descending nulls last, channel ascending) then ties."""
    if sort == "views":
        head = F.col("views").desc_nulls_last()
    elif sort == "date":
        head = F.col("date").desc_nulls_last()
    elif sort == "channel":
        head = F.col("channel").asc()
    else:
        head = F.col("score_value").desc_nulls_last()
    return [head, *tie_order()]


def page_of(rows: DataFrame, order: list[Column], offset: int, size: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+size of ``order``, without the message text.

    Near pages are a top-k. Far ones, where every partition would send offset + size rows to one task, are cut
    out of a ranking of the whole table.
    """
    rows = rows.drop("message_text")
    if offset > FAR_OFFSET:
        return with_global_rank(rows, order).where(F.col("rank").between(offset + 1, offset + size))
    top = rows.orderBy(*order).offset(offset).limit(size) if offset else rows.orderBy(*order).limit(size)
    return with_page_rank(top, order, offset)
