"""Value rules of the stored message table.

The stored table is read back from text files, so numbers, labels and dates
arrive as text. These expressions turn them into typed values without ever
failing a job: anything malformed becomes NULL, which sorts last under
descending order and fails every comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CHANNEL = "Desconocido"  # title shown for a channel without one

# A finite decimal number with optional sign, fraction and exponent, spaces
# around allowed. Checked before the cast because Spark's cast also accepts
# Java forms such as '1d', 'NaN' and 'Infinity'.
NUMBER_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"

# 'yyyy-MM-dd HH:mm:ss' or with 'T', optional fraction, optional zone offset.
WALL_CLOCK_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"
)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(text: Column | str) -> Column:
    """Text to double when it is a finite decimal number, else NULL."""
    raw = F.regexp_extract(_col(text), NUMBER_PATTERN, 1)
    value = raw.try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def label_value(text: Column | str) -> Column:
    """Stored label text as 0/1 ('1', '1.0' -> 1; '0', '0.0' -> 0), else NULL."""
    n = finite_number(text)
    return F.when(n == 1.0, F.lit(1)).when(n == 0.0, F.lit(0)).cast("int")


def wall_clock(text: Column | str) -> Column:
    """Date text to timestamp_ntz keeping the wall clock; an offset is dropped, not applied."""
    c = _col(text)
    day = F.regexp_extract(c, WALL_CLOCK_PATTERN, 1)
    time = F.regexp_extract(c, WALL_CLOCK_PATTERN, 2)
    return F.concat_ws(" ", day, time).try_cast("timestamp_ntz")


def channel_title(title: Column | str) -> Column:
    """Channel as shown and filtered: NULL or '' becomes 'Desconocido'."""
    c = _col(title)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_CHANNEL)).otherwise(c)


def empty_as_null(c: Column | str) -> Column:
    """'' as NULL; every other value (also blanks) unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def display_score(score: Column | str) -> Column:
    """Score as on a message card: 'N/A', or two decimals and an 'x' ('1.50x')."""
    s = _col(score)
    return F.when(s.isNull(), F.lit("N/A")).otherwise(F.format_string("%.2fx", s))
