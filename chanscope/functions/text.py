"""Text cleaning and tokenising for the relevance model.

Word characters are Unicode letters, digits and '_' (a combining mark is not
one). Java's ``\\w`` is ASCII-only, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning steps, applied in this order.
LINK_PATTERN = r"(?U)(http|www)\S+"          # a link with the rest of its non-space run
HANDLE_PATTERN = r"[@#][\p{L}\p{N}_]+"       # @mentions and #tags
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]"         # every other non-word character
DIGITS_PATTERN = r"\p{Nd}+"                  # runs of decimal digits
SPACES_PATTERN = r"(?U)\s+"                  # white-space runs


def clean_text(text: Column | str) -> Column:
    """Normalised text: links, handles, punctuation and digits removed, lower case, single spaces."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.coalesce(c, F.lit(""))
    c = F.regexp_replace(c, LINK_PATTERN, "")
    c = F.regexp_replace(c, HANDLE_PATTERN, "")
    c = F.regexp_replace(c, NON_WORD_PATTERN, " ")
    c = F.lower(c)
    c = F.regexp_replace(c, DIGITS_PATTERN, "")
    c = F.regexp_replace(c, SPACES_PATTERN, " ")
    return F.trim(c)


def split_tokens(cleaned: Column | str) -> Column:
    """Tokens of cleaned text in order, repeats kept; [] for empty text."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.filter(F.split(c, " "), lambda t: t != "")
