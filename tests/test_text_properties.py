"""Text cleaning on generated strings against a direct implementation of the
rules with Python's regex module, plus the laws of the cleaned text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chanscope.functions.text import clean_text, split_tokens

ALPHABET = list("abcXYZ019 \n\t.,!?@#_/:-'\"") + list("áéñüÑÀ") + list("абвЖЩ") + ["🔴", "İ", "́"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40),
                           st.sampled_from(["http://a.b/c", "see www.x.y", "@user_1 #tag2", "x2024y"])),
                 min_size=1, max_size=25)


def clean_directly(text):
    t = text or ""
    t = regex.sub(r"(http|www)\S+", "", t)
    t = regex.sub(r"[@#][\p{L}\p{N}_]+", "", t)
    t = regex.sub(r"[^\p{L}\p{N}_]", " ", t)
    t = t.lower()
    t = regex.sub(r"\p{Nd}+", "", t)
    t = regex.sub(r"\s+", " ", t)
    return t.strip(" ")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_cleaning_matches_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", clean_text("t").alias("c"), split_tokens(clean_text("t")).alias("k")).orderBy("i").collect()
    for value, row in zip(values, rows):
        assert row.c == clean_directly(value)
        assert row.k == [w for w in row.c.split(" ") if w]
        assert "  " not in row.c and row.c == row.c.strip(" ")
        assert not any(ch.isdigit() for ch in row.c)
