"""Value rules on small hand-made rows, including malformed ones."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from chanscope.functions.links import embed_snippet, message_url, post_ref
from chanscope.functions.media import media_type
from chanscope.functions.text import clean_text, split_tokens
from chanscope.functions.values import channel_title, display_score, finite_number, label_value, wall_clock
from chanscope.plans.values import parse_dates
from chanscope.schema import MEDIA


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_finite_number(spark):
    values = ["a", "NaN", "", "2.5", " 3 ", "1d", "Infinity", "-1e400", "1e3", ".5", "n/a", None]
    got = [r[0] for r in one_column(spark, values).select(finite_number("v")).collect()]
    assert got == [None, None, None, 2.5, 3.0, None, None, None, 1000.0, 0.5, None, None]


def test_label_value(spark):
    values = ["1", "1.0", "0", "0.0", "", None, "2", "x", "-1", " 1 "]
    got = [r[0] for r in one_column(spark, values).select(label_value("v")).collect()]
    assert got == [1, 1, 0, 0, None, None, None, None, None, 1]


def test_wall_clock_drops_offset(spark):
    values = ["2025-01-01 10:00:00+03:00", "2025-01-01T10:00:00", "2025-01-01 10:00:00.250000+00:00",
              "NaT", "", "bad", None, "2025-02-30 10:00:00", "2025-01-01"]
    got = [r[0] for r in one_column(spark, values).select(wall_clock("v")).collect()]
    assert got == [dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10),
                   dt.datetime(2025, 1, 1, 10, 0, 0, 250000), None, None, None, None, None, None]


def test_channel_title(spark):
    got = [r[0] for r in one_column(spark, [None, "", "  A ", "B"]).select(channel_title("v")).collect()]
    assert got == ["Desconocido", "Desconocido", "  A ", "B"]


def test_display_score(spark):
    got = [r[0] for r in one_column(spark, [None, 1.5, 2.0, 0.333], "double").select(display_score("v")).collect()]
    assert got == ["N/A", "1.50x", "2.00x", "0.33x"]


def test_clean_text_example_and_laws(spark):
    texts = ["See https://x.y/z @bob #tag Ñandú_1 2024!", "wwwexample.com/a b", "Ab\n\tCD  éF ÀÉ",
             "Привет, МИР 42", "áb", None, "", "Ωmega_2 x"]
    df = one_column(spark, texts).select(clean_text("v").alias("c"))
    got = [r[0] for r in df.collect()]
    assert got[0] == "see ñandú_"
    assert got[1] == "b"
    assert got[2] == "ab cd éf àé"
    assert got[3] == "привет мир"
    assert got[4] == "a b"  # a combining mark is not a word character
    assert got[5] == "" and got[6] == ""
    again = [r[0] for r in df.select(clean_text("c")).collect()]
    assert again == got
    for c in got:
        assert c == c.lower() and "  " not in c and not any(ch.isdigit() for ch in c)


def test_tokens_never_nan(spark):
    got = [r[0] for r in one_column(spark, [None, "", "a b  c"]).select(split_tokens(clean_text("v"))).collect()]
    assert got == [[], [], ["a", "b", "c"]]


def test_media_types(spark):
    rows = [
        (("Document", [("duration", None), ("video", None)], 10, "c"),),
        (("Document", [], 1, None),),
        (("Document", None, 1, None),),
        (("Document", [("audio", True)], 1, None),),
        (("Document", [("audio", False), ("video", None)], 1, None),),
        (("Document", [("sticker", None)], 1, None),),
        (("Document", [("gif", None)], 1, None),),
        (("WebPage", None, None, None),),
        (("Photo", None, None, None),),
        (("Dice", None, None, None),),
        (None,),
    ]
    df = spark.createDataFrame(rows, f"m {MEDIA.simpleString()}")
    got = [r[0] for r in df.select(media_type("m")).collect()]
    assert got == ["Video", "Document", "Document", "Voice", "Audio", "Sticker", "GIF", "Webpage", "Photo",
                   "Dice", ""]


def test_links_and_post_reference(spark):
    df = spark.createDataFrame([("chan", 5, 7), (None, 5, 8), ("", 6, 9)], "u string, c long, m long")
    out = df.select(message_url(F.col("u"), F.col("c"), F.col("m")).alias("url"),
                    embed_snippet(F.col("u"), F.col("c"), F.col("m")).alias("embed"))
    rows = out.collect()
    assert rows[0]["url"].endswith("/chan/7") and rows[1]["url"].endswith("/5/8") and rows[2]["url"].endswith("/6/9")
    refs = out.select(post_ref(F.col("embed"))).collect()
    assert [r[0] for r in refs] == ["chan/7", "5/8", "6/9"]
    missing = spark.createDataFrame([("no attribute here",), ('data-channel-post="open',), (None,)], "e string")
    assert [r[0] for r in missing.select(post_ref(F.col("e"))).collect()] == [None, None, None]


def test_dates_that_fail_to_parse_are_counted(spark, odd):
    failures = Observation("dates")
    rows = parse_dates(spark, odd, failures).collect()
    assert failures.get["failed"] == sum(row.failed for row in rows) > 0
