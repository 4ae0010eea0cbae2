"""Finds personal data in texts, and words near it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the protected values. A word beside
such a value can reveal it even when the value itself is masked. How much it reveals is estimated from the
corpus: the information that word w gives about value v is log2(p(w, v) / (p(w) p(v))), and v itself carries
-log2 p(v). A word that gives away more than the share ``GENERALISE`` of that is replaced by a placeholder, one
above ``REMOVE`` is removed. Only words that stand beside the same value in ``CONTEXTS`` different surroundings
count, so that copies of one text prove nothing. Such a word is then replaced wherever it stands, in texts without
the value too.

Everything is built from SQL functions. Positions count code points, with exclusive ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.tables import saved
from chanscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")  # in the order of spans that start together; words come last
WORD_KIND = "term"

# Possessive repeats and the look-behinds keep the search linear in the length of a text; they don't change
# what is found, as no match can start within a run of its first characters unless one has just ended there.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"(?<!\p{L})\p{L}{3,}(?!\p{L})"

SURROUNDINGS = 48  # characters looked at on either side of a value
CONTEXTS = 3
GENERALISE = 0.8
REMOVE = 0.95


def lowered(text: Column) -> Column:
    """The text in lower case with all positions kept: only İ would become two characters."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def matches(text: Column, pattern: str | Column) -> Column:
    """Array of (start, end, value) of all matches. The parts between matches give the positions."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    span = lambda start, end, value: F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
    nothing = F.filter(F.array(span(F.lit(0), F.lit(0), F.lit(""))), lambda s: F.lit(False))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["value"]))).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def protected_values(text: Column) -> Column:
    """Array of (start, place of the kind, end, kind, value), sorted."""
    found = []
    for place, kind in enumerate(KINDS):
        sign = text.contains("@") if kind == "email" else text.rlike("[0-9]")
        true = F.filter(matches(text, PATTERNS[kind]), lambda s: valid(kind, s["value"]))
        spans = F.transform(true, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value")))
        found.append(F.when(sign, spans).otherwise(F.filter(spans, lambda s: F.lit(False))))
    return F.array_sort(F.concat(*found))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(words: Column, spans: Column) -> Column:
    """The words that are no part of a protected value."""
    return F.filter(words, lambda w: ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))


def nearby_words(text: Column, spans: Column) -> Column:
    """For each protected value the words around it that are no part of a protected value."""
    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - SURROUNDINGS, F.lit(0))
        last = F.least(span["end"] + SURROUNDINGS, F.char_length(text))
        window = F.substring(text, first + 1, last - first)
        words = F.transform(matches(lowered(window), WORD), lambda w: F.struct(
            (w["start"] + first).alias("start"), (w["end"] + first).alias("end"), w["value"].alias("word")))
        # What touches an end of the window may be cut, unless the text starts or ends there.
        whole = F.filter(words, lambda w: ((w["start"] > first) | (first == 0))
                         & ((w["end"] < last) | (last == F.char_length(text))))
        return F.struct(F.xxhash64(span["kind"], F.lower(span["value"])).alias("entity"),
                        F.xxhash64(window).alias("context"), apart_from(whole, spans)["word"].alias("words"))

    return F.transform(spans, around)


def words_of_texts(rows: DataFrame) -> DataFrame:
    """_row, word: every word of each text once."""
    return rows.select("_row", F.explode(F.array_distinct(F.split(lowered(F.col("text")), r"[^\p{L}]++"))).alias("word"))


def revealing_words(rows: DataFrame, beside: DataFrame) -> DataFrame:
    """word, disclosure: words that give away at least ``GENERALISE`` of a protected value, and the most they do.

    ``beside`` has a row (_row, entity, context, word) for each word beside a value, ``rows`` all texts.
    """
    pairs = beside.groupBy("entity", "word").agg(F.countDistinct("context").alias("contexts"),
                                                 F.countDistinct("_row").alias("together"))
    entities = beside.groupBy("entity").agg(F.countDistinct("_row").alias("with_entity"))
    words = words_of_texts(rows).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    share = lambda count: F.col(count) / F.col("total")
    information = F.log2(share("together") / (share("with_word") * share("with_entity")))
    return (
        pairs.where(F.col("contexts") >= CONTEXTS).join(words, "word").join(entities, "entity")
        .join(F.broadcast(total))  # one row
        .where(F.col("with_entity") < F.col("total"))
        .select("word", (information / -F.log2(share("with_entity"))).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE)
        .groupBy("word").agg(F.max("disclosure").alias("disclosure"))
    )


def places(text: Column, words: Column, spans: Column) -> Column:
    """Array of (start, end, disclosure) of all places of ``words`` (a map to their disclosure) outside of ``spans``."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(words), "|"), F.lit(r")(?!\p{L})"))
    return F.transform(apart_from(matches(lowered(text), pattern), spans), lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), words[w["value"]].alias("disclosure")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as its text and a struct ``row`` of the other columns, with the arrays ``base``
    (protected values) and ``words`` (revealing words: start, end, disclosure).

    A null text counts as empty. Repeated rows are texts of their own.
    """
    rows = saved(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("base", protected_values(F.coalesce("text", F.lit(""))))
    )
    beside = saved(
        rows.where(F.size("base") > 0)
        .select("_row", F.explode(nearby_words(F.col("text"), F.col("base"))).alias("near"))
        .select("_row", "near.entity", "near.context", F.explode("near.words").alias("word"))
    )
    # Both are saved so that the planner knows how small they are before it moves any text.
    revealing = saved(revealing_words(rows, beside))
    held = saved(words_of_texts(rows).join(revealing, "word").groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "disclosure"))).alias("held")))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return rows.join(held, "_row", "left").select(
        "row", "text", "base",
        F.when(F.col("held").isNull(), none).otherwise(places(F.col("text"), F.col("held"), F.col("base"))).alias("words"))


def as_spans(words: Column) -> Column:
    return F.transform(words, lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("place"), w["end"].alias("end"),
        F.lit(WORD_KIND).alias("kind"), F.when(w["disclosure"] >= REMOVE, "").otherwise("<TERM>").alias("value")))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its ``value``; what overlaps an earlier span goes with it."""
    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(between, span["value"])).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], new).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values replaced by their kind (``<EMAIL>``) and revealing words generalised or
    removed in ``text``. Null texts stay null."""
    named = F.transform("base", lambda s: F.struct(
        s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("value")))
    spans = F.array_sort(F.concat(named, as_spans(F.col("words"))))
    clean = F.when(F.size(spans) == 0, F.col("text")).otherwise(masked(F.col("text"), spans))
    return find_personal_data(docs).select(
        *[clean.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document of the ``documents`` table: counts, a digest of what patterns find, and all
    spans with revealing words."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *map(count, KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", as_spans(F.col("words"))))).alias("spans"))
