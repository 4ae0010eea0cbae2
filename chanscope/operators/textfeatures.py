"""Text features of the relevance model: tokens, stop words, lemmas, vocabulary, TF-IDF.

Stop words and lemmas come from lookup tables, which are joined with the single tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions.text import clean_text, split_tokens
from chanscope.session import scratch_dir
from chanscope.sinks.files import write_parquet

VOCABULARY_SIZE = 5000
MIN_TERM_LENGTH = 2


def cleaned_texts(docs: DataFrame, id_col: str = "archive_row", text_col: str = "message_text") -> DataFrame:
    return docs.select(id_col, clean_text(text_col).alias("cleaned"))


def tokenised(docs: DataFrame, id_col: str = "archive_row", text_col: str = "message_text") -> DataFrame:
    return docs.select(id_col, split_tokens(clean_text(text_col)).alias("tokens"))


def _looked_up(tokens: DataFrame, lookup: DataFrame, key: Column, word: Column, id_col: str, col: str,
               out: str) -> DataFrame:
    """Lists of tokens with ``word`` in place of each token after a left join on ``key``; NULL words are left out.

    Lists without tokens stay as empty lists.
    """
    placed = tokens.select(id_col, F.posexplode_outer(col).alias("_pos", "_token"))
    joined = placed.join(lookup, key, "left").withColumn("_word", word)
    kept = F.collect_list(F.when(F.col("_word").isNotNull(), F.struct("_pos", "_word")))
    return joined.groupBy(id_col).agg(F.transform(F.array_sort(kept), lambda s: s["_word"]).alias(out))


def without_stop_words(tokens: DataFrame, stop_terms: DataFrame, id_col: str = "archive_row",
                       col: str = "tokens") -> DataFrame:
    """Tokens with every stop term removed (both sides lower-cased), order and repeats kept."""
    stops = stop_terms.select(F.lower("term").alias("_stop")).distinct()
    return _looked_up(tokens, stops, F.lower("_token") == F.col("_stop"),
                      F.when(F.col("_stop").isNull(), F.col("_token")), id_col, col, col)


def lemmatised(tokens: DataFrame, lemma_forms: DataFrame, id_col: str = "archive_row",
               col: str = "tokens", out: str = "lemmas") -> DataFrame:
    """Each token that is a known word form replaced by its lemma; length and order kept."""
    forms = lemma_forms.groupBy(F.col("word").alias("_form")).agg(F.min("lemma").alias("_lemma"))
    return _looked_up(tokens, forms, F.col("_token") == F.col("_form"), F.coalesce("_lemma", "_token"),
                      id_col, col, out)


def term_frequencies(docs: DataFrame, id_col: str = "archive_row", text_col: str = "message_text") -> DataFrame:
    """(id, term, tf) for every term of 2+ characters.

    Texts are cleaned where they are read, and only counted terms travel. The outer form of ``explode`` keeps
    the optimizer from adding a filter that would clean every text a second time.
    """
    terms = docs.select(id_col, F.explode_outer(split_tokens(clean_text(text_col))).alias("term"))
    return terms.filter(F.length("term") >= MIN_TERM_LENGTH).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def saved_term_frequencies(docs: DataFrame, **columns: str) -> DataFrame:
    """``term_frequencies`` written to the shared checkpoint folder, for jobs that read them several times."""
    spark = docs.sparkSession
    return spark.read.parquet(write_parquet(term_frequencies(docs, **columns), scratch_dir(spark, "terms")))


def vocabulary(tf: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the highest corpus count, ties by term; ranked 1..size.

    Term totals come from a partial-then-final aggregate; the top ``size`` is a
    bounded top-k.
    """
    totals = tf.groupBy("term").agg(F.sum("tf").alias("count"), F.count(F.lit(1)).alias("docs"))
    top = totals.orderBy(F.col("count").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("count").desc(), F.col("term").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def tfidf(tf: DataFrame, vocab: DataFrame, n_docs: Column, id_col: str = "archive_row") -> DataFrame:
    """Long-form TF-IDF: weight = tf * (ln((1+n)/(1+df)) + 1), L2-normalised per document.

    The vocabulary has at most ``VOCABULARY_SIZE`` rows, a bound set by the
    model, so it is broadcast.
    """
    idf = vocab.select("term", "rank", (F.log((F.lit(1.0) + n_docs) / (F.col("docs") + 1.0)) + 1.0).alias("idf"))
    weighted = tf.join(F.broadcast(idf), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return weighted.withColumn("weight", F.col("w") / norm).select(id_col, "term", "rank", "tf", "idf", "weight")
