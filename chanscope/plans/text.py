"""Text jobs over the stored messages: cleaning, tokens, stop words, lemmas,
vocabulary and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import textfeatures as tx
from chanscope.plans import expected_sql as _sql
from chanscope.sources.tables import read_table


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_archive").select("archive_row", "message_text")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text of every stored message."""
    return tx.cleaned_texts(_archive(spark, root))


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of every stored message, in order."""
    return tx.tokenised(_archive(spark, root))


def tokens_no_stop(spark: SparkSession, root: str) -> DataFrame:
    """Tokens without the language's stop words."""
    return tx.without_stop_words(tokens(spark, root), read_table(spark, root, "stop_terms"))


def tokens_lemma(spark: SparkSession, root: str) -> DataFrame:
    """Stop-word-free tokens reduced to their lemmas."""
    return tx.lemmatised(tokens_no_stop(spark, root), read_table(spark, root, "lemma_forms"))


def vocabulary_top(spark: SparkSession, root: str, size: int = tx.VOCABULARY_SIZE) -> DataFrame:
    """The model vocabulary: most frequent terms with their counts."""
    vocab = tx.vocabulary(tx.term_frequencies(_archive(spark, root)), size)
    return vocab.select("rank", "term", "count", "docs")


def tfidf(spark: SparkSession, root: str, size: int = tx.VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF weights of every stored message over the vocabulary, long form."""
    docs = _archive(spark, root)
    tf = tx.saved_term_frequencies(docs)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return tx.tfidf(tf, tx.vocabulary(tf, size), n_docs).select("archive_row", "term", "tf", "weight")


# Expected results as DuckDB SQL over the same tables.
CLEAN_TEXT_SQL = f"SELECT archive_row, {_sql.CLEANED} AS cleaned FROM message_archive"
TOKENS_SQL = f"SELECT archive_row, {_sql.TOKENS} AS tokens FROM message_archive"
_NO_STOP = (f"(SELECT archive_row, list_filter({_sql.TOKENS}, lambda t: NOT list_contains(s.stops, lower(t))) "
            f"AS tokens FROM message_archive, (SELECT list(lower(term)) AS stops FROM stop_terms) s)")
TOKENS_NO_STOP_SQL = f"SELECT archive_row, tokens FROM {_NO_STOP}"
TOKENS_LEMMA_SQL = (
    f"WITH t AS (SELECT archive_row, tokens AS toks FROM {_NO_STOP}), "
    f"u AS (SELECT archive_row, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM t) "
    f"SELECT t.archive_row, coalesce((SELECT list(coalesce(l.lemma, u.tok) ORDER BY u.pos) FROM u "
    f"LEFT JOIN lemma_forms l ON l.word = u.tok WHERE u.archive_row = t.archive_row), []) AS lemmas FROM t")
_TF = (f"(SELECT archive_row, term, count(*) AS tf FROM (SELECT archive_row, unnest({_sql.TOKENS}) AS term "
       f"FROM message_archive) WHERE length(term) >= 2 GROUP BY ALL)")
_VOCAB = (f"(SELECT term, count, docs, CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank "
          f"FROM (SELECT term, sum(tf) AS count, count(*) AS docs FROM {_TF} GROUP BY term "
          f"ORDER BY count DESC, term LIMIT 5000))")
VOCABULARY_TOP_SQL = f"SELECT rank, term, count, docs FROM {_VOCAB}"
TFIDF_SQL = (
    f"WITH v AS (SELECT *, ln((1 + (SELECT count(*) FROM message_archive)) / (1 + docs)) + 1 AS idf FROM {_VOCAB}), "
    f"w AS (SELECT f.archive_row, f.term, f.tf, f.tf * v.idf AS w FROM {_TF} f JOIN v ON f.term = v.term) "
    f"SELECT archive_row, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY archive_row)) AS weight FROM w")
