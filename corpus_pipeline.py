"""From raw documents to packed training sequences, in stages that can be run and checked one by one.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before it kept, and is
written as Parquet before the next one reads it. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.language_id import UNDETERMINED, train_on, with_language
from chanscope.llm.mixing import mix_documents
from chanscope.llm.near_duplicates import one_of_each_group
from chanscope.llm.packing import pack_documents
from chanscope.llm.personal_data import mask_personal_data
from chanscope.llm.tables import saved
from chanscope.sources.tables import read_table

LEAST_CERTAIN = 0.35  # probability below which a text is in no language the classifier knows


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the labelled documents."""
    found = with_language(docs, train_on(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and words that give it away; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document, cut where needed, in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
