"""Sort orders of the stored table kept as files, so that any page opens without sorting the table again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators.ranking import with_global_rank
from chanscope.operators.search import normalise_page, normalise_per_page, sort_order
from chanscope.plans.expected_sql import STORED_VIEW, TIES
from chanscope.plans.search import RANKED_COLUMNS, card_columns, stored
from chanscope.session import scratch_dir

ROWS_PER_BLOCK = 1_000_000


def write_ranking(spark: SparkSession, root: str, path: str, sort: str = "score",
                  rows_per_block: int = ROWS_PER_BLOCK) -> str:
    """Write the message cards in the order of ``sort``; returns ``path``.

    Each folder holds one block of places and is named by its first and last place, so a page finds its rows by the
    folders' names. The sort leaves consecutive places in one task, which writes few blocks.
    """
    columns = dict.fromkeys([*RANKED_COLUMNS, "url", "embed", "label"])
    rows = with_global_rank(stored(spark, root).select(*columns), sort_order(sort))
    first = F.expr(f"(rank - 1) div {int(rows_per_block)}") * int(rows_per_block) + 1
    rows.select("rank", *columns, first.alias("first_place"), (first + int(rows_per_block) - 1).alias("last_place")) \
        .sortWithinPartitions("first_place", "last_place", "rank") \
        .write.partitionBy("first_place", "last_place").parquet(path)
    return path


def ranked_page(spark: SparkSession, path: str, page=None, per_page=None) -> DataFrame:
    """A page of message cards from a written ranking; past the end it is empty."""
    size = normalise_per_page(per_page)
    last = normalise_page(page) * size
    first = last - size + 1
    return spark.read.parquet(path).filter(
        (F.col("first_place") <= last) & (F.col("last_place") >= first) & F.col("rank").between(first, last)
    ).select("rank", *card_columns())


def last_page(spark: SparkSession, root: str, per_page=None) -> DataFrame:
    """The end of the score ranking, where messages without a score stand, opened from a newly written ranking."""
    path = write_ranking(spark, root, scratch_dir(spark, "ranking"))
    total = stored(spark, root).count()
    return ranked_page(spark, path, -(-total // normalise_per_page(per_page)), per_page)


# Expected result as DuckDB SQL over the same tables (default parameters).
LAST_PAGE_SQL = (
    f"SELECT rank, archive_row, message_id, username, score_value AS score, url, embed, label FROM (SELECT *, "
    f"row_number() OVER (ORDER BY score_value DESC NULLS LAST, {TIES}) AS rank, count(*) OVER () AS total "
    f"FROM {STORED_VIEW}) WHERE (rank - 1) // 24 = (total - 1) // 24")
