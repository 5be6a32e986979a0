"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.sources.tables import table_path

# Characters that separate words: space and the ASCII controls \t \n \v \f \r.
BLANKS = " \t\n\x0b\x0c\r"

# A side of at most this many narrow rows (ids, hashes, rates) is broadcast.
BROADCAST_ROWS = 500_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, with the schema its files carry."""
    return spark.read.parquet(table_path(root, name))


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null or blank text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " "), "")  # one plain character splits without a regular expression


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.size(words_of(text)).cast("long")


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its counted rows are few enough.

    Give it a stored (checkpointed) frame of narrow rows, so that counting is
    cheap.  A larger frame stays as it is and is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]
