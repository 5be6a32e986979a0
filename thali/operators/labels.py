"""One spelling for every label.

Exports write the same city or restaurant in several ways.  Per label column,
spellings that are equal in lower case form a group, and the one on the most
lines becomes the standard; among equals, the first in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.files import list_partitions
from thali.sources.schemas import LABEL_COLUMNS

STANDARD_COLUMNS = ("line_id", "order_date", *LABEL_COLUMNS, "outlet_id", "price_inr", "rating", "rating_count")


def replaced_spellings(lines: DataFrame) -> DataFrame:
    """Every spelling that is not its group's standard: column_name, spelling, standard."""
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling"))
                       for c in LABEL_COLUMNS])
    counts = lines.select(F.inline(labels)).groupBy("column_name", "spelling").agg(
        F.count(F.lit(1)).alias("n")).withColumn("label", F.lower("spelling"))
    groups = counts.groupBy("column_name", "label").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return counts.join(groups, ["column_name", "label"]).where("spelling <> standard").select(
        "column_name", "spelling", "standard")


def store_spellings(replaced: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write ``replaced`` to ``path`` and read the spellings of each label column back.

    Each column has its own folder, so Spark knows how many spellings it has.
    Columns that need no replacement are left out.
    """
    replaced.write.partitionBy("column_name").parquet(path)
    spark = replaced.sparkSession
    return {name: spark.read.schema("spelling string, standard string").parquet(folder)
            for name, folder in list_partitions(spark, path, "column_name").items()}


def standardize_labels(lines: DataFrame, replaced: dict[str, DataFrame]) -> DataFrame:
    """``lines`` with every spelling in ``replaced`` exchanged for its standard.

    Only replaced spellings take part in the joins, so Spark can broadcast
    them while they are few, and splits hot labels where it can't.  Then it
    moves all lines, but only for the columns with very many spellings.
    """
    for name, spellings in replaced.items():
        known = spellings.select(F.col("spelling").alias(name), F.col("standard").alias("__standard"))
        lines = lines.join(known, name, "left").withColumn(
            name, F.coalesce("__standard", name)).drop("__standard")
    return lines.select(*STANDARD_COLUMNS)


def _standard_sql(column: str) -> str:
    """Reference SQL: the spellings of one column with their standard."""
    return f"""{column}_standard AS (
  SELECT {column}, first({column}) OVER (PARTITION BY lower({column}) ORDER BY count(*) DESC, {column}) AS standard
  FROM clean_lines GROUP BY {column})"""


STANDARDIZE_ORDER_LABELS_SQL = (
    CLEAN_LINES_CTE + ", " + ",\n".join(map(_standard_sql, LABEL_COLUMNS))
    + "\nSELECT line_id, order_date, "
    + ", ".join(f"{c}_standard.standard AS {c}" for c in LABEL_COLUMNS)
    + ", outlet_id, price_inr, rating, rating_count FROM clean_lines "
    + " ".join(f"JOIN {c}_standard USING ({c})" for c in LABEL_COLUMNS))


def misspelled_restaurant_names(lines: DataFrame, most_edits: int = 2) -> DataFrame:
    """Pairs of restaurant names, in lower case, that differ by at most ``most_edits`` typing errors.

    A name is cut into one part more than there may be errors, so one part of it
    stands unharmed in any misspelling, shifted by at most as many characters.
    Names meet only over such a part and are then compared in full.  The number
    of parts and of places to look for them is the same for names of any length.
    """
    names = lines.groupBy(F.lower("restaurant_name").alias("name")).agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    size = F.length("name")
    parts = most_edits + 1

    def start(length: Column, part: int) -> Column:
        """Where a part begins, from 0, in a name of ``length`` characters."""
        return F.floor(length * part / parts).cast("int")

    def key(length: Column, part: int, text: Column) -> Column:
        return F.struct(length.alias("length"), F.lit(part).alias("part"), text.alias("text"))

    own = names.select("name", "lines", F.explode(F.array(*[
        key(size, p, F.substring("name", start(size, p) + 1, start(size, p + 1) - start(size, p)))
        for p in range(parts)])).alias("key"))
    # the other name is as long or up to ``most_edits`` longer
    looked_for = []
    for shorter in range(most_edits + 1):
        length = size - shorter
        for p in range(parts):
            for shift in range(-most_edits, most_edits + 1):
                at, n = start(length, p) + shift, start(length, p + 1) - start(length, p)
                looked_for.append(F.when((length > 0) & (at >= 0) & (at + n <= size),
                                         key(length, p, F.substring("name", at + 1, n))))
    sought = names.select("name", "lines", F.explode(F.array_distinct(F.array_compact(F.array(*looked_for)))).alias("key"))
    edits = F.levenshtein("a.name", "b.name", most_edits)
    found = (sought.alias("a").join(own.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.name") != F.col("b.name")))
             .select("a.name", "a.lines", F.col("b.name").alias("other"), F.col("b.lines").alias("other_lines"),
                     edits.alias("edit_distance")).where("edit_distance >= 0"))
    first = F.col("name") < F.col("other")
    return found.select(
        F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"), "edit_distance",
        F.when(first, F.col("lines")).otherwise(F.col("other_lines")).alias("lines_a"),
        F.when(first, F.col("other_lines")).otherwise(F.col("lines")).alias("lines_b")).distinct()
