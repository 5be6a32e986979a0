"""Streaming baskets, their links and dish lines into the current value of every basket.

The three tables are read as one stream, so any of them may be ahead.  Two
tables hold the state: the price and basket of each dish line, and what each
basket gained or lost.  A micro-batch works out how the lines it touches
change their baskets and appends only that difference, so a late link, a new
price or a line that no longer passes cleaning corrects its basket.  Both
tables change in one commit, hence a batch that runs again adds nothing twice.
Readers sum the differences; every so often a batch stores them summed up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.operators.cleaning import CLEAN_LINES_CTE, latest_versions, validate
from thali.sources.schemas import PRICE, RAW_TABLES, REVENUE
from thali.sources.snapshots import WHOLE, Snapshot, SnapshotStore
from thali.streaming.runner import file_stream, run_merge_stream

TABLES = ("baskets", "basket_lines", "dish_orders")
MOST_PIECES = 20  # appended pieces of a state table that are kept before they are merged into one

LINES = "basket_line_prices"
TOTALS = "basket_totals"
LINE_STATE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("price_inr", PRICE),  # null while the latest version fails cleaning
    T.StructField("basket_id", T.LongType()),
])
BASKET_STATE = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("placed_at", T.TimestampType()),
    T.StructField("dishes", T.LongType()),
    T.StructField("basket_value", REVENUE),
])


def _merged_lines(pieces: DataFrame) -> DataFrame:
    """One row per line: the price of its newest version, and its basket."""
    newest = F.max(F.struct("ingested_at", "batch_id", "price_inr"))
    return pieces.groupBy("line_id").agg(newest.alias("v"), F.max("basket_id").alias("basket_id")).select(
        "line_id", "v.*", "basket_id")


def _merged_totals(pieces: DataFrame) -> DataFrame:
    """One row per basket: all its differences summed up."""
    return pieces.groupBy("basket_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("placed_at").alias("placed_at"),
        F.coalesce(F.sum("dishes"), F.lit(0)).cast("long").alias("dishes"),
        F.sum("basket_value").cast(REVENUE).alias("basket_value"))


def _append(store: SnapshotStore, snap: Snapshot, parts: dict, version: int, name: str, schema: T.StructType,
            rows: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` as a piece of their own, or as one with all earlier pieces when there are many."""
    if len(parts.get(name, {})) >= MOST_PIECES:
        rows = merged(store.read(snap, name, schema).unionByName(rows))
        parts[name] = {}
    parts.setdefault(name, {})[str(version)] = store.write_parts(rows, name, version, None)[WHOLE]


def _line_changes(batch: DataFrame) -> DataFrame:
    """Prices and links of the lines in a micro-batch, in the layout of the line state."""
    checked = validate(latest_versions(batch.where("dish_orders IS NOT NULL").select("dish_orders.*")))
    prices = checked.select("line_id", "ingested_at", "batch_id",
                            F.when(F.size("reasons") == 0, F.col("price_inr")).alias("price_inr"))
    links = batch.where("basket_lines IS NOT NULL").select("basket_lines.*")
    return prices.unionByName(links, allowMissingColumns=True).select(*LINE_STATE.fieldNames())


def _in_baskets(lines: DataFrame, sign: int) -> DataFrame:
    """What ``lines`` add to their baskets, or take away with ``sign`` -1."""
    return lines.where("basket_id IS NOT NULL AND price_inr IS NOT NULL").select(
        "basket_id", F.lit(sign).cast("long").alias("dishes"), (F.col("price_inr") * sign).cast(REVENUE).alias("basket_value"))


def merge_basket_totals(store: SnapshotStore):
    """Micro-batch merge of baskets, links and lines into the basket totals."""
    def merge(batch: DataFrame, snap: Snapshot, version: int, parts: dict) -> None:
        changes = store.stage(_line_changes(batch), "line_changes", version)
        stored = store.stage(
            store.read(snap, LINES, LINE_STATE).join(changes.select("line_id").distinct(), "line_id", "left_semi"), "lines", version)
        after = store.stage(_merged_lines(stored.unionByName(changes)), "merged_lines", version)
        placed = batch.where("baskets IS NOT NULL").select("baskets.basket_id", "baskets.customer_id", "baskets.placed_at")
        gained = _in_baskets(after, 1).unionByName(_in_baskets(_merged_lines(stored), -1)).unionByName(
            placed, allowMissingColumns=True).select(*BASKET_STATE.fieldNames())
        _append(store, snap, parts, version, LINES, LINE_STATE, after, _merged_lines)
        _append(store, snap, parts, version, TOTALS, BASKET_STATE, _merged_totals(gained), _merged_totals)
    return merge


def stream_basket_totals(spark: SparkSession, files: dict[str, tuple[str, str]], root: str,
                         max_files_per_trigger: int | None = None) -> SnapshotStore:
    """Stream the tables named in ``TABLES`` into the totals at ``root``.

    ``files`` gives the folder and the file name pattern of each table.
    """
    store = SnapshotStore(spark, root)
    stream = None
    for table in TABLES:
        rows = file_stream(spark, files[table][0], RAW_TABLES[table], files[table][1], max_files_per_trigger)
        rows = rows.select(*[F.struct(*rows.columns).alias(t) if t == table else F.lit(None).cast(RAW_TABLES[t]).alias(t)
                             for t in TABLES])
        stream = rows if stream is None else stream.unionByName(rows)
    run_merge_stream(stream, store, f"{store.root}/_checkpoint", merge_basket_totals(store), "basket_totals")
    return store


def basket_totals(store: SnapshotStore) -> DataFrame:
    """Baskets that hold a dish line now, with their value."""
    return _merged_totals(store.read(store.latest(), TOTALS, BASKET_STATE)).where("placed_at IS NOT NULL AND dishes > 0")


# Reference SQL over the whole tables.
STREAM_BASKET_TOTALS_SQL = CLEAN_LINES_CTE + """
SELECT basket_id, customer_id, placed_at, count(*) AS dishes, CAST(sum(price_inr) AS DECIMAL(22,2)) AS basket_value
FROM clean_lines JOIN basket_lines USING (line_id) JOIN baskets USING (basket_id) GROUP BY ALL"""
