"""Jobs relating order lines to outlets, their change log and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators import consistency, nearby, outlets, scorecards
from thali.plans.context import clean_lines
from thali.session import new_work_path
from thali.sources.snapshots import SnapshotStore
from thali.sources.tables import read_table
from thali.streaming.outlets import apply_changes, current_table, history_table


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlets.current_outlets(read_table(spark, source_dir, "outlets"),
                                   read_table(spark, source_dir, "outlet_changes"))


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlets.outlet_history(read_table(spark, source_dir, "outlets"),
                                  read_table(spark, source_dir, "outlet_changes"))


def _stored(spark: SparkSession, source_dir: str, target: str | None) -> SnapshotStore:
    return apply_changes(spark, read_table(spark, source_dir, "outlets"),
                         read_table(spark, source_dir, "outlet_changes"),
                         target or new_work_path(spark, "outlets"))


def current_outlets(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change events into the stored outlet table; returns the table.

    The table is kept in ``target``; calling again applies only new events.
    """
    store = _stored(spark, source_dir, target)
    return current_table(store, _current(spark, source_dir).schema)


def outlet_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change events into the stored validity intervals; returns the intervals.

    They are kept in ``target``; a new event closes its outlet's open interval.
    """
    store = _stored(spark, source_dir, target)
    return history_table(store, _history(spark, source_dir).schema)


def outlet_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose name differs from the outlet's name on the order date."""
    history = _history(spark, source_dir)
    return outlets.outlet_name_mismatch(clean_lines(spark, source_dir), history)


def orphan_outlet_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines naming an unknown outlet."""
    return outlets.orphan_outlet_lines(clean_lines(spark, source_dir),
                                       read_table(spark, source_dir, "outlets"))


def recover_outlet_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlets of lines whose outlet id is missing or unknown."""
    listing = read_table(spark, source_dir, "outlets")
    return outlets.recover_outlet_ids(clean_lines(spark, source_dir), listing, _history(spark, source_dir))


def chain_vs_independent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chains against independent restaurants."""
    return outlets.chain_vs_independent(clean_lines(spark, source_dir),
                                        read_table(spark, source_dir, "outlets"))


def outlet_cost_band_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and rating by current cost-for-two band."""
    return outlets.outlet_cost_band_performance(clean_lines(spark, source_dir),
                                                _current(spark, source_dir))


def city_tier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by city tier."""
    return outlets.city_tier_performance(clean_lines(spark, source_dir),
                                         read_table(spark, source_dir, "outlets"),
                                         read_table(spark, source_dir, "localities"))


def join_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven join checks across the raw tables."""
    return consistency.join_consistency_check(
        clean_lines(spark, source_dir),
        read_table(spark, source_dir, "dish_orders"),
        read_table(spark, source_dir, "outlets"),
        read_table(spark, source_dir, "localities"),
        read_table(spark, source_dir, "outlet_changes"),
        read_table(spark, source_dir, "load_batches"))


def outlet_closure_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders before and after each outlet closure, at the outlet and its siblings."""
    return outlets.outlet_closure_impact(clean_lines(spark, source_dir),
                                         read_table(spark, source_dir, "outlets"),
                                         read_table(spark, source_dir, "outlet_changes"))


def cuisine_mix_by_city_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cuisine's share of orders per city tier."""
    return outlets.cuisine_mix_by_city_tier(clean_lines(spark, source_dir),
                                            read_table(spark, source_dir, "outlets"),
                                            read_table(spark, source_dir, "localities"))


def outlet_rating_after_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating of an outlet before and after each rename."""
    return outlets.outlet_rating_after_rename(clean_lines(spark, source_dir),
                                              read_table(spark, source_dir, "outlets"),
                                              read_table(spark, source_dir, "outlet_changes"))


def outlet_open_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each outlet was open and its orders per open day."""
    return outlets.outlet_open_days(clean_lines(spark, source_dir), read_table(spark, source_dir, "outlets"),
                                    _history(spark, source_dir))


def enriched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide table of order lines with their outlet's details; returns it as stored."""
    path = new_work_path(spark, "enriched-lines")
    outlets.enriched_order_lines(clean_lines(spark, source_dir), read_table(spark, source_dir, "outlets"),
                                 _history(spark, source_dir),
                                 read_table(spark, source_dir, "localities")).write.parquet(path)
    return spark.read.parquet(path)


def outlets_near_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open outlets within five kilometres of each locality."""
    return nearby.outlets_near_localities(read_table(spark, source_dir, "localities"), _current(spark, source_dir))


def monthly_outlet_scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the scorecards, one folder for each month; returns them as stored."""
    path = new_work_path(spark, "scorecards")
    cards = scorecards.monthly_outlet_scorecards(
        clean_lines(spark, source_dir), read_table(spark, source_dir, "outlets"),
        read_table(spark, source_dir, "basket_lines"), read_table(spark, source_dir, "baskets"))
    cards.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return spark.read.schema(cards.schema).parquet(path).select(*cards.columns)
