"""Streams: any micro-batch split and restarts give the batch results."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, duck_connection, normalized
from thali.operators.cleaning import CLEAN_ORDER_LINES_SQL
from thali.operators.outlets import CURRENT_OUTLETS_SQL, OUTLET_HISTORY_SQL
from thali.sources.schemas import OUTLETS, RAW_TABLES
from thali.streaming import basket_totals, lines, outlets
from thali.streaming.runner import merged_epochs


def _split(source_file: str, folder: str, pieces: int, sort_by: str | None = None,
           reverse: bool = False, start: int = 0, stop: int | None = None) -> None:
    table = pq.read_table(source_file)
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    size = -(-table.num_rows // pieces)
    chunks = [table.slice(i * size, size) for i in range(pieces)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks[start:stop], start):
        pq.write_table(chunk, f"{folder}/part-{i:04d}.parquet")


def test_line_stream_with_restart_equals_batch(spark, data_root, scratch):
    source = f"{data_root}/odd"
    incoming = f"{scratch}/incoming"
    _split(f"{source}/dish_orders.parquet", incoming, 6, "ingested_at", stop=3)
    root = f"{scratch}/store"
    store = lines.stream_lines(spark, incoming, "*.parquet", root, max_files_per_trigger=1)
    assert len(merged_epochs(store.latest())) == 3
    # the stream stops; more files arrive; it restarts from its checkpoint
    _split(f"{source}/dish_orders.parquet", incoming, 6, "ingested_at", start=3)
    store = lines.stream_lines(spark, incoming, "*.parquet", root, max_files_per_trigger=2)
    con = duck_connection(source)
    assert_same_rows(lines.current_lines(store), con, CLEAN_ORDER_LINES_SQL)
    assert_same_rows(lines.daily_kpis(store), con, lines.STREAM_DAILY_KPIS_SQL)


def test_replayed_micro_batch_is_skipped(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    incoming = f"{scratch}/incoming"
    _split(f"{source}/dish_orders.parquet", incoming, 2, "ingested_at")
    store = lines.stream_lines(spark, incoming, "*.parquet", f"{scratch}/store",
                               max_files_per_trigger=1)
    before = normalized(lines.daily_kpis(store).collect())
    snap = store.latest()
    merge = lines.merge_lines(store, with_daily=True)
    batch = spark.read.parquet(f"{incoming}/part-0001.parquet")
    epoch = max(merged_epochs(snap))
    assert epoch in merged_epochs(snap)
    # merging the same rows again changes nothing: the result is idempotent
    parts = {k: dict(v) for k, v in snap.parts.items()}
    merge(batch, snap, snap.version + 1, parts)
    store.commit(snap.version + 1, parts, list(snap.log))
    assert normalized(lines.daily_kpis(store).collect()) == before


def test_arrival_windows(spark, data_root, scratch):
    source = f"{data_root}/odd"
    incoming = f"{scratch}/incoming"
    _split(f"{source}/dish_orders.parquet", incoming, 4, "ingested_at")
    store = lines.stream_arrivals(spark, incoming, "*.parquet", f"{scratch}/store",
                                  max_files_per_trigger=1)
    assert_same_rows(lines.arrival_windows(store), duck_connection(source),
                     lines.STREAM_ARRIVAL_WINDOWS_SQL)


def test_outlet_changes_out_of_order(spark, data_root, scratch):
    source = f"{data_root}/odd"
    incoming = f"{scratch}/incoming"
    # newest events first, so earlier changes arrive after later ones
    _split(f"{source}/outlet_changes.parquet", incoming, 5, "changed_at", reverse=True)
    listing = spark.read.schema(OUTLETS).parquet(f"{source}/outlets.parquet")
    store = outlets.stream_outlet_changes(spark, listing, incoming, "*.parquet",
                                          f"{scratch}/store", max_files_per_trigger=1)
    con = duck_connection(source)
    snap = store.latest()
    current = spark.read.parquet(*snap.parts[outlets.CURRENT].values()).select(
        "outlet_id", "restaurant_name", "locality_id", "city", "cost_for_two", "cuisines",
        "veg_only", "is_open")
    assert_same_rows(current, con, CURRENT_OUTLETS_SQL)
    stored = spark.read.parquet(*snap.parts[outlets.HISTORY].values())
    history = outlets.history_table(store, stored.schema).select(
        "outlet_id", "valid_from", "valid_to", "restaurant_name", "cost_for_two", "cuisines",
        "is_open", "is_current")
    assert_same_rows(history, con, OUTLET_HISTORY_SQL)


def test_basket_totals_in_any_order_with_restart(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(basket_totals, "MOST_PIECES", 2)  # pieces are merged on the way
    source = f"{data_root}/odd"
    files = {table: (f"{scratch}/{table}", "*.parquet") for table in basket_totals.TABLES}
    # links come first, the newest line versions before older ones, and half of the baskets after a stop
    _split(f"{source}/basket_lines.parquet", files["basket_lines"][0], 1)
    _split(f"{source}/dish_orders.parquet", files["dish_orders"][0], 4, "ingested_at", reverse=True, stop=3)
    _split(f"{source}/baskets.parquet", files["baskets"][0], 2, "placed_at", stop=1)
    basket_totals.stream_basket_totals(spark, files, f"{scratch}/store", max_files_per_trigger=1)
    _split(f"{source}/dish_orders.parquet", files["dish_orders"][0], 4, "ingested_at", reverse=True, start=3)
    _split(f"{source}/baskets.parquet", files["baskets"][0], 2, "placed_at", start=1)
    store = basket_totals.stream_basket_totals(spark, files, f"{scratch}/store", max_files_per_trigger=1)
    assert len(merged_epochs(store.latest())) == 4
    assert_same_rows(basket_totals.basket_totals(store), duck_connection(source), basket_totals.STREAM_BASKET_TOTALS_SQL)


def test_basket_follows_corrected_and_rejected_lines(spark, data_root, scratch):
    row = pq.read_table(f"{data_root}/sf0.001/dish_orders.parquet").to_pylist()
    line = next(r for r in row if all(v is not None for v in r.values()) and r["price_inr"] > 0
                and r["order_date"] <= r["ingested_at"].date())
    files = {table: (f"{scratch}/{table}", "*.parquet") for table in basket_totals.TABLES}
    for table, made_up in (("baskets", {"basket_id": 5, "customer_id": 8, "locality_id": 1, "placed_at": line["ingested_at"],
                                        "delivered_at": None}), ("basket_lines", {"line_id": line["line_id"], "basket_id": 5})):
        os.makedirs(files[table][0])
        spark.createDataFrame([made_up], RAW_TABLES[table]).write.mode("append").parquet(files[table][0])
    values = []
    for later, price in enumerate((Decimal("120.00"), Decimal("90.50"), Decimal("-1.00"), Decimal("70.00"))):
        version = line | {"batch_id": line["batch_id"] + later, "price_inr": price}
        spark.createDataFrame([version], RAW_TABLES["dish_orders"]).write.mode("append").parquet(files["dish_orders"][0])
        store = basket_totals.stream_basket_totals(spark, files, f"{scratch}/store")
        values.append([(r.dishes, r.basket_value) for r in basket_totals.basket_totals(store).collect()])
    assert values == [[(1, Decimal("120.00"))], [(1, Decimal("90.50"))], [], [(1, Decimal("70.00"))]]
