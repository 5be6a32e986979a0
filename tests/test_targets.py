"""Jobs given a lasting folder continue there and read only new files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, duck_connection
from thali.plans import landing, streams
from thali.sources.landing import INGEST_DISH_ORDERS_SQL, landed_files
from thali.streaming.lines import STREAM_ARRIVAL_WINDOWS_SQL


def test_landing_continues_in_its_target(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for _ in range(2):
        landed = landing.ingest_dish_orders(spark, source, target=scratch)
    assert_same_rows(landed, duck_connection(source), INGEST_DISH_ORDERS_SQL)
    assert landed_files(spark, f"{scratch}/dish_orders").select("run").distinct().count() == 1


def test_stream_continues_in_its_target(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    rows = pq.read_table(f"{source}/dish_orders.parquet")
    folder, half = f"{scratch}/in/dish_orders.parquet", rows.num_rows // 2
    os.makedirs(folder)
    # arrival counts add up, so rows read twice would show
    for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
        pq.write_table(part, f"{folder}/part-{i}.parquet")
        result = streams.stream_arrival_windows(spark, f"{scratch}/in", target=f"{scratch}/store")
    assert_same_rows(result, duck_connection(source), STREAM_ARRIVAL_WINDOWS_SQL)
