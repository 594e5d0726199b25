"""The sales state ends with the batch result for any order of arrival, and rewrites only what a batch touches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplake.operators.revenue import monthly_revenue
from shoplake.plans.warehouse import build_warehouse
from shoplake.sources.partitions import PartitionedStore, PartitionedTable, key_range
from shoplake.sources.raw import read_raw_tables
from shoplake.streaming.sales_state import SalesState
from tests.compare import files_of
from tests.rows import raw_tables

LATER = dt.datetime(2026, 2, 1)


def revenue(state: SalesState) -> dict:
    return {r["year_month"]: r["revenue"] for r in state.monthly_revenue().collect()}


def test_a_change_leaves_other_parts_alone_and_is_seen_whole(spark, scratch_dir):
    tables = {"t": PartitionedTable("id bigint, v string", key_range("id", 10))}
    store = PartitionedStore(spark, scratch_dir, tables)
    assert store.read("t").count() == 0
    change = store.change()
    change.replace("t", {0, 1, 2}, spark.range(30).withColumn("v", F.lit("a")))
    assert store.read("t").count() == 0 and change.read("t").count() == 30
    change.commit()
    before = files_of(f"{scratch_dir}/t")
    second = store.change()
    second.replace("t", {1, 2}, spark.range(10, 13).withColumn("v", F.lit("b")))
    second.commit()
    again = PartitionedStore(spark, scratch_dir, tables)
    assert {(r["id"], r["v"]) for r in again.read("t").collect()} == {(i, "a") for i in range(10)} | {(i, "b") for i in (10, 11, 12)}
    assert again.read("t", {2}).count() == 0
    after = files_of(f"{scratch_dir}/t")
    assert before.items() <= after.items()
    assert all("key_part=1/" in f for f in after.keys() - before.keys())


def test_late_parents_corrections_and_replays(spark, scratch_dir):
    raw = raw_tables(
        spark,
        products=[(1, "Lamp", "Home", "Light", 5.0), (2, "Desk", "Home", "Office", 50.0)],
        orders=[(100, "7", "2026-01-05 10:00:00", "DELIVERED", "NORTH"), (2500, "8", "2026-02-03 10:00:00", "DELIVERED", "NORTH")],
        items=[(1, 100, 1, "2", 10.0, "0"), (2, 100, 2, "1", 100.0, "50%"), (5000, 2500, 1, "1", 10.0, "0"),
               (5001, 2500, 1, "two", 10.0, "0")])
    state = SalesState(spark, scratch_dir, ids_per_part=1000)
    state.add_lines(raw.order_items)
    assert revenue(state) == {}
    state.add_orders(raw.orders)
    assert revenue(state) == {}
    state.add_products(raw.products.filter("product_id = 1"))
    assert revenue(state) == {"2026-01": 20.0, "2026-02": 10.0}
    state.add_products(raw.products)
    assert revenue(state) == {"2026-01": 70.0, "2026-02": 10.0}

    february = files_of(f"{scratch_dir}/months")
    correction = raw_tables(spark, items=[(1, 100, 1, "3", 10.0, "0", LATER)]).order_items
    state.add_lines(correction)
    assert revenue(state) == {"2026-01": 80.0, "2026-02": 10.0}
    fresh = files_of(f"{scratch_dir}/months").keys() - february.keys()
    assert len({os.path.dirname(f) for f in fresh}) == 1

    # An older record and repeated batches change nothing; a new process goes on from the stored state.
    state = SalesState(spark, scratch_dir, ids_per_part=1000)
    known = files_of(f"{scratch_dir}/months")
    for records in (raw.order_items, correction):
        state.add_lines(records)
    state.add_orders(raw.orders)
    assert revenue(state) == {"2026-01": 80.0, "2026-02": 10.0}
    assert files_of(f"{scratch_dir}/months") == known

    # The order moves to March, then its line moves to the other order.
    state.add_orders(raw_tables(spark, orders=[(2500, "8", "2026-03-03 10:00:00", "DELIVERED", "NORTH", LATER)]).orders)
    assert revenue(state) == {"2026-01": 80.0, "2026-03": 10.0}
    state.add_lines(raw_tables(spark, items=[(5000, 100, 1, "1", 10.0, "0", LATER)]).order_items)
    assert revenue(state) == {"2026-01": 90.0}


def test_odd_records_in_mixed_batches(spark, odd_dir, scratch_dir):
    raw = read_raw_tables(spark, odd_dir)
    state = SalesState(spark, scratch_dir, ids_per_part=500)
    for k in (1, 0):
        state.add_lines(raw.order_items.filter(F.abs(F.xxhash64("item_id", "ingested_at")) % 2 == k))
        state.add_products(raw.products.filter(F.abs(F.xxhash64("product_id")) % 2 == k))
        state.add_orders(raw.orders.filter(F.abs(F.xxhash64("order_id", "ingested_at")) % 2 == k))
    got, want = state.monthly_revenue(), monthly_revenue(build_warehouse(raw))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
