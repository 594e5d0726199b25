"""Streams and incremental merges end with the batch results, also across stops and replays."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.cleaning import clean_order_items, clean_orders, rejected_order_lines
from shoplake.operators.revenue import monthly_revenue
from shoplake.plans.incremental import (incremental_warehouse_refresh, merge_orders_batch, orders_store,
                                        stored_tables, warehouse_store)
from shoplake.plans.warehouse import build_warehouse, lenient_warehouse, load_counts
from shoplake.operators.cleaning import clean_tables
from shoplake.sources.raw import RawTables, read_raw_tables
from shoplake.streaming.feeds import FeedLogs, feed_glob
from shoplake.streaming.jobs import stream_clean_order_items, stream_monthly_revenue
from tests.compare import files_of
from tests.rows import raw_tables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_arrival(df, folder, slices):
    """Write a feed as ``slices`` files in ingested_at order, one folder per slice (made-up arrivals)."""
    bounded = df.withColumn("_slice", F.ntile(slices).over(
        Window.orderBy("ingested_at", *[c for c in df.columns if c != "ingested_at"])))
    paths = []
    for i in range(1, slices + 1):
        path = os.path.join(folder, f"part{i:03d}")
        bounded.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_stream_monthly_revenue(spark, sf_small, scratch_dir):
    raw = read_raw_tables(spark, sf_small)
    sources = {"orders_raw": _split_by_arrival(raw.orders, os.path.join(scratch_dir, "o"), 3)[0].rsplit("/", 1)[0] + "/*/*.parquet",
               "order_items_raw": _split_by_arrival(raw.order_items, os.path.join(scratch_dir, "i"), 3)[0].rsplit("/", 1)[0] + "/*/*.parquet",
               "products_raw": _split_by_arrival(raw.products.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")),
                                                 os.path.join(scratch_dir, "p"), 1)[0].rsplit("/", 1)[0] + "/*/*.parquet"}
    got = stream_monthly_revenue(spark, sources, os.path.join(scratch_dir, "s"), max_files_per_trigger=1)
    assert _same(got, monthly_revenue(build_warehouse(raw)))


def test_orders_merge_any_split_and_replay(spark, odd_dir, scratch_dir):
    raw = read_raw_tables(spark, odd_dir)
    store = orders_store(spark, os.path.join(scratch_dir, "merge"), ids_per_part=100)
    ordered = raw.orders.withColumn("_k", F.abs(F.xxhash64("order_id", "ingested_at")) % 3)
    batches = [ordered.filter(F.col("_k") == k).drop("_k") for k in (2, 0, 1)]
    for b in batches + [batches[0]]:
        merged = merge_orders_batch(store, b)
    assert _same(merged, clean_orders(raw.orders))


def test_orders_merge_rewrites_only_named_parts(spark, scratch_dir):
    def order(order_id, region, day):
        return (order_id, "7", "2026-01-05 10:00:00", "PLACED", region, dt.datetime(2026, 1, day))

    store = orders_store(spark, scratch_dir, ids_per_part=100)
    merge_orders_batch(store, raw_tables(spark, orders=[order(i, "NORTH", 6) for i in (1, 101, 102, 201)]).orders)
    before = files_of(scratch_dir + "/orders")
    merged = merge_orders_batch(store, raw_tables(spark, orders=[order(101, "SOUTH", 7), order(102, "SOUTH", 5)]).orders)
    assert {r["order_id"]: r["region_code"] for r in merged.collect()} == {1: "NORTH", 101: "SOUTH", 102: "NORTH", 201: "NORTH"}
    after = files_of(scratch_dir + "/orders")
    assert before.items() <= after.items() and all("key_part=1/" in f for f in after.keys() - before.keys())


def test_incremental_warehouse_equals_full_rebuild(spark, sf_small, scratch_dir):
    raw = read_raw_tables(spark, sf_small)
    store = warehouse_store(spark, os.path.join(scratch_dir, "inc"), ids_per_part=1000)
    cut = raw.order_items.agg(F.percentile_approx("ingested_at", 0.5)).collect()[0][0]
    early = RawTables(raw.customers, raw.products.filter("product_id % 7 != 0"), raw.orders.filter(F.col("ingested_at") <= cut),
                      raw.order_items.filter(F.col("ingested_at") <= cut))
    late = RawTables(raw.customers, raw.products.filter("product_id % 5 != 0"), raw.orders, raw.order_items)
    for received in (early, late):
        counts = incremental_warehouse_refresh(received, store)
        assert _same(counts, load_counts(clean_tables(received)))
    got, want = lenient_warehouse(stored_tables(store)), build_warehouse(late)
    assert _same(got.order_items, want.order_items)
    assert _same(got.orders, want.orders)


def test_warehouse_refresh_rewrites_only_touched_parts(spark, scratch_dir):
    def item(item_id, order_id, product_id, day):
        return (item_id, order_id, product_id, "1", 10.0, "0", dt.datetime(2026, 1, day))

    lamp, desk = (1, "Lamp", "Home", "Light", 5.0), (2, "Desk", "Home", "Office", 50.0)
    orders = [(i, "7", "2026-01-05 10:00:00", "PLACED", "NORTH", dt.datetime(2026, 1, day)) for i, day in ((1, 5), (2, 8))]
    items = [item(1, 1, 1, 5), item(101, 2, 1, 5), item(201, 1, 2, 5), item(301, 1, 1, 5)]
    store = warehouse_store(spark, scratch_dir, ids_per_part=100)
    folder = scratch_dir + "/lines"

    def refresh(products, orders, items) -> tuple[set[int], set[str]]:
        """Ids of the loaded lines, and the parts of lines that were written."""
        before = files_of(folder)
        incremental_warehouse_refresh(raw_tables(spark, products=products, orders=orders, items=items), store)
        after = files_of(folder)
        assert before.items() <= after.items()
        ids = {r["item_id"] for r in stored_tables(store).order_items.collect()}
        return ids, {f.split("key_part=")[1].split("/")[0] for f in after.keys() - before.keys()}

    assert refresh([lamp], orders[:1], items) == ({1, 301}, {"0", "1", "2", "3"})
    assert refresh([lamp], orders, items) == ({1, 101, 301}, {"1"})
    assert refresh([lamp, desk], orders, items) == ({1, 101, 201, 301}, {"2"})
    assert refresh([lamp], orders, items + [item(302, 1, 1, 9)]) == ({1, 101, 301, 302}, {"2", "3"})
    assert refresh([lamp], orders, items + [item(302, 1, 1, 9)]) == ({1, 101, 301, 302}, set())


def test_batches_of_several_feeds_take_turns(spark, sf_small, scratch_dir):
    running, most, seen = [], [], []

    def on_batch(name, batch_id):
        running.append(name)
        most.append(len(running))
        time.sleep(0.5)
        seen.append(running.pop())

    names = ("orders_raw", "products_raw", "customers_raw")
    FeedLogs(spark, scratch_dir).ingest({n: feed_glob(sf_small, n) for n in names}, on_batch=on_batch)
    assert sorted(seen) == sorted(names) and max(most) == 1
