"""Hot keys: results stay exact when one key carries a third of the rows.

The shop below is made up for the test: one customer places a third of all
orders, one product is on a third of all lines, one line arrives as hundreds
of identical copies, and one customer key is repeated with different rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from shoplake.schema import RAW_SCHEMAS
from tests.compare import diff

SKEW_JOBS = ["clean_order_items", "rejected_order_lines", "validate_raw_tables", "monthly_revenue",
             "revenue_by_customer", "customer_order_stats", "top_products_by_revenue", "order_sequence",
             "customer_ltv_rank", "ltv_quartiles", "rfm_scores", "cohort_retention", "churned_customers",
             "product_rank_in_category", "load_warehouse_lenient", "primary_key_conflicts"]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(5)
    folder = os.path.join(os.path.dirname(spark.sparkContext.getCheckpointDir().replace("file:", "")),
                          f"skewed-{rng.randrange(10**9)}")
    t0 = dt.datetime(2024, 1, 1)
    customers = [(1000 + i, f"Name {i}", f"c{i}@shop.example", "2023-01-01 00:00:00", "REGULAR")
                 for i in range(300)]
    customers.append((1005, "Other Name", "x@shop.example", None, "VIP"))
    products = [(p, f"item {p % 7}", ["Audio", "Garden", "Toys"][p % 3], "Sub", 1.0) for p in range(40)]
    orders, items = [], []
    item_id = 0
    for o in range(3000):
        customer = 1000 if o % 3 == 0 else 1000 + rng.randrange(300)
        when = t0 + dt.timedelta(days=rng.randrange(700), hours=rng.randrange(24))
        text = when.strftime("%Y-%m-%d %H:%M:%S") if o % 11 else when.strftime("%d-%m-%Y")
        orders.append((o, str(customer), text, "DELIVERED", "NORTH", t0 + dt.timedelta(minutes=o)))
        for _ in range(1 + rng.randrange(3)):
            product = 7 if rng.random() < 0.34 else rng.randrange(40)
            qty = str(rng.choice([1, 2, 3, -1, 0]))
            items.append((item_id, o, product, qty, 10.0 + rng.randrange(500) / 4, str(rng.randrange(30)),
                          t0 + dt.timedelta(minutes=o)))
            item_id += 1
    hot_copy = items[0]
    items.extend([hot_copy] * 400)
    items.append((hot_copy[0], hot_copy[1], hot_copy[2], "5", 99.0, "0", hot_copy[6] - dt.timedelta(days=1)))
    for name, rows in (("customers_raw", customers), ("products_raw", products),
                       ("orders_raw", orders), ("order_items_raw", items)):
        (spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(4)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


def test_hot_customer_orders_span_partitions(spark, skewed_dir):
    from pyspark.sql import functions as F

    from shoplake.operators.ranking import positions
    from shoplake.operators.sales import known_orders
    from shoplake.plans.warehouse import build_warehouse
    from shoplake.sources.raw import read_raw_tables

    orders = known_orders(build_warehouse(read_raw_tables(spark, skewed_dir)).orders)
    numbered = positions(orders.select("customer_id", "order_id", "order_day"),
                         [F.col("order_day").asc_nulls_first(), F.col("order_id")], ["customer_id"],
                         name="seq", num_partitions=8)
    hot = numbered.filter(F.col("customer_id") == 1000)
    n = orders.filter(F.col("customer_id") == 1000).count()
    assert n > 1000
    assert sorted(r.seq for r in hot.collect()) == list(range(1, n + 1))
