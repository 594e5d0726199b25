"""Defect injection damages exactly the rows its key rules pick, and cleaning undoes the repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.operators.cleaning import clean_orders
from shoplake.operators.defects import ORPHAN_OFFSET, inject_defects
from shoplake.operators.validation import validate_raw_tables
from shoplake.plans.warehouse import Warehouse
from shoplake.schema import CLEAN_SCHEMAS


def _clean_shop(spark, n_customers=400, n_products=100, n_orders=2000):
    # Made-up clean tables with dense keys, so the picked shares are predictable.
    customers = [(c, f"Name {c}", f"user{c}@shop.example", True, dt.datetime(2024, 1, 1), "REGULAR")
                 for c in range(n_customers)]
    products = [(p, f"Item {p}", "Toys", "Blocks", 2.5) for p in range(n_products)]
    orders = [(o, o % n_customers, False, dt.datetime(2025, 1, 1) + dt.timedelta(hours=o), False, "PLACED", "EAST")
              for o in range(n_orders)]
    items = [(i, i // 2, i % n_products, 2.0, 10.0, 5.0) for i in range(2 * n_orders)]
    return Warehouse(
        customers=spark.createDataFrame(customers, CLEAN_SCHEMAS["customers"]),
        products=spark.createDataFrame(products, CLEAN_SCHEMAS["products"]),
        orders=spark.createDataFrame(orders, CLEAN_SCHEMAS["orders"]),
        order_items=spark.createDataFrame(items, CLEAN_SCHEMAS["order_items"]))


def test_injected_defects_are_found(spark):
    wh = _clean_shop(spark)
    raw = inject_defects(wh)
    checks = {(r.table, r.check): r["count"] for r in validate_raw_tables(raw).collect()}
    picked = lambda keys, mod, below, shift=0: sum(1 for k in keys if (k + shift) % mod < below)
    customers, items = range(400), range(4000)
    assert checks[("customers", "duplicate_rows")] == picked(customers, 100, 1)
    emails_broken = picked(customers, 100, 1) + picked(customers, 100, 1, 1)
    # The repeated customers (key % 100 == 0) are exactly those whose email lost its "@".
    repeats_of_broken = picked(customers, 100, 1)
    assert checks[("customers", "invalid_emails")] == emails_broken + repeats_of_broken
    assert checks[("products", "duplicate_rows")] == picked(range(100), 50, 1)
    assert checks[("products", "messy_name_whitespace")] > 0
    assert checks[("orders", "duplicate_rows")] == picked(range(2000), 200, 1)
    assert checks[("orders", "missing_customer_id")] > 0
    assert checks[("orders", "future_dated_orders")] > 0
    assert checks[("order_items", "duplicate_rows")] == picked(items, 500, 1)
    assert checks[("order_items", "negative_quantity")] >= picked(items, 100, 3)
    assert checks[("order_items", "zero_quantity")] > 0
    assert checks[("order_items", "discount_over_100")] > 0
    assert checks[("order_items", "orphaned_order_id")] >= picked(items, 500, 1, 41)
    assert raw.order_items.filter(F.col("order_id") >= ORPHAN_OFFSET).count() >= picked(items, 500, 1, 41)


def test_cleaning_recovers_order_keys(spark):
    wh = _clean_shop(spark)
    raw = inject_defects(wh)
    cleaned = clean_orders(raw.orders)
    assert cleaned.count() == 2000
    assert cleaned.select("order_id").exceptAll(wh.orders.select("order_id")).count() == 0
    day_first = raw.orders.filter(F.col("order_date").rlike(r"^\d{1,2}-\d{1,2}-\d{4}$")).count()
    assert day_first > 0
    assert cleaned.filter(F.col("order_date").isNull()).count() == 0
