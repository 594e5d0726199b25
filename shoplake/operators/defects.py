"""Defect injection: turn clean shop tables into raw feeds with known defects.

Used to test the quality jobs at any scale. Which rows are damaged is decided
by arithmetic on their keys (``pmod``), never by a random generator, so a
test can predict every count. Shares follow the shop's observed dirt:

* customers: 2% of emails lose the ``@`` or the domain, 5% of names are
  upper-cased and padded, 1% of rows are repeated;
* products: 15% of names padded upper case, 15% lower case with trailing
  spaces, 2% of rows repeated;
* orders: 5% blank customers, 8% day-first dates, 0.1% dated 5 to 60
  days after "now", 0.5% repeated;
* order lines: 3% negative and 0.5% zero quantities, 0.3% discounts over
  100, 1% ``%`` suffixes, 0.2% pointing to a missing order, 0.2% repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import ts_literal
from shoplake.plans.warehouse import Warehouse
from shoplake.schema import DEFAULT_AS_OF, RAW_SCHEMAS
from shoplake.sources.raw import RawTables

# Offset added to an order id to make it point nowhere.
ORPHAN_OFFSET = 10**15


def _pick(key: Column, modulus: int, below: int) -> Column:
    """Deterministically select ``below / modulus`` of the keys."""
    return F.pmod(key, F.lit(modulus)) < below


def _shaped(df: DataFrame, name: str) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _with_repeats(df: DataFrame, key: str, modulus: int, below: int) -> DataFrame:
    return df.unionByName(df.filter(_pick(F.col(key), modulus, below)))


def corrupt_customers(customers: DataFrame) -> DataFrame:
    k = F.col("customer_id")
    email = (F.when(_pick(k, 100, 1), F.replace(F.col("email"), F.lit("@"), F.lit("")))
             .when(_pick(k + 1, 100, 1), F.concat(F.substring_index(F.col("email"), "@", 1), F.lit("@")))
             .otherwise(F.col("email")))
    name = F.when(_pick(k + 7, 20, 1), F.concat(F.lit("  "), F.upper("customer_name"), F.lit(" "))) \
        .otherwise(F.col("customer_name"))
    out = customers.select(
        "customer_id", name.alias("customer_name"), email.alias("email"),
        F.date_format("registration_date", "yyyy-MM-dd HH:mm:ss").alias("registration_date"),
        "customer_type")
    return _shaped(_with_repeats(out, "customer_id", 100, 1), "customers_raw")


def corrupt_products(products: DataFrame) -> DataFrame:
    k = F.col("product_id")
    name = (F.when(F.pmod(k, F.lit(20)) < 3, F.concat(F.lit("   "), F.upper("product_name"), F.lit("   ")))
            .when(F.pmod(k, F.lit(20)) < 6, F.concat(F.lower("product_name"), F.lit("  ")))
            .otherwise(F.col("product_name")))
    out = products.select("product_id", name.alias("product_name"), "category", "subcategory", "cost_price")
    return _shaped(_with_repeats(out, "product_id", 50, 1), "products_raw")


def corrupt_orders(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    k = F.col("order_id")
    now = ts_literal(as_of)
    future = F.timestamp_add("DAY", F.pmod(k, F.lit(56)) + 5, now)
    date = F.when(_pick(k + 3, 1000, 1), future).otherwise(F.col("order_date"))
    date_text = (F.when(_pick(k + 11, 100, 8), F.date_format(date, "d-M-yyyy"))
                 .otherwise(F.date_format(date, "yyyy-MM-dd HH:mm:ss")))
    customer = F.when(_pick(k, 20, 1), F.lit("")).otherwise(F.col("customer_id").cast("string"))
    ingested = F.least(F.coalesce(F.col("order_date"), now), F.timestamp_add("SECOND", F.lit(-1), now))
    out = orders.select("order_id", customer.alias("customer_id"), date_text.alias("order_date"),
                        "status", "region_code", ingested.alias("ingested_at"))
    return _shaped(_with_repeats(out, "order_id", 200, 1), "orders_raw")


def corrupt_order_items(items: DataFrame, orders: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    k = F.col("item_id")
    qty = (F.when(_pick(k, 100, 3), -F.abs(F.col("quantity")))
           .when(_pick(k + 50, 200, 1), F.lit(0.0))
           .otherwise(F.col("quantity")))
    # Plain digits with at least one decimal, never an exponent.
    qty_text = F.regexp_replace(F.replace(F.format_number(qty, 10), F.lit(","), F.lit("")), r"(\.[0-9]+?)0*$", "$1")
    disc = F.when(_pick(k + 17, 1000, 3), F.col("discount_percent") + 150).otherwise(F.col("discount_percent"))
    disc_text = F.when(_pick(k + 29, 100, 1), F.concat(disc.cast("string"), F.lit("%"))).otherwise(disc.cast("string"))
    order_id = F.when(_pick(k + 41, 500, 1), F.col("order_id") + ORPHAN_OFFSET).otherwise(F.col("order_id"))
    stamps = orders.select("order_id", F.least(F.coalesce(F.col("order_date"), ts_literal(as_of)),
                                               F.timestamp_add("SECOND", F.lit(-1), ts_literal(as_of)))
                           .alias("ingested_at"))
    out = (items.join(stamps, "order_id", "left")
           .select("item_id", order_id.alias("order_id"), "product_id",
                   qty_text.alias("quantity"), "unit_price",
                   disc_text.alias("discount_percent"),
                   F.coalesce("ingested_at", F.timestamp_add("SECOND", F.lit(-1), ts_literal(as_of)))
                   .alias("ingested_at")))
    return _shaped(_with_repeats(out, "item_id", 500, 1), "order_items_raw")


def inject_defects(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> RawTables:
    """Raw feeds with known defects, built from clean tables."""
    return RawTables(
        customers=corrupt_customers(wh.customers),
        products=corrupt_products(wh.products),
        orders=corrupt_orders(wh.orders, as_of),
        order_items=corrupt_order_items(wh.order_items, wh.orders, as_of),
    )
