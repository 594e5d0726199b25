"""Shared sales terms, each defined once.

* purchase: a warehouse order line with ``quantity > 0`` (zero and negative
  quantities are ignored, not netted);
* sale: a purchase whose order is in the warehouse;
* line revenue: exact, in cents (see :mod:`shoplake.functions.money`);
* order total: the exact sum of an order's sales revenue.

Lines are first reduced to one row per order (a partial-then-final
aggregate), and only then joined to orders. Both sides of that join are
partitioned by ``order_id`` already, so Spark adds no further shuffle, and
every customer- or month-level figure is an aggregate of order totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import month_number, year_month
from shoplake.functions.money import line_cents
from shoplake.plans.warehouse import Warehouse


def purchases(order_items: DataFrame) -> DataFrame:
    """Purchase lines with their exact revenue in ``cents`` (null when the price is null)."""
    return (order_items.filter(F.col("quantity") > 0)
            .withColumn("cents", line_cents(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"))))


def order_sales(order_items: DataFrame) -> DataFrame:
    """One row per order with purchases: line counts and the exact revenue sum."""
    return (purchases(order_items).groupBy("order_id")
            .agg(F.count("*").alias("purchase_lines"),
                 F.count("cents").alias("priced_lines"),
                 F.sum("cents").alias("cents")))


def exact_order_totals(wh: Warehouse) -> DataFrame:
    """Sales orders: id, customer, date, status, region, calendar keys, line counts and exact total in cents."""
    if wh.order_totals is not None:
        return wh.order_totals
    orders = wh.orders.select("order_id", "customer_id", "order_date", "status", "region_code")
    return (order_sales(wh.order_items).join(orders, "order_id")
            .withColumn("order_day", F.to_date("order_date"))
            .withColumn("year_month", year_month(F.col("order_date")))
            .withColumn("month_number", month_number(F.col("order_date"))))


def customer_sales(wh: Warehouse) -> DataFrame:
    """Per non-null customer with sales: exact spend, sales orders, priced lines, last sales day."""
    return (exact_order_totals(wh).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("cents").alias("cents"),
                 F.count("*").alias("orders"),
                 F.sum("priced_lines").alias("priced_lines"),
                 F.max("order_day").alias("last_day")))


def known_orders(orders: DataFrame) -> DataFrame:
    """Warehouse orders with a customer, with or without lines, plus calendar keys."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "order_id", "order_date",
                    F.to_date("order_date").alias("order_day"),
                    month_number(F.col("order_date")).alias("month_number")))


def anchor_day(orders: DataFrame) -> DataFrame:
    """One row: the latest calendar day of any warehouse order (future-dated included)."""
    return orders.agg(F.max(F.to_date("order_date")).alias("anchor_day"))


def with_anchor(df: DataFrame, orders: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Attach the anchor day to every row: ``anchor`` if given, else the latest order day.

    The anchor is one row, so broadcasting it is always safe.
    """
    if anchor is not None:
        return df.withColumn("anchor_day", F.lit(anchor.isoformat()).cast("date"))
    return df.crossJoin(F.broadcast(anchor_day(orders)))


def top_rows(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a distributed top-k), or all rows when ``limit`` is None."""
    return df if limit is None else df.orderBy(*order).limit(limit)
