"""Time-series views of revenue: running totals, moving averages, month-on-month growth,
and the ranking and ordering windows over customers, products and orders.

Calendar windows run over one row per day or month. Their single window
partition is bounded by the length of the calendar, not by the data, so a
plain ``Window.orderBy`` is the right tool there. Windows over customers,
products or orders use :mod:`shoplake.operators.ranking` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import cents_to_amount, growth_percent, mean_cents_to_amount
from shoplake.operators.ranking import ntile, positions, rank_by_value
from shoplake.operators.sales import customer_sales, exact_order_totals, known_orders, purchases, top_rows
from shoplake.plans.warehouse import Warehouse


def _monthly_cents(wh: Warehouse) -> DataFrame:
    return exact_order_totals(wh).groupBy("year_month").agg(F.sum("cents").alias("cents"))


def _month_window() -> Window:
    return Window.orderBy(F.col("year_month").asc_nulls_first())


def running_revenue(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Daily sales revenue and its running total (null-date row first); ``limit`` keeps the earliest days."""
    daily = exact_order_totals(wh).groupBy("order_day").agg(F.sum("cents").alias("cents"))
    w = (Window.orderBy(F.col("order_day").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.select(F.col("order_day").alias("order_date"),
                       cents_to_amount(F.col("cents")).alias("revenue"),
                       cents_to_amount(F.sum("cents").over(w)).alias("running_revenue"))
    return top_rows(out, [F.col("order_date").asc_nulls_first()], limit)


def moving_average_revenue(wh: Warehouse, months: int = 3) -> DataFrame:
    """Monthly revenue with the mean of this and the ``months - 1`` preceding monthly rows."""
    w = _month_window().rowsBetween(-(months - 1), Window.currentRow)
    return _monthly_cents(wh).select(
        "year_month",
        cents_to_amount(F.col("cents")).alias("revenue"),
        F.when(F.count("cents").over(w) > 0,
               mean_cents_to_amount(F.sum("cents").over(w), F.count("cents").over(w)))
        .alias(f"moving_avg_{months}month"))


def previous_month_revenue(wh: Warehouse) -> DataFrame:
    """Monthly revenue beside the revenue of the preceding monthly row."""
    return _monthly_cents(wh).select(
        "year_month",
        cents_to_amount(F.col("cents")).alias("revenue"),
        cents_to_amount(F.lag("cents").over(_month_window())).alias("previous_month_revenue"))


def revenue_growth(wh: Warehouse) -> DataFrame:
    """Monthly revenue, the preceding row's revenue, and the percentage change."""
    monthly = _monthly_cents(wh).withColumn("prev", F.lag("cents").over(_month_window()))
    return monthly.select(
        "year_month",
        cents_to_amount(F.col("cents")).alias("revenue"),
        cents_to_amount(F.col("prev")).alias("previous_month_revenue"),
        growth_percent(F.col("cents"), F.col("prev")).alias("mom_growth_percent"))


def lifetime_values(wh: Warehouse) -> DataFrame:
    """Per non-null customer with sales: exact lifetime value in cents."""
    return customer_sales(wh).select("customer_id", "cents")


def customer_ltv_rank(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Every customer with sales ranked by lifetime value, highest first, ties sharing a rank."""
    ranked = rank_by_value(lifetime_values(wh), "cents", "ltv_rank", descending=True,
                           unique_key=["customer_id"])
    out = ranked.select("customer_id", cents_to_amount(F.col("cents")).alias("lifetime_value"), "ltv_rank")
    return top_rows(out, [F.col("ltv_rank"), F.col("customer_id")], limit)


def ltv_quartiles(wh: Warehouse, buckets: int = 4, limit: int | None = None) -> DataFrame:
    """Customers with sales in equal-count buckets by lifetime value, bucket 1 highest."""
    order = [F.col("cents").desc_nulls_last(), F.col("customer_id").asc()]
    out = ntile(lifetime_values(wh), order, buckets, "ltv_quartile")
    out = out.select("customer_id", cents_to_amount(F.col("cents")).alias("lifetime_value"),
                     "ltv_quartile", "cents")
    return top_rows(out, [F.col("ltv_quartile"), F.col("cents").desc_nulls_last(), F.col("customer_id")],
                    limit).drop("cents")


def product_rank_in_category(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Dense rank of product names by purchase revenue within each category."""
    per_product = (purchases(wh.order_items).groupBy("product_id")
                   .agg(F.sum("cents").alias("cents")))
    per_name = (per_product.join(wh.products.select("product_id", "category", "product_name"),
                                 "product_id")
                .groupBy("category", "product_name").agg(F.sum("cents").alias("cents")))
    ranked = rank_by_value(per_name, "cents", "rank_in_category", descending=True,
                           partition_by=["category"], dense=True)
    out = ranked.select("category", "product_name", cents_to_amount(F.col("cents")).alias("revenue"),
                        "rank_in_category")
    return top_rows(out, [F.col("category").asc_nulls_first(), F.col("rank_in_category"),
                          F.col("product_name").asc_nulls_first()], limit)


def order_sequence(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Each customer's orders numbered by calendar day (null days first), then order id."""
    orders = known_orders(wh.orders).select("customer_id", "order_id", "order_date", "order_day")
    order = [F.col("order_day").asc_nulls_first(), F.col("order_id").asc()]
    numbered = positions(orders, order, partition_by=["customer_id"], name="order_sequence")
    out = numbered.select("customer_id", "order_id", "order_date", "order_sequence")
    return top_rows(out, [F.col("customer_id"), F.col("order_sequence")], limit)
