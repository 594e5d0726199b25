"""Cohorts, retention and churn.

A customer's cohort is the month of their first known order (not of
registration). Known orders are warehouse orders with a customer, with or
without lines. Orders are first reduced to one row per (customer, month),
so per-customer windows see at most one row per calendar month, however
many orders a customer places.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import cents_to_amount, ratio_percent
from shoplake.operators.sales import exact_order_totals, known_orders, top_rows, with_anchor
from shoplake.plans.warehouse import Warehouse
from shoplake.schema import CHURN_DAYS


def _month_text(month_number) -> F.Column:
    """``yyyy-MM`` text of a month number (12 * year + month)."""
    year = F.floor((month_number - 1) / 12).cast("int")
    month = (month_number - year * 12).cast("int")
    return F.when(month_number.isNotNull(),
                  F.format_string("%04d-%02d", year, month))


def customer_days(orders: DataFrame) -> DataFrame:
    """Per customer with known orders: first and last calendar day (null dates skipped)."""
    return (known_orders(orders).groupBy("customer_id")
            .agg(F.min("order_day").alias("first_order_date"),
                 F.max("order_day").alias("last_order_date")))


def cohort_assignment(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """``customer_id, cohort_month``: month of the first known order (null when no dated order)."""
    out = customer_days(wh.orders).select(
        "customer_id", F.date_format("first_order_date", "yyyy-MM").alias("cohort_month"))
    return top_rows(out, [F.col("cohort_month").asc_nulls_first(), F.col("customer_id")], limit)


def cohort_sizes(wh: Warehouse) -> DataFrame:
    """Customers per cohort month, the null cohort included."""
    return (cohort_assignment(wh).groupBy("cohort_month")
            .agg(F.count("*").cast("bigint").alias("cohort_size")))


def _activity(wh: Warehouse) -> DataFrame:
    """Distinct (customer, month) of known dated orders with the customer's cohort and month index."""
    months = (known_orders(wh.orders).filter(F.col("month_number").isNotNull())
              .select("customer_id", "month_number").distinct())
    first = F.min("month_number").over(Window.partitionBy("customer_id"))
    return (months.withColumn("first_month", first)
            .select("customer_id",
                    _month_text(F.col("first_month")).alias("cohort_month"),
                    (F.col("month_number") - F.col("first_month")).cast("bigint").alias("month_index")))


def cohort_activity(wh: Warehouse, max_index: int = 5, limit: int | None = None) -> DataFrame:
    """Distinct customers of each cohort ordering at month index 0..max_index (no zero rows)."""
    out = (_activity(wh).filter(F.col("month_index").between(0, max_index))
           .groupBy("cohort_month", "month_index")
           .agg(F.count("*").cast("bigint").alias("active_customers")))
    return top_rows(out, [F.col("cohort_month"), F.col("month_index")], limit)


def cohort_retention(wh: Warehouse, max_index: int = 3, limit: int | None = None) -> DataFrame:
    """Retention of each cohort over month indexes 0..max_index, as a percentage of its size."""
    sizes = cohort_sizes(wh).filter(F.col("cohort_month").isNotNull())
    out = (cohort_activity(wh, max_index).join(sizes, "cohort_month")
           .select("cohort_month", "month_index", "active_customers", "cohort_size",
                   ratio_percent(F.col("active_customers"), F.col("cohort_size"))
                   .alias("retention_rate_percent")))
    return top_rows(out, [F.col("cohort_month"), F.col("month_index")], limit)


def repeat_customers(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Customers with two or more known orders, with their order count."""
    out = (known_orders(wh.orders).groupBy("customer_id")
           .agg(F.count("*").cast("bigint").alias("order_count"))
           .filter(F.col("order_count") > 1))
    return top_rows(out, [F.col("order_count").desc(), F.col("customer_id")], limit)


def _days_since_last(wh: Warehouse, anchor: dt.date | None = None) -> DataFrame:
    return (with_anchor(customer_days(wh.orders), wh.orders, anchor)
            .withColumn("days_since_last_order",
                        F.datediff("anchor_day", "last_order_date").cast("bigint")))


def churned_customers(wh: Warehouse, days: int = CHURN_DAYS, limit: int | None = None,
                      anchor: dt.date | None = None) -> DataFrame:
    """Customers whose last order is more than ``days`` days before the anchor.

    The anchor defaults to the latest order day in the data (future-dated
    orders included); pass ``anchor`` to measure from another day.
    """
    out = (_days_since_last(wh, anchor).filter(F.col("days_since_last_order") > days)
           .select("customer_id", "first_order_date", "last_order_date", "days_since_last_order"))
    return top_rows(out, [F.col("days_since_last_order").desc(), F.col("customer_id")], limit)


def churn_flags(wh: Warehouse, days: int = CHURN_DAYS, anchor: dt.date | None = None) -> DataFrame:
    """Per customer with known orders: cohort month and whether they are churned."""
    return _days_since_last(wh, anchor).select(
        "customer_id",
        F.date_format("first_order_date", "yyyy-MM").alias("cohort_month"),
        F.coalesce(F.col("days_since_last_order") > days, F.lit(False)).alias("churned"))


def churn_by_cohort(wh: Warehouse, days: int = CHURN_DAYS, anchor: dt.date | None = None) -> DataFrame:
    """Per cohort: size, churned customers and churn rate."""
    per = (churn_flags(wh, days, anchor).groupBy("cohort_month")
           .agg(F.count("*").cast("bigint").alias("cohort_size"),
                F.count_if("churned").cast("bigint").alias("churned_customers")))
    return per.select("cohort_month", "cohort_size", "churned_customers",
                      ratio_percent(F.col("churned_customers"), F.col("cohort_size"))
                      .alias("churn_rate_percent"))


def cohort_revenue(wh: Warehouse) -> DataFrame:
    """Sales revenue and customers of each cohort by month index since its first order."""
    sales = (exact_order_totals(wh)
             .filter(F.col("customer_id").isNotNull() & F.col("month_number").isNotNull())
             .groupBy("customer_id", "month_number").agg(F.sum("cents").alias("cents")))
    first = (known_orders(wh.orders).groupBy("customer_id")
             .agg(F.min("month_number").alias("first_month"))
             .filter(F.col("first_month").isNotNull()))
    return (sales.join(first, "customer_id")
            .groupBy(_month_text(F.col("first_month")).alias("cohort_month"),
                     (F.col("month_number") - F.col("first_month")).cast("bigint").alias("month_index"))
            .agg(F.sum("cents").alias("cents"), F.count("*").cast("bigint").alias("customers"))
            .select("cohort_month", "month_index", cents_to_amount(F.col("cents")).alias("revenue"),
                    "customers"))


def registration_cohorts(customers: DataFrame, wh: Warehouse) -> DataFrame:
    """Customers per registration month and first-order month, with the mean days between the two.

    ``customers`` are the cleaned rows; a customer registers on the earliest of
    their registration dates. A null month is a group of its own, without a mean.
    """
    registered = customers.groupBy("customer_id").agg(
        F.min(F.to_date(F.col("registration_date").try_cast("timestamp_ntz"))).alias("day"))
    days = F.date_diff("first_order_date", "day")
    return (registered.join(customer_days(wh.orders), "customer_id", "left")
            .groupBy(F.date_format("day", "yyyy-MM").alias("registration_month"),
                     F.date_format("first_order_date", "yyyy-MM").alias("cohort_month"))
            .agg(F.count("*").alias("customers"), F.avg(days).alias("avg_days_to_first_order")))
