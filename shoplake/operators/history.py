"""How records changed and when they arrived: order versions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import repair_order_date, year_month
from shoplake.functions.text import parse_integer_id
from shoplake.operators.cleaning import clean_orders

LATE_AFTER_DAYS = 7


def order_history(raw_orders: DataFrame) -> DataFrame:
    """One row per version of an order, with the period it was valid.

    A record starts a version when its values differ from those of the record
    received just before it. ``valid_to`` is null for the current version.
    """
    values = ["customer_id", "order_date", "status", "region_code"]
    records = raw_orders.distinct().select(
        "order_id", parse_integer_id("customer_id").alias("customer_id"),
        repair_order_date(F.col("order_date"))["ts"].alias("order_date"), "status", "region_code", "ingested_at")
    by_arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    versions = (records.withColumn("_values", F.struct(*values))
                .withColumn("_before", F.lag("_values").over(by_arrival))
                .filter(~F.col("_values").eqNullSafe(F.col("_before"))))
    return versions.select("order_id", *values, F.col("ingested_at").alias("valid_from"),
                           F.lead("ingested_at").over(by_arrival).alias("valid_to"))


def late_arrival_report(raw_orders: DataFrame, raw_items: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per feed and order month: rows received, rows later than ``days`` after the order date, longest delay.

    Every received row counts. Rows without an order date form the null month.
    """
    dates = clean_orders(raw_orders).select("order_id", "order_date")
    received = raw_orders.select(
        F.lit("orders").alias("feed"), repair_order_date(F.col("order_date"))["ts"].alias("order_date"), "ingested_at",
    ).unionByName(raw_items.select("order_id", "ingested_at").join(dates, "order_id", "left").select(
        F.lit("order_items").alias("feed"), "order_date", "ingested_at"))
    time_of_day = lambda c: F.date_format(c, "HH:mm:ss.SSSSSS")
    whole_days = F.datediff("ingested_at", "order_date") - (
        time_of_day("ingested_at") < time_of_day("order_date")).cast("int")
    late = F.col("ingested_at") > F.timestamp_add("DAY", F.lit(days), F.col("order_date"))
    return (received.groupBy("feed", year_month(F.col("order_date")).alias("year_month"))
            .agg(F.count("*").alias("received_rows"), F.count_if(late).alias("late_rows"),
                 F.max(whole_days).cast("bigint").alias("max_delay_days")))
