"""Customer segments: order frequency, spend tiers and RFM scores.

Note the two meanings of frequency: frequency segments count all known
orders (with or without lines), RFM frequency counts sales orders only.
RFM quintiles are exact equal-count buckets; the three metrics are stacked
into one frame and bucketed in a single distributed pass.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import EXACT_TYPE, cents_to_amount, mean_cents_to_amount
from shoplake.operators.cohorts import churned_customers
from shoplake.operators.ranking import ntile
from shoplake.operators.sales import customer_sales, known_orders, top_rows, with_anchor
from shoplake.plans.warehouse import Warehouse
from shoplake.schema import LOYAL_FROM_ORDERS, SPEND_HIGH, SPEND_MEDIUM

ONE_TIME, OCCASIONAL, LOYAL = "One-Time", "Occasional", "Loyal"
HIGH, MEDIUM, LOW = "High", "Medium", "Low"

CHAMPIONS = "Champions"
LOYAL_CUSTOMERS = "Loyal Customers"
POTENTIAL_LOYALISTS = "Potential Loyalists"
REGULAR_CUSTOMERS = "Regular Customers"
AT_RISK = "At Risk"
LOST = "Lost"


def frequency_label(order_count: Column, loyal_from: int = LOYAL_FROM_ORDERS) -> Column:
    """One-Time for 1 order, Occasional below ``loyal_from``, Loyal from there on."""
    return (F.when(order_count == 1, F.lit(ONE_TIME))
            .when(order_count < loyal_from, F.lit(OCCASIONAL))
            .otherwise(F.lit(LOYAL)))


def frequency_segments(wh: Warehouse, loyal_from: int = LOYAL_FROM_ORDERS,
                       limit: int | None = None) -> DataFrame:
    """Per customer with known orders: order count and frequency segment."""
    out = (known_orders(wh.orders).groupBy("customer_id")
           .agg(F.count("*").cast("bigint").alias("order_count"))
           .withColumn("frequency_segment", frequency_label(F.col("order_count"), loyal_from)))
    return top_rows(out, [F.col("order_count").desc(), F.col("customer_id")], limit)


def frequency_segment_summary(wh: Warehouse, loyal_from: int = LOYAL_FROM_ORDERS) -> DataFrame:
    """Customers per frequency segment."""
    return (frequency_segments(wh, loyal_from).groupBy("frequency_segment")
            .agg(F.count("*").cast("bigint").alias("customer_count")))


def spend_label(cents: Column, medium: float = SPEND_MEDIUM, high: float = SPEND_HIGH) -> Column:
    """High above ``high``, Medium from ``medium``, else Low (null spend is Low); unrounded spend."""
    high_c = F.lit(Decimal(str(high)) * 100)
    medium_c = F.lit(Decimal(str(medium)) * 100)
    return (F.when(cents > high_c, F.lit(HIGH))
            .when(cents >= medium_c, F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def spend_tiers(wh: Warehouse, medium: float = SPEND_MEDIUM, high: float = SPEND_HIGH,
                limit: int | None = None) -> DataFrame:
    """Per customer with sales: rounded total spend and its tier."""
    out = customer_sales(wh).select(
        "customer_id", cents_to_amount(F.col("cents")).alias("total_spend"),
        spend_label(F.col("cents"), medium, high).alias("spend_tier"))
    return top_rows(out, [F.col("total_spend").desc_nulls_last(), F.col("customer_id")], limit)


def spend_tier_summary(wh: Warehouse, medium: float = SPEND_MEDIUM,
                       high: float = SPEND_HIGH) -> DataFrame:
    """Customers per spend tier."""
    return (spend_tiers(wh, medium, high).groupBy("spend_tier")
            .agg(F.count("*").cast("bigint").alias("customer_count")))


def _rfm_exact(wh: Warehouse, anchor: dt.date | None = None) -> DataFrame:
    sales = customer_sales(wh)
    return with_anchor(sales, wh.orders, anchor).select(
        "customer_id",
        F.datediff("anchor_day", "last_day").cast("bigint").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        "cents")


def rfm_metrics(wh: Warehouse, limit: int | None = None, anchor: dt.date | None = None) -> DataFrame:
    """Per customer with sales: recency in days (to the anchor), sales orders, rounded monetary value."""
    out = _rfm_exact(wh, anchor).select("customer_id", "recency_days", "frequency",
                                        cents_to_amount(F.col("cents")).alias("monetary"))
    return top_rows(out, [F.col("monetary").desc_nulls_last(), F.col("customer_id")], limit)


def rfm_label(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple; the first rule that holds wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(CHAMPIONS))
            .when((r >= 3) & (f >= 3), F.lit(LOYAL_CUSTOMERS))
            .when((r >= 4) & (f <= 2), F.lit(POTENTIAL_LOYALISTS))
            .when(r.between(2, 3) & f.between(2, 3), F.lit(REGULAR_CUSTOMERS))
            .when((r <= 2) & (f >= 3), F.lit(AT_RISK))
            .when((r <= 2) & (f <= 2), F.lit(LOST))
            .otherwise(F.lit(REGULAR_CUSTOMERS)))


def _rfm_scored_exact(wh: Warehouse, anchor: dt.date | None = None) -> DataFrame:
    """RFM metrics with scores; the metrics travel with the stacked rows, so they are computed once."""
    metrics = _rfm_exact(wh, anchor)
    value_type = EXACT_TYPE
    stacked = metrics.select("customer_id", "recency_days", "frequency", "cents", F.explode(F.array(
        F.struct(F.lit("r").alias("metric"), F.col("recency_days").cast(value_type).alias("value")),
        F.struct(F.lit("f").alias("metric"), F.col("frequency").cast(value_type).alias("value")),
        F.struct(F.lit("m").alias("metric"), F.col("cents").cast(value_type).alias("value")),
    )).alias("s")).select("customer_id", "recency_days", "frequency", "cents", "s.metric", "s.value")
    order = [F.col("value").asc_nulls_first(), F.col("customer_id").asc()]
    buckets = ntile(stacked, order, 5, "bucket", partition_by=["metric"], few_groups=True)
    scores = (buckets.groupBy("customer_id")
              .agg(F.first("recency_days").alias("recency_days"),
                   F.first("frequency").alias("frequency"),
                   F.first("cents").alias("cents"),
                   F.max(F.when(F.col("metric") == "r", F.col("bucket"))).alias("r_bucket"),
                   F.max(F.when(F.col("metric") == "f", F.col("bucket"))).alias("f_score"),
                   F.max(F.when(F.col("metric") == "m", F.col("bucket"))).alias("m_score")))
    return (scores
            .withColumn("r_score", (F.lit(6) - F.col("r_bucket")).cast("bigint"))
            .withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("bigint"))
            .withColumn("rfm_segment", rfm_label(F.col("r_score"), F.col("f_score"), F.col("m_score"))))


def rfm_scores(wh: Warehouse, limit: int | None = None, anchor: dt.date | None = None) -> DataFrame:
    """RFM metrics with 1-5 scores, their total and the segment label, per customer with sales."""
    out = _rfm_scored_exact(wh, anchor).select(
        "customer_id", "recency_days", "frequency",
        cents_to_amount(F.col("cents")).alias("monetary"),
        F.col("r_score").cast("bigint"), F.col("f_score").cast("bigint"), F.col("m_score").cast("bigint"),
        "rfm_total", "rfm_segment")
    return top_rows(out, [F.col("rfm_total").desc(), F.col("customer_id")], limit)


def rfm_summary(wh: Warehouse, anchor: dt.date | None = None) -> DataFrame:
    """Customers and mean unrounded monetary value per RFM segment."""
    return (_rfm_scored_exact(wh, anchor).groupBy("rfm_segment")
            .agg(F.count("*").cast("bigint").alias("customer_count"),
                 F.sum("cents").alias("sum_cents"), F.count("cents").alias("n_valued"))
            .select("rfm_segment", "customer_count",
                    mean_cents_to_amount(F.col("sum_cents"), F.col("n_valued")).alias("avg_monetary")))


def customer_profile(wh: Warehouse) -> DataFrame:
    """One row per customer with known orders: frequency segment, spend tier, RFM segment, churn.

    Spend tiers come from the same per-customer sales frame as the RFM
    scores (every customer with sales has both), so customer sales are
    computed once.
    """
    freq = frequency_segments(wh)
    scored = _rfm_scored_exact(wh).select(
        "customer_id", cents_to_amount(F.col("cents")).alias("total_spend"),
        spend_label(F.col("cents")).alias("spend_tier"), "rfm_segment")
    churned = churned_customers(wh).select("customer_id", F.lit(True).alias("_churned"))
    return (freq.join(scored, "customer_id", "left")
            .join(churned, "customer_id", "left")
            .select("customer_id", "order_count", "frequency_segment", "total_spend", "spend_tier",
                    "rfm_segment", F.coalesce(F.col("_churned"), F.lit(False)).alias("churned")))
