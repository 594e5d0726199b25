"""The chance that an active customer places no further order, learned from earlier periods.

A logistic regression learns from the past: it looks at the customers who were
active before an earlier day and at who of them ordered in the period up to the
cutoff. No order from the cutoff day on takes part in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sales import known_orders

CHURN_DAYS = 180
RECENCY_STEP = 15
FEATURES = ("log_orders", "recency", "log_recent", "once")


def _habits(orders: DataFrame, day: Column, days: int) -> DataFrame:
    """Customers active in the ``days`` before ``day``: their orders so far, recent orders, and steps since the last."""
    before = F.col("order_day") < day
    ago = F.datediff(day, F.col("order_day"))
    later = (F.col("order_day") >= day) & (ago > -days)
    return (orders.groupBy("customer_id")
            .agg(F.count_if(before).alias("orders"), F.count_if(before & (ago <= days)).alias("recent"),
                 F.floor(F.min(F.when(before, ago - 1)) / RECENCY_STEP).alias("steps"),
                 (F.count_if(later) == 0).alias("churned"))
            .where("recent > 0"))


def _features(habits: DataFrame) -> DataFrame:
    named = habits.select("*", F.log("orders").alias("log_orders"), F.col("steps").cast("double").alias("recency"),
                          F.log("recent").alias("log_recent"), (F.col("orders") == 1).cast("double").alias("once"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(named)


def _past_habits(dated: DataFrame, cutoff: Column, days: int) -> DataFrame:
    """Customers counted by equal habits ``days`` before the cutoff, in one partition and fixed order."""
    past = _habits(dated.where(F.col("order_day") < cutoff), F.date_sub(cutoff, days), days)
    habits = past.groupBy("orders", "recent", "steps", F.col("churned").cast("double").alias("label")).agg(
        F.count("*").cast("double").alias("weight"))
    # An exchange of its own: coalesce(1) would run every partition's aggregate inside one task.
    return habits.repartition(1).sortWithinPartitions("orders", "recent", "steps", "label")


def churn_risk(orders: DataFrame, cutoff: dt.date, days: int = CHURN_DAYS) -> DataFrame:
    """(customer_id, churn_probability, churned) for customers with an order in the ``days`` before ``cutoff``.

    ``churned`` says whether none of the ``days`` from the cutoff on has an
    order. The model is trained on customers counted by equal habits, in fixed
    order: its input stays small at any number of customers, and rows after the
    cutoff cannot change a probability by another order of summation. Without
    both outcomes in the past, the smoothed share of churned customers is used.
    """
    dated = known_orders(orders).where("order_day IS NOT NULL").select("customer_id", "order_day")
    cutoff_day = F.lit(cutoff.isoformat()).cast("date")
    training = _past_habits(dated, cutoff_day, days).persist()
    now = _habits(dated, cutoff_day, days)
    try:
        weights = {r.label: r.n for r in training.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
        if len(weights) < 2:
            share = (weights.get(1.0, 0.0) + 1) / (sum(weights.values()) + 2)
            return now.select("customer_id", F.lit(share).alias("churn_probability"), "churned")
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(_features(training))
    finally:
        training.unpersist()
    return model.transform(_features(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
