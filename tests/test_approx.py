"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from shoplake.operators.revenue import approx_monthly_active_customers, approx_order_value_quantiles, order_totals
from shoplake.plans.warehouse import build_warehouse
from shoplake.sources.raw import read_raw_tables


def test_monthly_active_customers_within_five_percent(spark, odd_dir):
    wh = build_warehouse(read_raw_tables(spark, odd_dir))
    exact = {r.year_month: r.n for r in
             wh.orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.year_month: r.active_customers for r in approx_monthly_active_customers(wh).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


def test_order_value_quantiles_within_one_percent_rank(spark, odd_dir):
    wh = build_warehouse(read_raw_tables(spark, odd_dir))
    values = sorted(r.order_value for r in order_totals(wh).filter("order_value is not null").collect())
    n = len(values)
    got = {r.p: r.value for r in approx_order_value_quantiles(wh).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        low, high = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
        assert v in values
        assert low - 0.01 * n <= p * n <= high + 0.01 * n, (p, v, low, high, n)


def test_quantiles_on_empty_input_are_null(spark):
    from tests.rows import raw_tables

    wh = build_warehouse(raw_tables(spark))
    rows = approx_order_value_quantiles(wh).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99]
    assert all(r.value is None for r in rows)
