"""Plan checks: no Python in the hot path, only needed tables and columns scanned."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake import jobs
from tests.rows import T0, raw_tables

ANALYTICS = ["monthly_revenue", "revenue_by_customer", "customer_order_stats", "category_monthly_revenue",
             "cohort_retention", "rfm_scores", "ltv_quartiles", "order_sequence", "validate_raw_tables",
             "clean_order_items", "rejected_order_lines"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_udf(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, (name, marker)


def test_only_needed_tables_and_columns_are_read(spark, sf_small):
    plan = _plan(jobs.monthly_revenue(spark, sf_small))
    assert "customers_raw" not in plan
    assert "ReadSchema: struct<product_id:bigint>" in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert not any("cost_price" in s or "category" in s for s in schemas)
    assert not any("email" in s for s in schemas)


def test_limit_and_anchor_options(spark, sf_small):
    from shoplake.operators import cohorts, segments, trends
    from shoplake.plans.warehouse import build_warehouse
    from shoplake.sources.raw import read_raw_tables

    wh = build_warehouse(read_raw_tables(spark, sf_small))
    full = {r.customer_id: r.ltv_rank for r in trends.customer_ltv_rank(wh).collect()}
    head = trends.customer_ltv_rank(wh, limit=5).collect()
    assert len(head) == 5 and all(full[r.customer_id] == r.ltv_rank for r in head)
    assert [r.ltv_rank for r in head] == sorted(r.ltv_rank for r in head)
    far = dt.date(2030, 1, 1)
    churned = cohorts.churned_customers(wh, anchor=far).count()
    assert churned == cohorts.customer_days(wh.orders).filter("last_order_date is not null").count()
    recency = segments.rfm_metrics(wh, anchor=far).agg({"recency_days": "min"}).collect()[0][0]
    assert recency > 1000


def test_refresh_filters_old_rows_in_the_scan(spark, sf_small):
    from shoplake.plans.incremental import received_since
    from shoplake.sources.raw import read_raw_tables

    orders = read_raw_tables(spark, sf_small).orders
    middle = orders.approxQuantile("order_id", [0.5], 0.01)[0]
    stored = orders.filter(orders.order_id <= middle)
    mark = stored.agg({"ingested_at": "max"}).first()[0]
    fresh = received_since(orders, stored)
    assert "GreaterThan(ingested_at" in _plan(fresh)
    times = [r.ingested_at for r in orders.select("ingested_at").collect()]
    assert fresh.count() == sum(t is not None and t > mark for t in times)
    assert received_since(orders, orders.limit(0)).count() == len(times)


def test_session_names_the_time_after_which_orders_are_future_dated(spark, sf_small):
    from shoplake.session import AS_OF_CONF

    spark.conf.set(AS_OF_CONF, "1970-01-01T00:00:00")
    try:
        orders = jobs.clean_orders(spark, sf_small)
        assert orders.filter("order_date is not null and not is_future_dated").count() == 0
    finally:
        spark.conf.unset(AS_OF_CONF)
    assert jobs.clean_orders(spark, sf_small).filter("not is_future_dated").count() > 0


def _made_up(spark):
    """Made-up records with repeated keys, copies and references to nothing."""
    later = T0 + dt.timedelta(days=1)
    orders = [(i, str(i % 3), "2025-03-01 10:00:00", "PLACED", "NORTH") for i in range(6)]
    items = [(i, i % 8, i % 5, "2", 3.0, "10%") for i in range(20)] + [(20, 1, 1, "two", 3.0, "0")]
    return raw_tables(
        spark, customers=[(i, "Ann", "ann@shop.example", None, "VIP") for i in range(3)],
        products=[(i, f"thing {i}", "toys", None, 1.0) for i in range(4)],
        orders=orders + [orders[0], (1, "2", "2025-04-01 10:00:00", "SHIPPED", "EAST", later)],
        items=items + [items[1], (2, 2, 2, "7", 3.0, "0", later), (2, 2, 2, "7", 3.0, "0", later)])


def test_lines_are_judged_without_a_shuffle(spark):
    from shoplake.operators.cleaning import line_fates

    raw = _made_up(spark)
    assert "hashpartitioning" not in _plan(line_fates(raw.order_items, raw.orders, raw.products))


def test_look_ups_change_no_cleaned_row(spark):
    from shoplake.operators.cleaning import clean_tables

    raw = _made_up(spark)
    plain, in_place = clean_tables(raw), clean_tables(raw, in_place=True)
    for a, b in ((plain.orders, in_place.orders), (plain.order_items, in_place.order_items)):
        assert a.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sales_mart_joins_customers_to_orders_and_not_to_lines(spark):
    from shoplake.operators.revenue import sales_mart
    from shoplake.plans.warehouse import build_warehouse

    plan = sales_mart(build_warehouse(_made_up(spark)))._jdf.queryExecution().optimizedPlan().toString()
    depth = {kind: min(line.index("Join") for line in plan.split("\n") if kind in line) for kind in ("Join Inner", "Join LeftOuter")}
    assert depth["Join Inner"] < depth["Join LeftOuter"]


def test_validation_joins_no_whole_lines(spark):
    from shoplake.operators.validation import check_order_items

    raw = _made_up(spark)
    assert "LeftOuter" not in _plan(check_order_items(raw.order_items, raw.orders, raw.products))


def test_incremental_refresh_shuffles_lines_only_to_write_them(spark, scratch_dir, monkeypatch):
    from shoplake.plans.incremental import incremental_warehouse_refresh, warehouse_store
    from shoplake.sources.partitions import Change

    plans = {}
    replace = Change.replace
    monkeypatch.setattr(Change, "replace", lambda self, name, parts, rows: (
        plans.setdefault(name, _plan(rows)), replace(self, name, parts, rows))[1])
    counts = incremental_warehouse_refresh(_made_up(spark), warehouse_store(spark, scratch_dir)).collect()
    assert {r.table: r.loaded_rows for r in counts}["order_items"] == 13
    assert "hashpartitioning" not in plans["lines"]
