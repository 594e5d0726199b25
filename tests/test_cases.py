"""Hand-computed cases: one customer, empty tables, thresholds, segment labels, cleaning counts."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shoplake.operators import cleaning, cohorts, segments, trends
from shoplake.operators.reports import REPORTS, UnknownReportError, run_named_report
from shoplake.plans.warehouse import build_warehouse
from tests.rows import raw_tables


@pytest.fixture(scope="module")
def one_customer(spark):
    # A made-up shop with one customer, one product, one order and one line.
    raw = raw_tables(
        spark,
        customers=[(1, "Ada Lovelace", "ada@example.com", "2024-01-01 00:00:00", "REGULAR")],
        products=[(1, "laptop stand", "Electronics", "Stands", 50.0)],
        orders=[(1, "1", "2024-06-01 10:00:00", "DELIVERED", "NORTH")],
        items=[(1, 1, 1, "2", 999.99, "10")])
    return build_warehouse(raw)


def test_one_customer_reports(one_customer):
    wh = one_customer
    assert [tuple(r) for r in run_named_report(wh, "revenue").collect()] == [("2024-06", 1799.98)]
    assert [tuple(r) for r in run_named_report(wh, "top_customers").collect()] == [(1, "Ada Lovelace", 1799.98)]
    assert [tuple(r) for r in run_named_report(wh, "top_products").collect()] == [(1, "Laptop Stand", 1799.98, 2.0)]
    assert [tuple(r) for r in run_named_report(wh, "aov").collect()] == [(1799.98, 1799.98, 1799.98, 1)]
    assert [tuple(r) for r in run_named_report(wh, "segments").collect()] == [("One-Time", 1)]
    assert [tuple(r) for r in run_named_report(wh, "rfm").collect()] == [("Potential Loyalists", 1, 1799.98)]
    assert [tuple(r) for r in run_named_report(wh, "retention").collect()] == [("2024-06", 0, 1, 1, 100.0)]
    assert [tuple(r) for r in run_named_report(wh, "category").collect()] == [("Electronics", 1799.98)]
    scores = segments.rfm_scores(wh).collect()[0]
    assert (scores.r_score, scores.f_score, scores.m_score) == (5, 1, 1)


def test_unknown_report_lists_names(one_customer):
    with pytest.raises(UnknownReportError) as err:
        run_named_report(one_customer, "nope")
    for name in REPORTS:
        assert name in str(err.value)


def test_empty_tables(spark):
    wh = build_warehouse(raw_tables(spark))
    for name in REPORTS:
        rows = run_named_report(wh, name).collect()
        if name == "aov":
            assert [tuple(r) for r in rows] == [(None, None, None, 0)]
        else:
            assert rows == []


def test_spend_tier_and_churn_thresholds(spark):
    # Made-up customers with spends on each side of the tier limits.
    spends = {1: "39999.99", 2: "40000", 3: "100000", 4: "100000.01"}
    customers = [(k, f"C{k}", f"c{k}@x.io", None, "VIP") for k in spends]
    orders = [(k, str(k), "2025-01-01 00:00:00", "PLACED", "EAST") for k in spends]
    items = [(k, k, 1, "1", float(v), "0") for k, v in spends.items()]
    # Churn: anchor is 2025-12-31; customer 5 last ordered 180 days before, customer 6 181 days before.
    anchor = dt.date(2025, 12, 31)
    orders += [(10, "7", "2025-12-31 08:00:00", "PLACED", "EAST"),
               (11, "5", (anchor - dt.timedelta(days=180)).strftime("%Y-%m-%d 12:00:00"), "PLACED", "EAST"),
               (12, "6", (anchor - dt.timedelta(days=181)).strftime("%Y-%m-%d 12:00:00"), "PLACED", "EAST")]
    raw = raw_tables(spark, customers=customers, products=[(1, "pen", "Office", "Desk", 1.0)],
                     orders=orders, items=items)
    wh = build_warehouse(raw)
    tiers = {r.customer_id: r.spend_tier for r in segments.spend_tiers(wh).collect()}
    assert tiers == {1: "Low", 2: "Medium", 3: "Medium", 4: "High"}
    churned = {r.customer_id: r.days_since_last_order for r in cohorts.churned_customers(wh).collect()}
    assert 6 in churned and churned[6] == 181 and 5 not in churned


def _label(r, f, m):
    if r >= 4 and f >= 4 and m >= 4:
        return "Champions"
    if r >= 3 and f >= 3:
        return "Loyal Customers"
    if r >= 4 and f <= 2:
        return "Potential Loyalists"
    if 2 <= r <= 3 and 2 <= f <= 3:
        return "Regular Customers"
    if r <= 2 and f >= 3:
        return "At Risk"
    if r <= 2 and f <= 2:
        return "Lost"
    return "Regular Customers"


def test_all_rfm_score_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = df.select("r", "f", "m", segments.rfm_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()
    assert len(got) == 125
    for row in got:
        assert row.s == _label(row.r, row.f, row.m), tuple(row)


def test_frequency_segment_bounds(spark):
    # Made-up orders: customers with 1, 2, 4 and 5 orders.
    orders = []
    oid = 0
    for customer, n in ((1, 1), (2, 2), (3, 4), (4, 5)):
        for _ in range(n):
            oid += 1
            orders.append((oid, str(customer), "2025-03-01 00:00:00", "PLACED", "WEST"))
    wh = build_warehouse(raw_tables(spark, orders=orders))
    got = {r.customer_id: r.frequency_segment for r in segments.frequency_segments(wh).collect()}
    assert got == {1: "One-Time", 2: "Occasional", 3: "Occasional", 4: "Loyal"}


def test_cleaning_log_and_quarantine(spark):
    # Made-up raw rows, deliberately dirty: repeats, a bad email, a padded name,
    # a blank customer, a future date, unreadable numbers, orphans.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    raw = raw_tables(
        spark,
        customers=[(1, "A", "a@b.co", None, "VIP"), (1, "A", "a@b.co", None, "VIP"), (2, None, "bad", None, None)],
        products=[(1, "  LAMP ", "Home", "Light", 3.0), (1, "  LAMP ", "Home", "Light", 3.0), (2, "Desk", "Home", "Desk", 9.0)],
        orders=[(1, "1", "5-3-2024", "PLACED", "NORTH", t1), (1, "1.0", "2024-03-05 10:00:00", "SHIPPED", "NORTH", t2),
                (2, "", "2026-09-01 00:00:00", "PLACED", "SOUTH", t1), (2, "", "2026-09-01 00:00:00", "PLACED", "SOUTH", t1)],
        items=[(1, 1, 1, "2", 10.0, "5", t1), (1, 1, 1, "3", 10.0, "5", t2), (1, 1, 1, "3", 10.0, "5", t2),
               (2, 1, 2, "two", 5.0, "0", t1), (3, 99, 1, "1", 5.0, "0", t1), (4, 2, 77, "1", 5.0, "0", t1),
               (5, 2, 2, "1", 5.0, "150%", t1)])
    log = {(r.table, r.check): r["count"] for r in cleaning.cleaning_log(raw).collect()}
    assert log[("customers", "duplicate_rows_removed")] == 1
    assert log[("customers", "invalid_emails_flagged")] == 1
    assert log[("products", "duplicate_rows_removed")] == 1
    assert log[("products", "product_names_normalized")] == 1
    assert log[("orders", "duplicate_rows_removed")] == 2
    assert log[("orders", "missing_customer_id_flagged")] == 1
    assert log[("orders", "date_format_fixed")] == 0
    assert log[("orders", "future_dated_orders_flagged")] == 1
    assert log[("order_items", "duplicate_rows_removed")] == 2
    assert log[("order_items", "unparseable_numeric_rows_dropped")] == 1
    assert log[("order_items", "orphaned_order_id_rows_dropped")] == 1
    assert log[("order_items", "invalid_product_id_rows_dropped")] == 1
    assert log[("order_items", "discount_over_100_capped")] == 1
    reasons = sorted(r.reason for r in cleaning.rejected_order_lines(raw.order_items, raw.orders, raw.products).collect())
    assert reasons == ["orphaned_order", "superseded", "superseded", "unknown_product", "unparseable"]
    lines = {r.item_id: (r.quantity, r.discount_percent) for r in
             cleaning.clean_order_items(raw.order_items, raw.orders, raw.products).collect()}
    assert lines == {1: (3.0, 5.0), 5: (1.0, 100.0)}
    balance = {r.table: r.balanced for r in cleaning.reconcile_cleaning_counts(raw).collect()}
    assert all(balance.values()) and len(balance) == 4


def test_windows_step_by_row_not_month(spark):
    # Made-up sales in January, March and on an unknown date; February has none.
    orders = [(1, "1", "2025-01-10 00:00:00", "PLACED", "N"), (2, "1", "2025-03-10 00:00:00", "PLACED", "N"),
              (3, "1", None, "PLACED", "N")]
    items = [(1, 1, 1, "1", 100.0, "0"), (2, 2, 1, "1", 300.0, "0"), (3, 3, 1, "1", 50.0, "0")]
    wh = build_warehouse(raw_tables(spark, products=[(1, "cup", "Kitchen", "Mugs", 1.0)], orders=orders, items=items))
    rows = [tuple(r) for r in trends.revenue_growth(wh).orderBy(F.col("year_month").asc_nulls_first()).collect()]
    assert rows == [(None, 50.0, None, None), ("2025-01", 100.0, 50.0, 100.0), ("2025-03", 300.0, 100.0, 200.0)]
    ma = [r.moving_avg_3month for r in trends.moving_average_revenue(wh).orderBy(F.col("year_month").asc_nulls_first()).collect()]
    assert ma == [50.0, 75.0, 150.0]
