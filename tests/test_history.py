"""Order versions, late arrivals, margins and the sales table on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from shoplake.operators.defects import corrupt_order_items
from shoplake.operators.history import late_arrival_report, order_history
from shoplake.operators.revenue import monthly_revenue, product_margins, sales_mart
from shoplake.plans.warehouse import build_warehouse
from tests.rows import raw_tables


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, n, hour)


def test_order_history_starts_a_version_at_each_change(spark):
    rows = [(1, "7", "2026-01-01", "PLACED", "N", day(1)), (1, "7", "2026-01-01", "PLACED", "N", day(1)),
            (1, "7.0", "1-1-2026", "PLACED", "N", day(2)), (1, "7", "2026-01-01", "SHIPPED", "N", day(3)),
            (1, "7", "2026-01-01", "PLACED", "N", day(4)), (2, None, None, None, None, day(5))]
    got = order_history(raw_tables(spark, orders=rows).orders).orderBy("order_id", "valid_from").collect()
    assert [(r.order_id, r.customer_id, r.status, r.valid_from, r.valid_to) for r in got] == [
        (1, 7, "PLACED", day(1), day(3)), (1, 7, "SHIPPED", day(3), day(4)), (1, 7, "PLACED", day(4), None),
        (2, None, None, day(5), None)]


def test_late_arrivals(spark):
    raw = raw_tables(
        spark,
        orders=[(1, "7", "2026-01-02 12:00:00", "PLACED", "N", day(9, 12)), (2, "7", "junk", "PLACED", "N", day(9)),
                (3, "7", "2026-01-02 12:00:00", "PLACED", "N", day(2))],
        items=[(1, 1, 1, "1", 1.0, "0", day(9, 13)), (2, 9, 1, "1", 1.0, "0", day(9))])
    got = {(r.feed, r.year_month): (r.received_rows, r.late_rows, r.max_delay_days)
           for r in late_arrival_report(raw.orders, raw.order_items).collect()}
    assert got == {("orders", "2026-01"): (2, 0, 7), ("orders", None): (1, 0, None),
                   ("order_items", "2026-01"): (1, 1, 7), ("order_items", None): (1, 0, None)}
    early = late_arrival_report(raw.orders.where("order_id = 3"), raw.order_items.limit(0)).collect()
    assert early[0].max_delay_days == -1


def test_margins_and_sales_table(spark):
    wh = build_warehouse(raw_tables(
        spark, customers=[(1, "A", "a@b.co", None, "VIP")],
        products=[(1, "lamp", "Home", "Light", 3.0), (2, "desk", "Home", "Wood", None)],
        orders=[(1, "1", "2026-01-02", "PLACED", "N"), (2, "5", None, "PLACED", "N")],
        items=[(1, 1, 1, "2", 10.0, "50"), (2, 2, 1, "0.5", 1.0, "0"), (3, 1, 2, "1", 4.0, "0"),
               (4, 1, 1, "1", None, "0"), (5, 1, 1, "-1", 9.0, "0")]))
    margins = {r.product_id: tuple(r)[3:] for r in product_margins(wh).collect()}
    assert margins == {1: (10.5, 7.5, 3.0, 28.57), 2: (4.0, None, None, None)}
    sales = {r.item_id: r for r in sales_mart(wh).collect()}
    assert set(sales) == {1, 2, 3, 4}
    assert (sales[1].customer_name, sales[1].product_name, sales[1].line_revenue) == ("A", "Lamp", 10.0)
    assert (sales[2].customer_id, sales[2].customer_name, sales[2].year_month) == (5, None, None)
    assert sales[4].line_revenue is None
    assert {r.year_month: r.revenue for r in monthly_revenue(wh).collect()} == {"2026-01": 14.0, None: 0.5}


def test_undamaged_quantities_keep_their_digits(spark):
    quantities = [2.25, 0.04, 3.0, 12000000.5]
    items = spark.createDataFrame(
        [(10 + i, 1, 1, q, 1.0, 0.0) for i, q in enumerate(quantities)],
        "item_id long, order_id long, product_id long, quantity double, unit_price double, discount_percent double")
    orders = spark.createDataFrame([(1, day(1))], "order_id long, order_date timestamp_ntz")
    got = corrupt_order_items(items, orders).orderBy("item_id").collect()
    assert [r.quantity for r in got] == ["2.25", "0.04", "3.0", "12000000.5"]
