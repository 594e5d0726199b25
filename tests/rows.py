"""Builders of small raw tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt

from shoplake.schema import RAW_SCHEMAS
from shoplake.sources.raw import RawTables

T0 = dt.datetime(2026, 1, 1)


def raw_tables(spark, customers=(), products=(), orders=(), items=()) -> RawTables:
    """Raw tables from tuples in the raw column order; missing ingested_at defaults to T0."""
    def orders_rows(rows):
        return [r if len(r) == 6 else tuple(r) + (T0,) for r in rows]

    def item_rows(rows):
        return [r if len(r) == 7 else tuple(r) + (T0,) for r in rows]

    return RawTables(
        customers=spark.createDataFrame(list(customers), RAW_SCHEMAS["customers_raw"]),
        products=spark.createDataFrame(list(products), RAW_SCHEMAS["products_raw"]),
        orders=spark.createDataFrame(orders_rows(orders), RAW_SCHEMAS["orders_raw"]),
        order_items=spark.createDataFrame(item_rows(items), RAW_SCHEMAS["order_items_raw"]),
    )
