"""Read-only data-quality checks on the raw feeds.

Each check yields one ``(table, check, count)`` row; checks run on the raw
rows, repeats included, and independently of each other. Each table is read
once: identical rows are grouped (combined on the map side), which gives the
repeat count, and every row-level check is then summed over the groups,
weighted by their copies. Validation
gates nothing: it reports, and later steps run regardless.

Conventions: text that is blank or a null token after stripping counts as
null; other checks read the stripped text; a number is an optional sign,
digits and an optional fraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import parse_day_first, parse_iso_timestamp, ts_literal
from shoplake.functions.text import (email_is_valid, has_edge_space, is_null_text, null_if_token,
                                     parse_number, parse_percent)
from shoplake.schema import DEFAULT_AS_OF, RAW_SCHEMAS
from shoplake.sources.raw import RawTables


def _rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    return (counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count"))
        for c in checks])).alias("e")).select("e.*"))


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct raw row once, with ``_n``, its number of copies.

    Identical rows are combined on the map side, so even a row repeated a
    huge number of times is counted without landing whole in one task; every
    row-level check then weighs a distinct row by its copies.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias("_n"))


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))


def _duplicates() -> Column:
    return F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows")


def _without_parent(rows: DataFrame, key: str, parents: DataFrame, name: str) -> DataFrame:
    """One row: how many ``rows`` have a ``key`` that no parent has; they are counted per key before any join."""
    per_key = rows.groupBy(key).agg(F.count("*").alias("_n"))
    return (per_key.join(parents.select(key).distinct(), key, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name)))


def check_customers(customers: DataFrame) -> DataFrame:
    counts = _distinct_rows(customers).agg(
        _duplicates(),
        _weighted(is_null_text("customer_name")).alias("missing_customer_name"),
        _weighted(is_null_text("email") | ~email_is_valid("email")).alias("invalid_emails"))
    return _rows("customers", counts, ["duplicate_rows", "missing_customer_name", "invalid_emails"])


def check_products(products: DataFrame) -> DataFrame:
    counts = _distinct_rows(products).agg(
        _duplicates(),
        _weighted(is_null_text("product_name")).alias("missing_product_name"),
        _weighted(~is_null_text("product_name") & has_edge_space("product_name"))
        .alias("messy_name_whitespace"))
    return _rows("products", counts, ["duplicate_rows", "missing_product_name", "messy_name_whitespace"])


def _order_date_checks(date_text: Column, as_of) -> tuple[Column, Column]:
    s = null_if_token(date_text)
    either = F.coalesce(parse_iso_timestamp(s), parse_day_first(s))
    invalid = s.isNotNull() & either.isNull()
    future = F.coalesce(either > ts_literal(as_of), F.lit(False))
    return invalid, future


def check_orders(orders: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    invalid, future = _order_date_checks(F.col("order_date"), as_of)
    counts = _distinct_rows(orders).agg(
        _duplicates(),
        _weighted(is_null_text("customer_id")).alias("missing_customer_id"),
        _weighted(invalid).alias("invalid_date_format"),
        _weighted(future).alias("future_dated_orders"))
    return _rows("orders", counts,
                 ["duplicate_rows", "missing_customer_id", "invalid_date_format", "future_dated_orders"])


def check_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    qty_text = null_if_token("quantity")
    qty = parse_number(qty_text)
    disc = parse_percent(null_if_token("discount_percent"))
    counts = _distinct_rows(items).agg(
        _duplicates(),
        _weighted(qty < 0).alias("negative_quantity"),
        _weighted(qty == 0).alias("zero_quantity"),
        _weighted(qty_text.isNotNull() & qty.isNull()).alias("quantity_stored_as_text"),
        _weighted(disc > 100).alias("discount_over_100"))
    counts = (counts.crossJoin(_without_parent(items, "order_id", orders, "orphaned_order_id"))
              .crossJoin(_without_parent(items, "product_id", products, "invalid_product_id")))
    return _rows("order_items", counts,
                 ["duplicate_rows", "orphaned_order_id", "invalid_product_id", "negative_quantity",
                  "zero_quantity", "quantity_stored_as_text", "discount_over_100"])


def validate_raw_tables(raw: RawTables, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The seventeen raw data-quality counts as ``(table, check, count)`` rows."""
    return (check_customers(raw.customers)
            .unionByName(check_products(raw.products))
            .unionByName(check_orders(raw.orders, as_of))
            .unionByName(check_order_items(raw.order_items, raw.orders, raw.products)))


def null_profile(raw: RawTables) -> DataFrame:
    """Null count of every column of the four raw tables (null tokens count in text columns)."""
    out = None
    for name, df in raw.as_dict().items():
        fields = RAW_SCHEMAS[name].fields
        aggs = []
        for f in fields:
            test = is_null_text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).isNull()
            aggs.append(F.count_if(test).alias(f.name))
        part = _rows(name, df.agg(*aggs), [f.name for f in fields]).withColumnRenamed("check", "column") \
            .withColumnRenamed("count", "null_count")
        out = part if out is None else out.unionByName(part)
    return out


def orders_unknown_customer(raw: RawTables) -> DataFrame:
    """One row: raw orders whose given customer id names no raw customer."""
    text = null_if_token("customer_id")
    digits = F.regexp_replace(text, r"\.0$", "")
    as_id = F.when(F.coalesce(text.rlike(r"^[+-]?[0-9]+(\.0)?$"), F.lit(False)), digits.try_cast("bigint"))
    given = raw.orders.select(text.alias("_text"), as_id.alias("customer_id")).filter(F.col("_text").isNotNull())
    known = raw.customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    return (given.join(known, "customer_id", "left")
            .agg(F.count_if(F.col("_known").isNull()).cast("bigint").alias("unknown_customer_orders")))
