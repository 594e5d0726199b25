"""Integrity rules of the warehouse, checked on the cleaned tables.

Parquet enforces no keys, so the rules are counted here:

* ``primary_key``: rows minus distinct non-null keys, per table;
* ``not_null``: customer and product names, a line's order and product;
* ``allowed_values``: ``customer_type`` and ``status`` outside their lists
  (exact match; null passes);
* ``foreign_key``: references to rows missing from the cleaned parents.

Key uniqueness is found with a per-key count (pre-aggregated on the map side)
and a join back, never with a window, so a key repeated on a huge number of
rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CleanTables
from shoplake.schema import CUSTOMER_TYPES, ORDER_STATUSES, TABLE_KEYS

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
NOT_NULL = "not_null"
ALLOWED_VALUES = "allowed_values"


def _not_null_violation(table: str) -> Column | None:
    if table == "customers":
        return F.col("customer_name").isNull()
    if table == "products":
        return F.col("product_name").isNull()
    if table == "order_items":
        return F.col("order_id").isNull() | F.col("product_id").isNull()
    return None


def _not_null_count(table: str) -> Column | None:
    if table == "order_items":
        return (F.count_if(F.col("order_id").isNull()) + F.count_if(F.col("product_id").isNull()))
    rule = _not_null_violation(table)
    return None if rule is None else F.count_if(rule)


def _allowed_values_violation(table: str) -> Column | None:
    if table == "customers":
        return F.col("customer_type").isNotNull() & ~F.col("customer_type").isin(*CUSTOMER_TYPES)
    if table == "orders":
        return F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)
    return None


def _check_rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    return (counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count"))
        for c in checks])).alias("e")).select("e.*"))


def _dangling(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``key`` is absent from the parent."""
    parent_key = parent_key or key
    ids = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return child.filter(F.col(key).isNotNull()).join(ids, key, "left_anti")


def constraint_report(clean: CleanTables) -> DataFrame:
    """Eleven ``(table, check, count)`` rows, zeros included."""
    parts = []
    for table, df in clean.as_dict().items():
        key = TABLE_KEYS[table]
        aggs = [(F.count("*") - F.count_distinct(key)).alias("primary_key")]
        checks = ["primary_key"]
        nn = _not_null_count(table)
        if nn is not None:
            aggs.append(nn.alias("not_null"))
            checks.append("not_null")
        av = _allowed_values_violation(table)
        if av is not None:
            aggs.append(F.count_if(av).alias("allowed_values"))
            checks.append("allowed_values")
        parts.append(_check_rows(table, df.agg(*aggs), checks))
    orders_fk = _dangling(clean.orders, "customer_id", clean.customers).agg(F.count("*").alias("foreign_key"))
    items_fk = (_dangling(clean.order_items, "order_id", clean.orders).agg(F.count("*").alias("a"))
                .crossJoin(_dangling(clean.order_items, "product_id", clean.products)
                           .agg(F.count("*").alias("b")))
                .select((F.col("a") + F.col("b")).alias("foreign_key")))
    parts.append(_check_rows("orders", orders_fk, ["foreign_key"]))
    parts.append(_check_rows("order_items", items_fk, ["foreign_key"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blocking_violations(report: DataFrame) -> DataFrame:
    """Rows of a constraint report that must stop a strict load (non-zero, not foreign keys)."""
    return report.filter((F.col("check") != "foreign_key") & (F.col("count") > 0))


def primary_key_conflicts(clean: CleanTables) -> DataFrame:
    """Every non-null key on two or more cleaned rows, with row and distinct-row counts."""
    out = None
    for table, df in clean.as_dict().items():
        key = TABLE_KEYS[table]
        rows = (df.filter(F.col(key).isNotNull())
                .groupBy(key).agg(F.count("*").alias("row_count"))
                .filter(F.col("row_count") > 1))
        distinct = (df.filter(F.col(key).isNotNull()).dropDuplicates()
                    .groupBy(key).agg(F.count("*").alias("distinct_rows")))
        part = (rows.join(distinct, key)
                .select(F.lit(table).alias("table"), F.col(key).cast("bigint").alias("key_value"),
                        "row_count", "distinct_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def classify_rows(df: DataFrame, table: str, key_is_unique: bool = False) -> DataFrame:
    """Adds ``reason``: null for a row that loads, else why the warehouse rejects it.

    A key that is null or on more than one row rejects every row carrying it;
    then missing required values; then values outside the allowed lists.
    ``key_is_unique`` skips the repeated-key search for a table whose
    producer already guarantees one row per key.
    """
    key = TABLE_KEYS[table]
    reason = F.when(F.col(key).isNull(), F.lit(NULL_KEY))
    if key_is_unique:
        marked = df
    else:
        repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
                    .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
        marked = df.join(repeated, key, "left")
        reason = reason.when(F.col("_repeated").isNotNull(), F.lit(DUPLICATE_KEY))
    nn = _not_null_violation(table)
    if nn is not None:
        reason = reason.when(nn, F.lit(NOT_NULL))
    av = _allowed_values_violation(table)
    if av is not None:
        reason = reason.when(av, F.lit(ALLOWED_VALUES))
    return marked.select(*[F.col(c) for c in df.columns], reason.alias("reason"))
