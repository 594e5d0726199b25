"""Incremental upkeep: merge arriving order records, refresh the warehouse from new rows only.

Each run merges the stored newest records with the new ones: the newest
``ingested_at`` per key wins, and an equal or older record changes nothing.
Records are kept in parts by key, of which a run rewrites only those it
touches. A run stopped midway publishes nothing and can simply run again;
replaying a batch changes no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import ts_literal
from shoplake.operators.cleaning import (CleanTables, cap_discount, clean_customers, clean_products,
                                         coerce_numerics, drop_unparseable, flag_future_orders, flag_newest,
                                         flag_unknown, shape_orders)
from shoplake.plans.warehouse import load_counts
from shoplake.schema import CLEAN_SCHEMAS, DEFAULT_AS_OF
from shoplake.session import reliable_checkpoint
from shoplake.sources.partitions import (IDS_PER_PART, Change, PartitionedStore, PartitionedTable,
                                         key_range)
from shoplake.sources.raw import RawTables


def newest_per_key(records: DataFrame, key: str) -> DataFrame:
    """One record per key: the one with the latest ``ingested_at`` (ties are identical copies)."""
    cols = [c for c in records.columns if c != key]
    return (records.groupBy(key)
            .agg(F.max_by(F.struct(*cols), "ingested_at").alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))


def _orders_table(ids_per_part: int) -> PartitionedTable:
    return PartitionedTable(
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, region_code string, "
        "ingested_at timestamp_ntz", key_range("order_id", ids_per_part))


def orders_store(spark: SparkSession, root: str, ids_per_part: int = IDS_PER_PART) -> PartitionedStore:
    """The folder in which :func:`merge_orders_batch` keeps the cleaned orders."""
    return PartitionedStore(spark, root, {"orders": _orders_table(ids_per_part)})


def current_orders(store: PartitionedStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The merged orders in the cleaned layout, with dates judged at ``as_of``."""
    return (flag_future_orders(store.read("orders"), as_of)
            .withColumn("customer_id_missing", F.col("customer_id").isNull())
            .select([f.name for f in CLEAN_SCHEMAS["orders"].fields]))


def _merge_orders(store: PartitionedStore, change: Change, batch: DataFrame) -> None:
    parts = store.parts_of("orders", batch)
    stored = store.read("orders", parts)
    arrived = shape_orders(batch, keep=["ingested_at"]).select(stored.columns)
    change.replace("orders", parts, newest_per_key(stored.unionByName(arrived), "order_id"))


def merge_orders_batch(store: PartitionedStore, batch: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert one batch of raw order records by ``order_id``; returns the cleaned orders.

    Only parts that hold an order of the batch are read and written again.
    """
    change = store.change()
    _merge_orders(store, change, batch)
    change.commit()
    return current_orders(store, as_of)


def received_since(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``feed`` received after the newest stored row.

    That row's time is read first and compared as a constant, so the filter
    reaches the feed's scan, which skips files and row groups of older rows.
    """
    mark = stored.agg(F.max("ingested_at")).first()[0]
    return feed if mark is None else feed.filter(F.col("ingested_at") > ts_literal(mark.isoformat(sep=" ")))


def warehouse_store(spark: SparkSession, root: str, ids_per_part: int = IDS_PER_PART) -> PartitionedStore:
    """The folder in which :func:`incremental_warehouse_refresh` keeps its records."""
    def whole(table: str) -> PartitionedTable:
        columns = CLEAN_SCHEMAS[table].fields
        return PartitionedTable(", ".join(f"{c.name} {c.dataType.simpleString()}" for c in columns), "0L")

    return PartitionedStore(spark, root, {
        "customers": whole("customers"),
        "products": whole("products"),
        "orders": _orders_table(ids_per_part),
        "lines": PartitionedTable(
            "item_id bigint, order_id bigint, product_id bigint, quantity double, unit_price double, "
            "discount_percent double, ingested_at timestamp_ntz, order_known boolean, product_known boolean",
            key_range("item_id", ids_per_part)),
    })


def stored_tables(store: PartitionedStore, as_of: dt.datetime = DEFAULT_AS_OF) -> CleanTables:
    """The four cleaned tables as of the last refresh; the lenient load of these is the warehouse."""
    lines = drop_unparseable(store.read("lines").filter("order_known and product_known"))
    return CleanTables(customers=store.read("customers"), products=store.read("products"),
                       orders=current_orders(store, as_of),
                       order_items=lines.drop("ingested_at", "order_known", "product_known"),
                       unique_keys=("orders", "order_items"))


def _lines_to_judge_again(store: PartitionedStore, new_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stored lines whose order has arrived, or whose product came into or left the catalog."""
    lines = store.read("lines")
    found = lines.filter("not order_known").join(new_orders.select("order_id"), "order_id", "left_semi")
    before = store.read("products").select("product_id").distinct()
    moved = reliable_checkpoint(products.exceptAll(before).unionByName(before.exceptAll(products)))
    if not moved.isEmpty():
        found = found.unionByName(lines.join(moved, "product_id", "left_semi"), allowMissingColumns=True)
    return found


def incremental_warehouse_refresh(raw: RawTables, store: PartitionedStore,
                                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the warehouse from order and line rows received since the last run.

    Only parts that hold a new order or line, or a line whose order or product
    has come or gone, are written again; customers and products are taken whole
    from the current feeds. :func:`stored_tables` then gives the same warehouse
    as a full rebuild. Returns loaded and rejected rows per table. The feeds must
    be file scans (see :func:`shoplake.operators.cleaning.flag_newest`).
    """
    new_orders = received_since(raw.orders, store.read("orders"))
    new_lines = received_since(raw.order_items, store.read("lines"))
    products = raw.products.select("product_id").distinct()
    change = store.change()
    _merge_orders(store, change, new_orders)

    parts = store.parts_of("lines", new_lines) | store.parts_of(
        "lines", _lines_to_judge_again(store, new_orders, products))
    stored = store.read("lines", parts).drop("order_known", "product_known")
    arrived = cap_discount(coerce_numerics(new_lines)).select(stored.columns)
    records = stored.unionByName(arrived)
    orders = change.read("orders", store.parts_of("orders", records))
    # Judged where they are: only writing the parts shuffles the lines.
    judged = flag_unknown(flag_newest(records, "item_id").filter("_newest"), "order_id", orders, "_no_order")
    judged = flag_unknown(judged, "product_id", products, "_no_product")
    change.replace("lines", parts, judged.withColumns(
        {"order_known": ~F.col("_no_order"), "product_known": ~F.col("_no_product")}))
    change.replace("customers", {0}, clean_customers(raw.customers))
    change.replace("products", {0}, clean_products(raw.products))
    change.commit()
    return load_counts(stored_tables(store, as_of))
