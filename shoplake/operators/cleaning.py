"""Cleaning of the four raw feeds.

Policy: flag what is doubtful, drop only repeats and unusable order lines, and
count every fix so the log accounts for each removed row.

* customers: exact repeated rows removed; emails flagged valid or invalid.
* products: exact repeated rows removed; names stripped and title-cased.
* orders: the newest record of each order kept; customer ids parsed and
  flagged when missing; dates repaired; future dates flagged.
* order lines: the newest record of each line kept; numbers parsed; lines
  with unusable numbers, an unknown order or an unknown product dropped;
  discounts above 100 capped.

Jobs that write whole tables clean them ``in_place``: repeated keys and unknown
references, which are few in a sound shop, are looked up first in narrow jobs of
their own, and the wide rows are then filtered without a shuffle.

"Newest record" is a per-key aggregate (``max_by`` on ``ingested_at``), which
Spark pre-aggregates on the map side, so a key with many records never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_iso_timestamp, repair_order_date, ts_literal
from shoplake.functions.text import (email_is_valid, parse_integer_id, parse_number,
                                     parse_percent, strip, title_case)
from shoplake.schema import DEFAULT_AS_OF
from shoplake.session import small_side
from shoplake.sources.raw import RawTables

# Reasons an order line is set aside, in the order the cleaning steps apply.
SUPERSEDED = "superseded"
UNPARSEABLE = "unparseable"
ORPHANED_ORDER = "orphaned_order"
UNKNOWN_PRODUCT = "unknown_product"

DISCOUNT_CAP = 100.0


@dataclass(frozen=True)
class CleanTables:
    """The four cleaned tables.

    ``unique_keys`` names the tables known to hold one row per key (cleaning
    keeps only the newest record of each order and line), so loads need not
    search them for repeated keys. ``order_totals`` may hold the result of
    :func:`shoplake.operators.sales.exact_order_totals` for several uses.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    unique_keys: tuple[str, ...] = ()
    order_totals: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
        }


# ---------------------------------------------------------------- customers

def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove copies of a full row (nulls compare equal), before any value is changed."""
    return df.dropDuplicates()


def flag_emails(customers: DataFrame) -> DataFrame:
    """Adds ``email_valid``; the stored email is unchanged."""
    return customers.withColumn("email_valid", email_is_valid("email"))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per distinct raw row, with ``email_valid`` and a parsed registration date.

    Rows sharing a ``customer_id`` but differing elsewhere all stay; names,
    emails and types are kept exactly as received.
    """
    return (raw_customers.transform(drop_exact_duplicates).transform(flag_emails)
            .select(
                "customer_id", "customer_name", "email", "email_valid",
                parse_iso_timestamp(strip("registration_date")).alias("registration_date"),
                "customer_type"))


# ----------------------------------------------------------------- products

def normalize_product_name(name: Column | str) -> Column:
    """Stripped, title-cased product name; null stays null."""
    return title_case(strip(name))


def normalize_product_names(products: DataFrame) -> DataFrame:
    """Names stripped and title-cased; null names stay null."""
    return products.withColumn("product_name", normalize_product_name("product_name"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """One row per distinct raw row (chosen before names change), names normalised."""
    return (raw_products.transform(drop_exact_duplicates).transform(normalize_product_names)
            .select("product_id", "product_name", "category", "subcategory", "cost_price"))


def _products_with_change_flag(raw_products: DataFrame) -> DataFrame:
    return (raw_products.dropDuplicates()
            .select("product_id", "product_name",
                    normalize_product_name("product_name").alias("_normalized")))


# ----------------------------------------------------------- newest records

def flag_newest(records: DataFrame, key: str) -> DataFrame:
    """Adds ``_newest``: true for one record per ``key``, the first of those with the latest ``ingested_at``.

    Rows get a number from the scan's split and position, which a recomputed
    task reproduces; ``records`` must therefore be a file scan (as
    :func:`shoplake.sources.raw.read_raw_table` returns), not the output of a
    shuffle. Only the keys are counted over all rows; the newest record is
    searched among those of repeated keys, with aggregates that combine on the
    map side, so a key with a huge number of copies is spread over many tasks.
    """
    rows = records.withColumn("_row", F.monotonically_increasing_id())
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    repeated = small_side(rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
                          .filter("_n > 1").select("_key"))
    newest = small_side(rows.join(repeated, same_key, "left_semi").groupBy(F.col(key).alias("_key"))
                        .agg(F.max_by("_row", F.struct(F.col("ingested_at"), -F.col("_row"))).alias("_newest_row")))
    return (rows.join(newest, same_key, "left")
            .withColumn("_newest", F.coalesce(F.col("_row") == F.col("_newest_row"), F.lit(True)))
            .drop("_row", "_key", "_newest_row"))


def flag_unknown(rows: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: whether ``key`` is null or missing from ``known``; the unknown ids are looked up first."""
    unknown = small_side(rows.select(key).filter(F.col(key).isNotNull()).distinct()
                         .join(known.select(key), key, "left_anti"))
    return (rows.join(unknown.withColumn("_unknown", F.lit(True)), key, "left")
            .withColumn(name, F.col(key).isNull() | F.col("_unknown").isNotNull()).drop("_unknown"))


# ------------------------------------------------------------------- orders

def latest_orders(raw_orders: DataFrame) -> DataFrame:
    """The newest raw record of each order (copies at the newest time are identical)."""
    payload = F.struct("customer_id", "order_date", "status", "region_code", "ingested_at")
    return (raw_orders.groupBy("order_id")
            .agg(F.max_by(payload, "ingested_at").alias("r"))
            .select("order_id", "r.*"))


def flag_missing_customer(orders: DataFrame) -> DataFrame:
    """Customer id text parsed to a number (blank, null tokens and junk give null), and flagged."""
    return (orders.withColumn("customer_id", parse_integer_id("customer_id"))
            .withColumn("customer_id_missing", F.col("customer_id").isNull()))


def repair_order_dates(orders: DataFrame) -> DataFrame:
    """Order date text read by the first fitting format; ``_date_fixed`` marks fallback formats."""
    repaired = repair_order_date(F.col("order_date"))
    return (orders.withColumn("_date", repaired)
            .withColumn("order_date", F.col("_date.ts"))
            .withColumn("_date_fixed", F.col("_date.fixed"))
            .drop("_date"))


def flag_future_orders(orders: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Adds ``is_future_dated``: the order date is strictly after ``as_of`` (false for no date)."""
    return orders.withColumn("is_future_dated",
                             F.coalesce(F.col("order_date") > ts_literal(as_of), F.lit(False)))


def shape_orders(latest: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF,
                 keep_fix_flag: bool = False, date_formats: Sequence[str] = (),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Parse customer ids and dates of newest order records into the cleaned layout, followed by columns to ``keep``."""
    # The steps of flag_missing_customer, repair_order_dates and flag_future_orders,
    # written as one projection so the plan stays small.
    parsed = latest.select("order_id", parse_integer_id("customer_id").alias("customer_id"),
                           repair_order_date(F.col("order_date"), date_formats).alias("_date"), "status", "region_code", *keep)
    cols = [
        "order_id", "customer_id",
        F.col("customer_id").isNull().alias("customer_id_missing"),
        F.col("_date.ts").alias("order_date"),
        F.coalesce(F.col("_date.ts") > ts_literal(as_of), F.lit(False)).alias("is_future_dated"),
        "status", "region_code", *keep,
    ]
    if keep_fix_flag:
        cols.append(F.col("_date.fixed").alias("_date_fixed"))
    return parsed.select(cols)


def clean_orders(raw_orders: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF,
                 date_formats: Sequence[str] = (), in_place: bool = False) -> DataFrame:
    """One row per order: newest record, parsed customer id, repaired date, flags."""
    latest = flag_newest(raw_orders, "order_id").filter("_newest") if in_place else latest_orders(raw_orders)
    return shape_orders(latest, as_of, date_formats=date_formats)


# -------------------------------------------------------------- order lines

def parse_line_numbers(lines: DataFrame) -> DataFrame:
    """Adds ``_quantity`` and ``_discount``: the numbers read from the raw text."""
    return (lines.withColumn("_quantity", parse_number("quantity"))
            .withColumn("_discount", parse_percent("discount_percent")))


def _cap(discount: Column) -> Column:
    return F.when(discount > DISCOUNT_CAP, F.lit(DISCOUNT_CAP)).otherwise(discount)


def _shape_items(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "item_id", "order_id", "product_id",
        F.col("_quantity").alias("quantity"),
        "unit_price",
        _cap(F.col("_discount")).alias("discount_percent"))


def order_ids(raw_orders: DataFrame) -> DataFrame:
    """Every order id of the cleaned orders (one cleaned order per raw order id)."""
    return raw_orders.select("order_id").distinct()


def product_ids(raw_products: DataFrame) -> DataFrame:
    """Every product id of the cleaned products (duplicates removal keeps every id)."""
    return raw_products.select("product_id").distinct()


def coerce_numerics(items: DataFrame) -> DataFrame:
    """Quantity and discount read as numbers (every ``%`` removed first); null when unreadable."""
    return (items.withColumn("quantity", parse_number("quantity"))
            .withColumn("discount_percent", parse_percent("discount_percent")))


def drop_unparseable(items: DataFrame) -> DataFrame:
    """Drop lines whose quantity or discount is null after :func:`coerce_numerics`."""
    return items.filter(F.col("quantity").isNotNull() & F.col("discount_percent").isNotNull())


def drop_orphan_items(items: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Keep lines whose ``order_id`` exists (a semi-join: lines are never duplicated)."""
    return items.join(known_orders.select("order_id"), "order_id", "left_semi")


def drop_unknown_products(items: DataFrame, known_products: DataFrame) -> DataFrame:
    """Keep lines whose ``product_id`` exists."""
    return items.join(known_products.select("product_id"), "product_id", "left_semi")


def cap_discount(items: DataFrame, cap: float = DISCOUNT_CAP) -> DataFrame:
    """Discounts above ``cap`` become ``cap``; negative discounts and quantities stay."""
    d = F.col("discount_percent")
    return items.withColumn("discount_percent", F.when(d > cap, F.lit(float(cap))).otherwise(d))


def newest_parsed_lines(raw_items: DataFrame) -> DataFrame:
    """The newest record of each line, with quantity and discount already parsed.

    Numbers are parsed on the map side, so the newest record is taken with
    one ``max_by`` per column over primitive values, which Spark runs as a
    hash aggregate (no sort of all lines) and prunes columns a query does not
    use. Rows equal in ``item_id`` and ``ingested_at`` are copies, so the
    per-column newest values all come from the same record.
    """
    parsed = raw_items.select(
        "item_id", "order_id", "product_id", parse_number("quantity").alias("quantity"), "unit_price",
        parse_percent("discount_percent").alias("discount_percent"), "ingested_at")
    cols = ["order_id", "product_id", "quantity", "unit_price", "discount_percent"]
    return parsed.groupBy("item_id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in cols])


def clean_order_items(raw_items: DataFrame, raw_orders: DataFrame,
                      raw_products: DataFrame, in_place: bool = False) -> DataFrame:
    """One row per surviving line: newest record, parsed numbers, known order and product."""
    if in_place:
        return cleaned_from_fates(line_fates(raw_items, raw_orders, raw_products))
    newest = newest_parsed_lines(raw_items)
    # Both existence filters keep the same lines in either order; checking
    # products first leaves the lines partitioned by order_id, which the
    # per-order revenue aggregate and the order join then reuse.
    kept = drop_orphan_items(drop_unknown_products(drop_unparseable(newest), product_ids(raw_products)),
                             order_ids(raw_orders))
    return cap_discount(kept).select("item_id", "order_id", "product_id", "quantity", "unit_price",
                                     "discount_percent")


def line_fates(raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: null when it becomes a cleaned line, else the first step removing it.

    Among identical copies of the newest record exactly one is kept and the
    rest are ``superseded``; ``raw_items`` must be a file scan (see
    :func:`flag_newest`). Lines are not shuffled unless repeated keys or
    unknown references are many.
    """
    lines = flag_newest(raw_items, "item_id").filter(F.col("item_id").isNotNull())
    lines = flag_unknown(lines, "order_id", order_ids(raw_orders), "_orphaned")
    lines = flag_unknown(lines, "product_id", product_ids(raw_products), "_unknown_product")
    reason = (F.when(~F.col("_newest"), F.lit(SUPERSEDED))
              .when(F.col("_quantity").isNull() | F.col("_discount").isNull(), F.lit(UNPARSEABLE))
              .when(F.col("_orphaned"), F.lit(ORPHANED_ORDER))
              .when(F.col("_unknown_product"), F.lit(UNKNOWN_PRODUCT)))
    return parse_line_numbers(lines).withColumn("reason", reason)


def rejected_order_lines(raw_items: DataFrame, raw_orders: DataFrame,
                         raw_products: DataFrame) -> DataFrame:
    """Quarantine: every raw line that cleaning removes, raw values unchanged, with its reason."""
    return rejected_from_fates(line_fates(raw_items, raw_orders, raw_products))


def rejected_from_fates(fates: DataFrame) -> DataFrame:
    return (fates.filter(F.col("reason").isNotNull())
            .select("item_id", "order_id", "product_id", "quantity", "unit_price",
                    "discount_percent", "ingested_at", "reason"))


def cleaned_from_fates(fates: DataFrame) -> DataFrame:
    return _shape_items(fates.filter(F.col("reason").isNull()))


# --------------------------------------------------------------- all tables

def clean_tables(raw: RawTables, as_of: dt.datetime | Column = DEFAULT_AS_OF, in_place: bool = False) -> CleanTables:
    """All four cleaned tables (lazy plans, apart from the look-ups of ``in_place``)."""
    return CleanTables(
        customers=clean_customers(raw.customers),
        products=clean_products(raw.products),
        orders=clean_orders(raw.orders, as_of, in_place=in_place),
        order_items=clean_order_items(raw.order_items, raw.orders, raw.products, in_place),
        unique_keys=("orders", "order_items"),
    )


def _log_rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (table, check, count) rows."""
    return (counts.select(F.lit(table).alias("table"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("check"),
                                                       F.col(c).cast("bigint").alias("count"))
                                              for c in checks])).alias("e"))
            .select("table", "e.check", "e.count"))


def cleaning_log(raw: RawTables, as_of: dt.datetime | Column = DEFAULT_AS_OF,
                 fates: DataFrame | None = None, date_formats: Sequence[str] = ()) -> DataFrame:
    """The thirteen cleaning counts as ``(table, check, count)`` rows, zeros included.

    ``fates`` may pass an already computed :func:`line_fates` frame.
    """
    raw_customers = raw.customers.agg(F.count("*").alias("n"))
    customers = clean_customers(raw.customers).agg(
        F.count("*").alias("kept"), F.count_if(~F.col("email_valid")).alias("invalid_emails_flagged"))
    customers = (raw_customers.crossJoin(customers)
                 .withColumn("duplicate_rows_removed", F.col("n") - F.col("kept")))

    raw_products = raw.products.agg(F.count("*").alias("n"))
    products = _products_with_change_flag(raw.products).agg(
        F.count("*").alias("kept"),
        F.count_if(F.col("product_name").isNotNull()
                   & (F.col("product_name") != F.col("_normalized"))).alias("product_names_normalized"))
    products = (raw_products.crossJoin(products)
                .withColumn("duplicate_rows_removed", F.col("n") - F.col("kept")))

    raw_orders = raw.orders.agg(F.count("*").alias("n"))
    orders = shape_orders(latest_orders(raw.orders), as_of, True, date_formats).agg(
        F.count("*").alias("kept"),
        F.count_if("customer_id_missing").alias("missing_customer_id_flagged"),
        F.count_if("_date_fixed").alias("date_format_fixed"),
        F.count_if("is_future_dated").alias("future_dated_orders_flagged"))
    orders = (raw_orders.crossJoin(orders)
              .withColumn("duplicate_rows_removed", F.col("n") - F.col("kept")))

    if fates is None:
        fates = line_fates(raw.order_items, raw.orders, raw.products)
    items = fates.agg(
        F.count_if(F.col("reason") == SUPERSEDED).alias("duplicate_rows_removed"),
        F.count_if(F.col("reason") == UNPARSEABLE).alias("unparseable_numeric_rows_dropped"),
        F.count_if(F.col("reason") == ORPHANED_ORDER).alias("orphaned_order_id_rows_dropped"),
        F.count_if(F.col("reason") == UNKNOWN_PRODUCT).alias("invalid_product_id_rows_dropped"),
        F.count_if(F.col("reason").isNull() & (F.col("_discount") > DISCOUNT_CAP))
        .alias("discount_over_100_capped"))

    return (_log_rows("customers", customers, ["duplicate_rows_removed", "invalid_emails_flagged"])
            .unionByName(_log_rows("products", products,
                                   ["duplicate_rows_removed", "product_names_normalized"]))
            .unionByName(_log_rows("orders", orders,
                                   ["duplicate_rows_removed", "missing_customer_id_flagged",
                                    "date_format_fixed", "future_dated_orders_flagged"]))
            .unionByName(_log_rows("order_items", items,
                                   ["duplicate_rows_removed", "unparseable_numeric_rows_dropped",
                                    "orphaned_order_id_rows_dropped", "invalid_product_id_rows_dropped",
                                    "discount_over_100_capped"])))


def reconcile_cleaning_counts(raw: RawTables, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Per table: raw rows, cleaned rows, logged drops, and whether they balance."""
    log = cleaning_log(raw, as_of)
    drops = (log.filter(F.col("check").isin("duplicate_rows_removed", "unparseable_numeric_rows_dropped",
                                            "orphaned_order_id_rows_dropped",
                                            "invalid_product_id_rows_dropped"))
             .groupBy("table").agg(F.sum("count").alias("dropped_rows")))
    clean = clean_tables(raw, as_of)
    counts = None
    for table, raw_df, clean_df in (("customers", raw.customers, clean.customers),
                                    ("products", raw.products, clean.products),
                                    ("orders", raw.orders, clean.orders),
                                    ("order_items", raw.order_items, clean.order_items)):
        one = (raw_df.agg(F.count("*").alias("raw_rows"))
               .crossJoin(clean_df.agg(F.count("*").alias("cleaned_rows")))
               .select(F.lit(table).alias("table"), "raw_rows", "cleaned_rows"))
        counts = one if counts is None else counts.unionByName(one)
    return (counts.join(drops, "table", "left")
            .select("table", "raw_rows", "cleaned_rows",
                    F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"))
            .withColumn("balanced", F.col("raw_rows") == F.col("cleaned_rows") + F.col("dropped_rows")))
