"""Table layouts and the business constants shared by every job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Names of the four raw feeds, as stored by the load jobs.
RAW_TABLES = ("customers_raw", "products_raw", "orders_raw", "order_items_raw")

# Names of the cleaned / warehouse tables, in load order.
TABLES = ("customers", "products", "orders", "order_items")

# Key column of each cleaned table.
TABLE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

# Allowed values of the two enumerated columns (exact match, case and padding count).
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")

# Text that stands for a missing value in the raw feeds (compared after stripping).
NULL_TOKENS = ("NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None")

# Email rule: one "@", no whitespace, and a dot in the domain part.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Order dates after this time are future-dated, unless a caller or the session names another time.
DEFAULT_AS_OF = _dt.datetime(2026, 8, 9, 0, 0, 0)

# Frequency segments by number of known orders, and spend tier thresholds.
LOYAL_FROM_ORDERS = 5
SPEND_MEDIUM = 40000
SPEND_HIGH = 100000

# A customer is churned when the last order is more than this many days before the anchor.
CHURN_DAYS = 180

CUSTOMERS_RAW = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.StringType()),
    T.StructField("customer_type", T.StringType()),
])

PRODUCTS_RAW = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("cost_price", T.DoubleType()),
])

ORDERS_RAW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ORDER_ITEMS_RAW = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_percent", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "orders_raw": ORDERS_RAW,
    "order_items_raw": ORDER_ITEMS_RAW,
}

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("email_valid", T.BooleanType()),
    T.StructField("registration_date", T.TimestampNTZType()),
    T.StructField("customer_type", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("cost_price", T.DoubleType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_id_missing", T.BooleanType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("is_future_dated", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_percent", T.DoubleType()),
])

CLEAN_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

CHECK_LOG = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("count", T.LongType()),
])
