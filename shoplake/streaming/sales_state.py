"""Monthly revenue kept up to date from arriving records, at the cost of what they touch.

The state holds the newest record of every order line, one total per order and
one per month. An arriving batch replaces the parts of the lines it names; what
that changes in the orders' totals is added to them, and what the orders change
is added to their months. A line may come before its order or its product: its
order's total waits for the order record, and lines of unknown products are
listed in ``waiting`` until the product arrives.

Every change is the difference between newest records before and after, so a
batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import month_number, repair_order_date, year_month
from shoplake.functions.money import EXACT_TYPE, cents_to_amount, line_cents
from shoplake.operators.cleaning import cap_discount, coerce_numerics
from shoplake.operators.constraints import classify_rows
from shoplake.session import reliable_checkpoint
from shoplake.sources.partitions import IDS_PER_PART, Change, PartitionedStore, PartitionedTable, key_range

ORDER_AMOUNTS = ("purchases", "priced", "cents")
MONTH_AMOUNTS = ("orders", "priced", "cents")


def changed_sums(new: DataFrame, old: DataFrame, key: str, amounts: Sequence[str]) -> DataFrame:
    """Per ``key``, how far the sums of ``amounts`` moved from ``old`` to ``new``; unmoved keys are left out."""
    taken_back = old.select(key, *[F.negative(c).alias(c) for c in amounts])
    moved = (new.select(key, *amounts).unionByName(taken_back)
             .groupBy(key).agg(*[F.sum(c).alias(c) for c in amounts]))
    return moved.filter(" or ".join(f"{c} != 0" for c in amounts))


def line_sales(lines: DataFrame) -> DataFrame:
    """What each purchase of a known product adds to its order."""
    return (lines.filter("purchase and known")
            .select("order_id", F.lit(1).cast("bigint").alias("purchases"),
                    F.col("cents").isNotNull().cast("bigint").alias("priced"),
                    F.coalesce("cents", F.lit(0).cast(EXACT_TYPE)).alias("cents")))


def month_sales(orders: DataFrame) -> DataFrame:
    """What each loaded order with purchases adds to its month."""
    return (orders.filter("loads and purchases > 0")
            .select("month", F.lit(1).cast("bigint").alias("orders"), "priced", "cents"))


class SalesState:
    """Sales totals under ``root``, fed with raw records of products, orders and lines in any order."""

    def __init__(self, spark: SparkSession, root: str, ids_per_part: int = IDS_PER_PART):
        by_item = key_range("item_id", ids_per_part)
        self.store = PartitionedStore(spark, root, {
            "products": PartitionedTable("product_id bigint", key_range("product_id", ids_per_part)),
            "lines": PartitionedTable(
                "item_id bigint, order_id bigint, product_id bigint, purchase boolean, "
                f"cents {EXACT_TYPE}, received timestamp_ntz, known boolean", by_item),
            "waiting": PartitionedTable("item_id bigint, product_id bigint", by_item),
            "orders": PartitionedTable(
                "order_id bigint, received timestamp_ntz, month int, loads boolean, "
                f"purchases bigint, priced bigint, cents {EXACT_TYPE}", key_range("order_id", ids_per_part)),
            "months": PartitionedTable(f"month int, orders bigint, priced bigint, cents {EXACT_TYPE}",
                                       "coalesce(month, -1)"),
        })

    def add(self, feed: str, records: DataFrame) -> None:
        """Take in a batch of one raw feed."""
        {"products_raw": self.add_products, "orders_raw": self.add_orders,
         "order_items_raw": self.add_lines}[feed](records)

    def add_products(self, records: DataFrame) -> None:
        """Make products known and count the lines that waited for them."""
        fresh = reliable_checkpoint(records.select("product_id").distinct()
                                    .join(self.store.read("products"), "product_id", "left_anti"))
        parts = self.store.parts_of("products", fresh)
        if not parts:
            return
        change = self.store.change()
        change.replace("products", parts, self.store.read("products", parts).unionByName(fresh))
        released = self.store.read("waiting").join(fresh, "product_id", "left_semi")
        touched = self.store.parts_of("lines", released)
        self._replace_lines(change, touched, self.store.read("lines", touched))
        change.commit()

    def add_lines(self, records: DataFrame) -> None:
        """Replace order lines by their newer records."""
        parsed = cap_discount(coerce_numerics(records))
        purchase = (F.col("quantity") > 0) & F.col("discount_percent").isNotNull()
        arrived = parsed.select(
            "item_id", "order_id", "product_id", F.coalesce(purchase, F.lit(False)).alias("purchase"),
            line_cents(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("cents"),
            F.col("ingested_at").alias("received"))
        parts = self.store.parts_of("lines", arrived)
        if not parts:
            return
        values = ["order_id", "product_id", "purchase", "cents"]
        newest = (self.store.read("lines", parts).drop("known").unionByName(arrived).groupBy("item_id")
                  .agg(*[F.max_by(c, "received").alias(c) for c in values], F.max("received").alias("received")))
        change = self.store.change()
        self._replace_lines(change, parts, newest)
        change.commit()

    def add_orders(self, records: DataFrame) -> None:
        """Replace orders' months and states by those of newer records."""
        dated = records.select("order_id", "status", "ingested_at",
                               month_number(repair_order_date(F.col("order_date"))["ts"]).alias("month"))
        arrived = (classify_rows(dated, "orders", key_is_unique=True)
                   .select("order_id", F.col("ingested_at").alias("received"), "month",
                           F.col("reason").isNull().alias("loads"),
                           *[F.lit(0).cast(t).alias(c)
                             for c, t in zip(ORDER_AMOUNTS, ("bigint", "bigint", EXACT_TYPE), strict=True)]))
        change = self.store.change()
        self._replace_orders(change, arrived)
        change.commit()

    def _replace_lines(self, change: Change, parts: set[int], lines: DataFrame) -> None:
        products = change.read("products").withColumn("_known", F.lit(True))
        change.replace("lines", parts, lines.join(products, "product_id", "left")
                       .withColumn("known", F.coalesce("_known", F.lit(False))))
        new = change.read("lines", parts)
        change.replace("waiting", parts, new.filter("purchase and not known"))
        moved = changed_sums(line_sales(new), line_sales(self.store.read("lines", parts)), "order_id", ORDER_AMOUNTS)
        self._replace_orders(change, reliable_checkpoint(moved.select(
            "order_id", F.lit(None).cast("timestamp_ntz").alias("received"), F.lit(None).cast("int").alias("month"),
            F.lit(None).cast("boolean").alias("loads"), *ORDER_AMOUNTS)))

    def _replace_orders(self, change: Change, arrived: DataFrame) -> None:
        """Merge newer order records and moved totals into the orders, and what they change into the months."""
        parts = self.store.parts_of("orders", arrived)
        old = self.store.read("orders", parts)
        change.replace("orders", parts, old.unionByName(arrived).groupBy("order_id").agg(
            F.max("received").alias("received"), F.max_by("month", "received").alias("month"),
            F.max_by("loads", "received").alias("loads"), *[F.sum(c).alias(c) for c in ORDER_AMOUNTS]))
        moved = reliable_checkpoint(changed_sums(month_sales(change.read("orders", parts)), month_sales(old),
                                                 "month", MONTH_AMOUNTS))
        touched = self.store.parts_of("months", moved)
        change.replace("months", touched, self.store.read("months", touched).unionByName(moved)
                       .groupBy("month").agg(*[F.sum(c).alias(c) for c in MONTH_AMOUNTS]).filter("orders > 0"))

    def monthly_revenue(self) -> DataFrame:
        """``year_month, revenue`` of everything taken in so far."""
        first_day = F.expr("make_date(int((month - 1) div 12), (month - 1) % 12 + 1, 1)")
        return self.store.read("months").select(
            year_month(first_day).alias("year_month"),
            cents_to_amount(F.when(F.col("priced") > 0, F.col("cents"))).alias("revenue"))
