"""Revenue breakdowns: by month, customer, category and product, order value, KPIs.

Every figure is an exact decimal sum (in cents) rounded half up to the cent
only on output. Product-level figures aggregate lines per ``product_id``
before joining the catalog, so the most-sold product (a hot key) is reduced
on the map side instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import year_month
from shoplake.functions.money import cents_to_amount, growth_percent, line_cents, mean_cents_to_amount
from shoplake.functions.text import strip
from shoplake.operators.sales import customer_sales, exact_order_totals, purchases, top_rows
from shoplake.plans.warehouse import Warehouse

REGIONS = ("NORTH", "SOUTH", "EAST", "WEST", "CENTRAL")


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """``year_month, revenue``: sales revenue per calendar month (null month for null dates)."""
    return (exact_order_totals(wh).groupBy("year_month")
            .agg(F.sum("cents").alias("cents"))
            .select("year_month", cents_to_amount(F.col("cents")).alias("revenue")))


def status_revenue_split(wh: Warehouse) -> DataFrame:
    """``status, year_month, revenue``: sales revenue by the order's latest status and its order month."""
    return (exact_order_totals(wh).groupBy("status", "year_month")
            .agg(F.sum("cents").alias("cents"))
            .select("status", "year_month", cents_to_amount(F.col("cents")).alias("revenue")))


def revenue_by_region(wh: Warehouse) -> DataFrame:
    """``region_code, year_month, known_region, revenue``; codes stripped and upper-cased, blank ones null."""
    code = F.upper(strip("region_code"))
    return (exact_order_totals(wh).withColumn("region_code", F.when(code != "", code))
            .groupBy("region_code", "year_month")
            .agg(F.sum("cents").alias("cents"))
            .select("region_code", "year_month",
                    F.coalesce(F.col("region_code").isin(*REGIONS), F.lit(False)).alias("known_region"),
                    cents_to_amount(F.col("cents")).alias("revenue")))


def products_bought_together(wh: Warehouse) -> DataFrame:
    """Every pair of products that share an order, with how often they do and the lift over chance.

    Pairs form within an order, so their number follows the size of orders and
    not how often a product sells.
    """
    sales = purchases(wh.order_items).join(wh.orders.select("order_id"), "order_id", "left_semi")
    baskets = sales.select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders_together")))
    return (pairs.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("all_orders")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def product_margins(wh: Warehouse) -> DataFrame:
    """Revenue, cost and gross margin of every product sold, at the catalog's unit cost.

    Lines are reduced to one row per product before the catalog is joined.
    Discounts lower revenue, not cost; without a unit cost there is no margin.
    """
    sold = (purchases(wh.order_items).filter(F.col("cents").isNotNull()).groupBy("product_id")
            .agg(F.sum("cents").alias("revenue"), F.sum(F.col("quantity").cast("decimal(28,8)")).alias("units")))
    exact = "decimal(37,17)"
    priced = sold.join(wh.products, "product_id").select(
        "product_id", "product_name", "category", F.col("revenue").cast(exact).alias("revenue"),
        line_cents(F.col("units").cast("double"), F.col("cost_price"), F.lit(0.0))
        .cast(exact).alias("cost"))
    return priced.select(
        "product_id", "product_name", "category",
        cents_to_amount(F.col("revenue")).alias("revenue"), cents_to_amount(F.col("cost")).alias("cost"),
        cents_to_amount(F.col("revenue") - F.col("cost")).alias("gross_margin"),
        (F.lit(0.0) - growth_percent(F.col("cost"), F.col("revenue"))).alias("margin_percent"))


def sales_mart(wh: Warehouse) -> DataFrame:
    """One row per sale with its order, customer, product and unrounded revenue, for analysts and dashboards.

    Customers join the orders, which are fewer than the lines, and products the
    lines while these are narrow.
    """
    orders = wh.orders.select("order_id", "order_date", "status", "region_code", "customer_id")
    customers = wh.customers.select("customer_id", "customer_name", "customer_type")
    products = wh.products.select("product_id", "product_name", "category")
    return (purchases(wh.order_items).join(products, "product_id", "left")
            .join(orders.join(customers, "customer_id", "left"), "order_id")
            .select("item_id", "order_id", "order_date", year_month(F.col("order_date")).alias("year_month"),
                    "status", "region_code", "customer_id", "customer_name", "customer_type",
                    "product_id", "product_name", "category", "quantity", "unit_price", "discount_percent",
                    (F.col("cents").cast("double") / 100).alias("line_revenue")))


def revenue_by_customer(wh: Warehouse) -> DataFrame:
    """``customer_id, customer_name, total_revenue`` for warehouse customers with sales."""
    spend = customer_sales(wh).select("customer_id", "cents")
    return (spend.join(wh.customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name",
                    cents_to_amount(F.col("cents")).alias("total_revenue")))


def top_customers(wh: Warehouse, limit: int = 10) -> DataFrame:
    """The ``limit`` customers with the highest rounded revenue; ties to the lower id."""
    return (revenue_by_customer(wh).withColumnRenamed("total_revenue", "revenue")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
            .limit(limit))


def product_purchases(wh: Warehouse) -> DataFrame:
    """Per purchased product in the warehouse catalog: exact revenue and units."""
    per_product = (purchases(wh.order_items).groupBy("product_id")
                   .agg(F.sum("cents").alias("cents"), F.sum("quantity").alias("units_sold")))
    return per_product.join(
        wh.products.select("product_id", "product_name", "category"), "product_id")


def revenue_by_category(wh: Warehouse) -> DataFrame:
    """``category, total_revenue`` over all purchase lines, whether or not their order loaded."""
    return (product_purchases(wh).groupBy("category")
            .agg(F.sum("cents").alias("cents"))
            .select("category", cents_to_amount(F.col("cents")).alias("total_revenue")))


def top_products_by_units(wh: Warehouse, limit: int = 15) -> DataFrame:
    """The ``limit`` products with most units purchased; ties to the lower id."""
    return (product_purchases(wh)
            .select("product_id", "product_name", "units_sold")
            .orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_id").asc())
            .limit(limit))


def top_products_by_revenue(wh: Warehouse, limit: int = 15) -> DataFrame:
    """The ``limit`` products with the highest rounded purchase revenue; ties to the lower id."""
    return (product_purchases(wh)
            .select("product_id", "product_name", cents_to_amount(F.col("cents")).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
            .limit(limit))


def report_top_products(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Top products by rounded revenue, with units sold."""
    return (product_purchases(wh)
            .select("product_id", "product_name", cents_to_amount(F.col("cents")).alias("revenue"),
                    "units_sold")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
            .limit(limit))


def order_totals(wh: Warehouse) -> DataFrame:
    """One row per sales order: customer, date, purchase-line count and rounded value."""
    return exact_order_totals(wh).select(
        "order_id", "customer_id", "order_date", "purchase_lines",
        cents_to_amount(F.col("cents")).alias("order_value"))


def _order_value_stats(wh: Warehouse) -> DataFrame:
    return exact_order_totals(wh).agg(
        F.sum("cents").alias("sum_cents"), F.count("cents").alias("n_valued"),
        F.min("cents").alias("min_cents"), F.max("cents").alias("max_cents"),
        F.count("*").alias("n_orders"))


def average_order_value(wh: Warehouse) -> DataFrame:
    """One row: mean of non-null order totals, rounded; null without sales."""
    return _order_value_stats(wh).select(
        mean_cents_to_amount(F.col("sum_cents"), F.col("n_valued")).alias("average_order_value"))


def report_order_value(wh: Warehouse) -> DataFrame:
    """One row: mean, smallest and largest order value, and orders with sales."""
    return _order_value_stats(wh).select(
        mean_cents_to_amount(F.col("sum_cents"), F.col("n_valued")).alias("average_order_value"),
        cents_to_amount(F.col("min_cents")).alias("min_order_value"),
        cents_to_amount(F.col("max_cents")).alias("max_order_value"),
        F.col("n_orders").cast("bigint").alias("total_orders"))


def customer_order_stats(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Per warehouse customer with orders: all orders counted; spend and mean line over purchases."""
    orders = wh.orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    per_order = (purchases(wh.order_items).groupBy("order_id")
                 .agg(F.sum("cents").alias("cents"), F.count("cents").alias("priced_lines")))
    per_customer = (orders.join(per_order, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("order_count"),
                         F.sum("cents").alias("cents"),
                         F.sum("priced_lines").alias("priced_lines")))
    out = (per_customer.join(wh.customers.select("customer_id", "customer_name"), "customer_id")
           .select("customer_id", "customer_name",
                   F.col("order_count").cast("bigint"),
                   cents_to_amount(F.col("cents")).alias("total_spend"),
                   F.when(F.col("priced_lines") > 0,
                          mean_cents_to_amount(F.col("cents"), F.col("priced_lines")))
                   .alias("avg_line_value")))
    return top_rows(out, [F.col("total_spend").desc_nulls_last(), F.col("customer_id")], limit)


def dashboard_overview(wh: Warehouse) -> DataFrame:
    """One KPI row: sales orders and customers, revenue, mean order value, catalogue size."""
    totals = exact_order_totals(wh).agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("cents").alias("sum_cents"),
        F.count("cents").alias("n_valued"))
    catalogue = wh.products.agg(F.count("*").alias("total_products"))
    return totals.crossJoin(catalogue).select(
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        cents_to_amount(F.col("sum_cents")).alias("total_revenue"),
        mean_cents_to_amount(F.col("sum_cents"), F.col("n_valued")).alias("average_order_value"),
        F.col("total_products").cast("bigint"))


def category_monthly_revenue(wh: Warehouse) -> DataFrame:
    """``category, year_month, revenue``: sales revenue per category and month.

    Lines are reduced to (product, month) before the catalog join, so the
    catalog join sees one row per product and month, not one per line.
    """
    lines = purchases(wh.order_items).select("order_id", "product_id", "cents")
    months = wh.orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("year_month"))
    per_product_month = (lines.join(months, "order_id")
                         .groupBy("product_id", "year_month").agg(F.sum("cents").alias("cents")))
    return (per_product_month.join(wh.products.select("product_id", "category"), "product_id")
            .groupBy("category", "year_month").agg(F.sum("cents").alias("cents"))
            .select("category", "year_month", cents_to_amount(F.col("cents")).alias("revenue")))


def monthly_kpis(wh: Warehouse) -> DataFrame:
    """Per month with sales: revenue, orders, customers, mean order value, growth on the previous row."""
    per_month = (exact_order_totals(wh).groupBy("year_month")
                 .agg(F.sum("cents").alias("cents"),
                      F.count("*").alias("orders"),
                      F.count_distinct("customer_id").alias("customers"),
                      F.count("cents").alias("n_valued")))
    # One row per calendar month: the window's single partition is bounded by the calendar.
    w = Window.orderBy(F.col("year_month").asc_nulls_first())
    return (per_month.withColumn("prev_cents", F.lag("cents").over(w))
            .select("year_month",
                    cents_to_amount(F.col("cents")).alias("revenue"),
                    F.col("orders").cast("bigint"),
                    F.col("customers").cast("bigint"),
                    mean_cents_to_amount(F.col("cents"), F.col("n_valued")).alias("average_order_value"),
                    growth_percent(F.col("cents"), F.col("prev_cents")).alias("mom_growth_percent")))


def approx_order_value_quantiles(wh: Warehouse, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate order-value percentiles (rank error about 1/accuracy of n)."""
    values = (exact_order_totals(wh).filter(F.col("cents").isNotNull())
              .select(cents_to_amount(F.col("cents")).alias("order_value")))
    probs = list(probabilities)
    q = values.agg(F.percentile_approx("order_value", probs, accuracy).alias("q"))
    return (q.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "p"), "q")
            .select("p", F.col("q")[F.col("i")].alias("value")))


def approx_monthly_active_customers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers ordering per month (HyperLogLog++, relative error ~rsd)."""
    return (wh.orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers")))
