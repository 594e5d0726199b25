"""Ready-to-run jobs: each reads the raw feeds under ``data_dir`` and returns a DataFrame.

``data_dir`` holds the four landing tables as ``<name>.parquet``. Analytics
jobs read the warehouse, i.e. the rows of the cleaned tables that pass the
integrity rules; here the warehouse is derived from the raw feeds in the same
lazy plan, so one call is one Spark job from landing files to answer. Jobs
that publish tables write under :func:`shoplake.session.output_root`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import (churn_model, cleaning, cohorts, constraints, history, people, revenue, segments, trends,
                                validation)
from shoplake.operators.reports import run_named_report as _run_named_report
from shoplake.plans import refresh
from shoplake.plans.warehouse import build_warehouse, load_counts
from shoplake.session import as_of, output_root
from shoplake.sources.raw import read_raw_tables
from shoplake.sources.store import TableStore


def _raw(spark, data_dir):
    return read_raw_tables(spark, data_dir)


def _wh(spark, data_dir, in_place=False):
    return build_warehouse(_raw(spark, data_dir), as_of(spark), in_place)


def _clean(spark, data_dir, in_place=False):
    return cleaning.clean_tables(_raw(spark, data_dir), as_of(spark), in_place)


# ------------------------------------------------------------- cleaning

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(_raw(spark, data_dir).customers)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(_raw(spark, data_dir).products)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(_raw(spark, data_dir).orders, as_of(spark))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cleaning.clean_order_items(raw.order_items, raw.orders, raw.products)


def _published(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace the published table ``name`` and return what was written."""
    store = TableStore(spark, f"{output_root(spark, data_dir)}/{name}")
    return store.read(name, store.publish({name: table}))


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every removed line with its reason as the quarantine table."""
    raw = _raw(spark, data_dir)
    rejected = cleaning.rejected_order_lines(raw.order_items, raw.orders, raw.products)
    return _published(spark, data_dir, "rejected_order_lines", rejected)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each order with the period it was valid."""
    return _published(spark, data_dir, "order_history", history.order_history(_raw(spark, data_dir).orders))


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = history.LATE_AFTER_DAYS) -> DataFrame:
    raw = _raw(spark, data_dir)
    return history.late_arrival_report(raw.orders, raw.order_items, days)


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide sales table."""
    return _published(spark, data_dir, "sales_mart", revenue.sales_mart(_wh(spark, data_dir, in_place=True)))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.product_margins(_wh(spark, data_dir))


def reconcile_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reconcile_cleaning_counts(_raw(spark, data_dir), as_of(spark))


# ----------------------------------------------------------- validation

def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_raw_tables(_raw(spark, data_dir), as_of(spark))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.null_profile(_raw(spark, data_dir))


def orders_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.orders_unknown_customer(_raw(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.constraint_report(_clean(spark, data_dir))


def primary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.primary_key_conflicts(_clean(spark, data_dir))


# ------------------------------------------------------ publishing jobs

def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    st = refresh.stores(spark, output_root(spark, data_dir))
    return refresh.clean_all_tables(_raw(spark, data_dir), st["cleaned"], as_of(spark))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load; raises ``ConstraintViolationError`` naming each failed check, writing nothing."""
    st = refresh.stores(spark, output_root(spark, data_dir))
    return refresh.load_warehouse(_clean(spark, data_dir), st["warehouse"])


def load_warehouse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    st = refresh.stores(spark, output_root(spark, data_dir))
    return refresh.load_warehouse_lenient(_clean(spark, data_dir, in_place=True), st["warehouse"])


def warehouse_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_counts(_clean(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse (lenient), then materialise the eight reports from the published tables."""
    st = refresh.stores(spark, output_root(spark, data_dir))
    refresh.load_warehouse_lenient(_clean(spark, data_dir, in_place=True), st["warehouse"])
    return refresh.export_reports(refresh.read_warehouse(st["warehouse"]), st["reports"])


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.refresh_all(_raw(spark, data_dir), output_root(spark, data_dir), as_of(spark))


def run_named_report(spark: SparkSession, data_dir: str, name: str = "revenue") -> DataFrame:
    return _run_named_report(_wh(spark, data_dir), name)


# -------------------------------------------------------------- revenue

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_wh(spark, data_dir))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_customer(_wh(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_category(_wh(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_products_by_units(_wh(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_products_by_revenue(_wh(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_customers(_wh(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.average_order_value(_wh(spark, data_dir))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_order_stats(_wh(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.report_top_products(_wh(spark, data_dir))


def report_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.report_order_value(_wh(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_totals(_wh(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.dashboard_overview(_wh(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_monthly_revenue(_wh(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_kpis(_wh(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(_wh(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_monthly_active_customers(_wh(spark, data_dir))


# --------------------------------------------------------------- trends

def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.running_revenue(_wh(spark, data_dir))


def moving_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.moving_average_revenue(_wh(spark, data_dir))


def previous_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.previous_month_revenue(_wh(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_growth(_wh(spark, data_dir))


def customer_ltv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_ltv_rank(_wh(spark, data_dir))


def ltv_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.ltv_quartiles(_wh(spark, data_dir))


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_rank_in_category(_wh(spark, data_dir))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.order_sequence(_wh(spark, data_dir))


# -------------------------------------------------------------- cohorts

def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_assignment(_wh(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_wh(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_wh(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_wh(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repeat_customers(_wh(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.churned_customers(_wh(spark, data_dir))


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.churn_by_cohort(_wh(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(_wh(spark, data_dir))


# ------------------------------------------------------------- segments

def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.frequency_segments(_wh(spark, data_dir))


def frequency_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.frequency_segment_summary(_wh(spark, data_dir))


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.spend_tiers(_wh(spark, data_dir))


def spend_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.spend_tier_summary(_wh(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_metrics(_wh(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_scores(_wh(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_summary(_wh(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_profile(_wh(spark, data_dir))


# ----------------------------------------------------- defects and SQL

def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage the warehouse tables with known defects and report what validation finds."""
    from shoplake.operators.defects import inject_defects as _inject
    return validation.validate_raw_tables(_inject(_wh(spark, data_dir, in_place=True), as_of(spark)), as_of(spark))


# Default statement of the ad hoc SQL job: orders and revenue per order status.
STATUS_SUMMARY_SQL = """
SELECT o.status, count(DISTINCT o.order_id) AS orders,
       round(sum(i.quantity * i.unit_price * (1 - i.discount_percent / 100)), 2) AS gross_revenue
FROM orders o LEFT JOIN order_items i ON i.order_id = o.order_id AND i.quantity > 0
GROUP BY o.status
"""


def ad_hoc_sql(spark: SparkSession, data_dir: str, statements: str | list[str] = STATUS_SUMMARY_SQL) -> DataFrame:
    """Run SQL statements against the warehouse tables registered under their names."""
    from shoplake.plans.adhoc import run_sql
    return run_sql(spark, _wh(spark, data_dir), statements)


# ------------------------------------------------------------ streaming

def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_region(_wh(spark, data_dir))


def status_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.status_revenue_split(_wh(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.products_bought_together(_wh(spark, data_dir))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.registration_cohorts(_clean(spark, data_dir).customers, _wh(spark, data_dir))


def _stream_root(spark: SparkSession, data_dir: str, job: str) -> str:
    return f"{output_root(spark, data_dir)}/streams/{job}"


def _feeds(data_dir: str, names) -> dict[str, str]:
    from shoplake.streaming.feeds import feed_glob
    return {n: feed_glob(data_dir, n) for n in names}


def stream_clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines, orders and products of ``data_dir`` as streams; return the published cleaned lines."""
    from shoplake.streaming import jobs as streaming
    return streaming.stream_clean_order_items(
        spark, _feeds(data_dir, ("order_items_raw", "orders_raw", "products_raw")),
        _stream_root(spark, data_dir, "clean_order_items"))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplake.streaming import jobs as streaming
    return streaming.stream_monthly_revenue(
        spark, _feeds(data_dir, ("orders_raw", "order_items_raw", "products_raw")),
        _stream_root(spark, data_dir, "monthly_revenue"))


def stream_validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplake.streaming import jobs as streaming
    return streaming.stream_validate_raw_tables(
        spark, _feeds(data_dir, ("customers_raw", "products_raw", "orders_raw", "order_items_raw")),
        _stream_root(spark, data_dir, "validation"), as_of=as_of(spark))


# ------------------------------------------------------- people and churn

def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every customer account."""
    return people.linked_accounts(cleaning.clean_customers(_raw(spark, data_dir).customers))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of active customers, as seen 180 days ago, beside what happened since."""
    cutoff = as_of(spark).date() - dt.timedelta(days=churn_model.CHURN_DAYS)
    return churn_model.churn_risk(_wh(spark, data_dir).orders, cutoff)
