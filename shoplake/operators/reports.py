"""The eight named reports, composed from the operators (never re-derived)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cohorts import cohort_retention
from shoplake.operators.revenue import (monthly_revenue, report_order_value, report_top_products,
                                        revenue_by_category, top_customers)
from shoplake.operators.segments import frequency_segment_summary, rfm_summary
from shoplake.plans.warehouse import Warehouse

RETENTION_REPORT_ROWS = 20


def report_revenue(wh: Warehouse) -> DataFrame:
    """Monthly revenue, the month column named ``month``."""
    return monthly_revenue(wh).withColumnRenamed("year_month", "month")


def report_retention(wh: Warehouse, rows: int = RETENTION_REPORT_ROWS) -> DataFrame:
    """Cohort retention cut to its first ``rows`` rows by cohort month, then month index."""
    return (cohort_retention(wh)
            .orderBy(F.col("cohort_month").asc_nulls_first(), F.col("month_index").asc())
            .limit(rows))


def report_category(wh: Warehouse) -> DataFrame:
    """Revenue per category, the revenue column named ``revenue``."""
    return revenue_by_category(wh).withColumnRenamed("total_revenue", "revenue")


# Report name -> builder, in the order reports are listed to users.
REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "revenue": report_revenue,
    "top_customers": top_customers,
    "top_products": report_top_products,
    "aov": report_order_value,
    "segments": frequency_segment_summary,
    "rfm": rfm_summary,
    "retention": report_retention,
    "category": report_category,
}


class UnknownReportError(KeyError):
    """Raised for a report name that does not exist; lists the valid names."""


def run_named_report(wh: Warehouse, name: str) -> DataFrame:
    """One named report as a DataFrame; an unknown name fails listing the valid ones."""
    try:
        build = REPORTS[name]
    except KeyError:
        raise UnknownReportError(
            f"unknown report {name!r}; valid reports: {', '.join(REPORTS)}") from None
    return build(wh)
