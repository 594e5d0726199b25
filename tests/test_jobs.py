"""Publishing jobs: all-or-nothing writes, strict and lenient loads, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators.cleaning import clean_tables
from shoplake.plans.adhoc import run_sql
from shoplake.plans.warehouse import build_warehouse
from shoplake.sources.raw import read_raw_tables
from tests.rows import raw_tables


def _clean_shop(spark):
    """A made-up shop whose rows all pass the integrity rules."""
    return raw_tables(
        spark,
        customers=[(1, "A", "a@b.co", None, "VIP"), (2, "B", "b@b.co", None, None)],
        products=[(1, "lamp", "Home", "Light", 3.0)],
        orders=[(1, "1", "2025-01-01 00:00:00", "PLACED", "N")],
        items=[(1, 1, 1, "1", 10.0, "0")])


def test_ad_hoc_sql_sees_warehouse_views(spark, sf_small):
    wh = build_warehouse(read_raw_tables(spark, sf_small))
    got = run_sql(spark, wh, ["SELECT 1 AS x", "SELECT count(*) AS n FROM orders WHERE status = 'PLACED'"])
    assert got.collect()[0].n == wh.orders.filter(F.col("status") == "PLACED").count()


def test_csv_round_trip_keeps_text_exact(spark, odd_dir, scratch_dir):
    from shoplake.schema import NULL_TOKENS
    from shoplake.sources.raw import ingest_raw_files, write_raw_csv

    raw = read_raw_tables(spark, odd_dir)
    write_raw_csv(raw, f"{scratch_dir}/csv")
    back = ingest_raw_files(spark, f"{scratch_dir}/csv")
    for name, original in raw.as_dict().items():
        expected = original.select([
            F.when(~F.col(c).isin("", *NULL_TOKENS), F.col(c)).alias(c)
            if t == "string" else F.col(c) for c, t in original.dtypes])
        got = back.as_dict()[name]
        assert got.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(got).count() == 0, name
