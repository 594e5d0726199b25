"""Column expressions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.dates import repair_order_date
from shoplake.functions.money import cents_to_amount, div_half_up, growth_percent, line_cents, ratio_percent
from shoplake.functions.text import (email_is_valid, is_null_text, parse_integer_id, parse_number,
                                     parse_percent, strip, title_case)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_removes_unicode_whitespace(spark):
    df = one_col(spark, ["  ab c\t", "　x ", None, "   "])
    assert [r[0] for r in df.select(strip("v")).collect()] == ["ab c", "x", None, ""]


def test_null_tokens(spark):
    values = ["NULL", " null ", "NA", "N/A", "n/a", "NaN", "nan", "None", "", "  ", None, "Nil", "0"]
    got = [r[0] for r in one_col(spark, values).select(is_null_text("v")).collect()]
    assert got == [True] * 11 + [False, False]


def test_numbers(spark):
    values = ["3", " 3.0 ", "-2", "+4.50", "3.", ".5", "two", "1 pc", "5,5", "1e3", "NaN", None]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [3.0, 3.0, -2.0, 4.5, None, None, None, None, None, None, None, None]
    pct = [r[0] for r in one_col(spark, ["11%", " 51.3 % ", "%", "150%%"]).select(parse_percent("v")).collect()]
    assert pct == [11.0, 51.3, None, 150.0]


def test_integer_ids(spark):
    values = ["  1000000187 ", "1000000001.0", "12.5", "abc", "", "NULL", "99999999999999999999", None]
    got = [r[0] for r in one_col(spark, values).select(parse_integer_id("v")).collect()]
    assert got == [1000000187, 1000000001, None, None, None, None, None, None]


def test_email_rule(spark):
    # Made-up addresses, valid and broken.
    values = ["a@b.c", "  A.B@Mail.Example  ", "a@b", "ab.c", "a @b.c", "a@@b.c", "@b.c", "a@b.", None,
              "a@b c.d"]
    got = [r[0] for r in one_col(spark, values).select(email_is_valid("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False]


def test_title_case(spark):
    values = ["SLIM T-SHIRT", "o'neil 3d", "écolE bleu", "  padded\t", "x", None, "ΟΔΟΣ garden", "ab2cd"]
    got = [r[0] for r in one_col(spark, values).select(title_case(strip("v"))).collect()]
    assert got[:5] == ["Slim T-Shirt", "O'Neil 3D", "École Bleu", "Padded", "X"]
    assert got[5] is None
    assert got[6].startswith("Οδο") and got[6].endswith(" Garden")
    assert got[7] == "Ab2Cd"
    again = [r[0] for r in one_col(spark, got[:5]).select(title_case("v")).collect()]
    assert again == got[:5]


def test_title_case_twice_changes_nothing(spark):
    values = ["ßtraw", "ﬁlter", "dİzi", "İSTANBUL", "ŉa", "ǆep"]
    once = [r[0] for r in one_col(spark, values).select(title_case("v")).collect()]
    assert [r[0] for r in one_col(spark, once).select(title_case("v")).collect()] == once


def test_order_date_repair(spark):
    values = ["2024-03-05 10:11:12", " 5-3-2024 ", "05-03-2024", "2024-03-05", "31-02-2024",
              "2024-02-30 10:00:00", "2024-1-05", "2024-03-05 10:00:60", "unknown", "", None, "29-02-2024"]
    rows = one_col(spark, values).select(repair_order_date(F.col("v")).alias("r")).select("r.ts", "r.fixed").collect()
    ts = [r[0] for r in rows]
    fixed = [r[1] for r in rows]
    assert ts[0] == dt.datetime(2024, 3, 5, 10, 11, 12) and fixed[0] is False
    assert ts[1] == ts[2] == ts[3] == dt.datetime(2024, 3, 5) and fixed[1:4] == [True, True, True]
    assert ts[4:11] == [None] * 7
    assert ts[11] == dt.datetime(2024, 2, 29) and fixed[11] is True


def test_line_revenue_is_exact(spark):
    df = spark.createDataFrame([(2.0, 999.99, 10.0), (3.0, 0.1, 0.0), (1.0, None, 5.0), (6.0, 882.36, 22.0)],
                               "q double, p double, d double")
    got = [r[0] for r in df.select(cents_to_amount(line_cents(F.col("q"), F.col("p"), F.col("d")))).collect()]
    assert got == [1799.98, 0.3, None, 4129.44]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_div_half_up_matches_exact_rounding(spark, pairs):
    rows = [(Decimal(a) / Decimal(10**11), b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(38,11), b long")
    got = [r[0] for r in df.select(div_half_up(F.col("a"), F.col("b").cast("decimal(20,0)"))).collect()]
    for (a, b), g in zip(pairs, got):
        q = Fraction(a, 10**11 * b)
        magnitude = math.floor(abs(q) + Fraction(1, 2))
        want = -magnitude if q < 0 else magnitude
        assert int(g) == want, (a, b, g, want)


def test_ratio_and_growth(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 5), (7, 7), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(ratio_percent(F.col("a"), F.col("b"))).collect()] == [33.33, 66.67, 0.0, 100.0, None]
    g = spark.createDataFrame([(Decimal("150"), Decimal("100")), (Decimal("50"), Decimal("-100")),
                               (Decimal("1"), Decimal("0")), (None, Decimal("3")), (Decimal("1"), Decimal("3"))],
                              "c decimal(38,11), p decimal(38,11)")
    got = [r[0] for r in g.select(growth_percent(F.col("c"), F.col("p"))).collect()]
    assert got == [50.0, -150.0, None, None, -66.67]
    assert Decimal("66.665").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("66.67")


def test_line_revenue_is_exact_for_large_and_fine_values(spark):
    rows = [(2e9, 1.0, 0.0, 2e11), (0.0004, 1000.0, 0.0, 40.0), (3.0, 19.99, 12.5, 5247.375),
            (1.0, 0.123456789, 5.0, 11.728394955), (1.0, 1e7, 100.0, 0.0), (1.0, None, 0.0, None)]
    df = spark.createDataFrame(rows, "q double, p double, d double, want double")
    for r in df.select("*", line_cents(F.col("q"), F.col("p"), F.col("d")).alias("got")).collect():
        assert (None if r.got is None else float(r.got)) == r.want


def test_no_price_stops_revenue(spark):
    """Values are compared with exact fractions of their decimal notation; the last lines are damaged."""
    rows = [(2.0, 19.990000000000002, 10.0), (1.0, 0.12499999999999999, 0.0), (3.0, 1234.5600000000002, 12.25),
            (2.5, 0.30000000000000004, 7.5), (-2.0, 5.01, 3.0), (12345.0, 99.99, 0.01), (1.0, 1e30, 0.0), (1e30, 1e-5, 0.0),
            (1.0, float("nan"), 0.0), (1.0, float("inf"), 0.0)]
    df = spark.createDataFrame(rows, "q double, p double, d double").select(
        "*", line_cents(F.col("q"), F.col("p"), F.col("d")).alias("got"))
    for r in df.collect():
        if r.p < 1e20 and r.q < 1e20:
            assert Fraction(r.got) == Fraction(repr(r.q)) * Fraction(repr(r.p)) * (100 - Fraction(repr(r.d))), r
        else:
            assert r.got is None
    assert df.agg(F.sum("got")).first()[0] is not None
