"""Exact money arithmetic.

Line revenue is ``quantity * unit_price * (1 - discount_percent / 100)``.
It is computed exactly in decimal arithmetic and kept in *cents*
(``quantity * unit_price * (100 - discount_percent)``), so that no scale is
lost when Spark widens the result type, and sums are exact and independent of
how rows are partitioned. Amounts are rounded half away from zero to whole
cents only on output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for quantity, price and discount of lines that are no usual amounts.
# Each row's digits together fit Spark's 38, so a product is exact: large amounts,
# prices with all the digits of a double, fine quantities, fine discounts.
INPUT_TYPES = (
    ("decimal(17,2)", "decimal(13,2)", "decimal(5,2)"),
    ("decimal(8,1)", "decimal(22,17)", "decimal(5,2)"),
    ("decimal(12,8)", "decimal(14,4)", "decimal(9,4)"),
    ("decimal(7,1)", "decimal(19,13)", "decimal(9,4)"),
)
COUNT_TYPE = "decimal(20,0)"
# Cents and sums of cents carry 18 decimal places. No line may take more than its share of the digits before them.
EXACT_TYPE = "decimal(38,18)"
MAX_LINE_CENTS = 10**17
# Divisions leave more room before the point; quotients are whole numbers.
DIVISION_TYPE = "decimal(38,11)"
QUOTIENT_TYPE = "decimal(27,0)"


def _half() -> Column:
    return F.lit(Decimal("0.5"))


def _usual_line_cents(quantity: Column, unit_price: Column, discount_percent: Column) -> tuple[Column, Column]:
    """(whether the line is a usual amount, its cents) in whole-number arithmetic.

    Usual are whole quantities, prices with up to four decimals and discounts
    with up to two, small enough for a product in 64 bits.
    """
    price, discount = F.rint(unit_price * 10_000), F.rint(discount_percent * 100)
    usual = ((F.rint(quantity) == quantity) & (F.abs(quantity) <= 10_000)
             & (price / 10_000 == unit_price) & (F.abs(price) <= 10_000_000_000)
             & (discount / 100 == discount_percent) & (F.abs(discount) <= 20_000))
    product = quantity.cast("long") * price.cast("long") * (10_000 - discount).cast("long")
    return usual, (product.cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast(EXACT_TYPE)


def line_cents(quantity: Column, unit_price: Column, discount_percent: Column) -> Column:
    """Exact line revenue in cents (decimal(38,18)); null when an input is null.

    Amounts finer than 18 decimals of a cent are rounded there. Lines whose
    values have more digits than a decimal holds are computed in double
    precision. A line of 10^17 cents or more can only be damaged: it has no
    revenue, like a line without a price, and stops no job.
    """
    values = quantity, unit_price, discount_percent
    result = (quantity * unit_price * (100 - discount_percent)).try_cast(EXACT_TYPE)
    for types in reversed(INPUT_TYPES):
        q, p, d = (value.try_cast(kind) for value, kind in zip(values, types, strict=True))
        same = [F.coalesce(kept.cast("double") == value.cast("double"), F.lit(False))
                for kept, value in zip((q, p, d), values, strict=True)]
        result = F.when(same[0] & same[1] & same[2], (q * p * (F.lit(Decimal("100")) - d)).try_cast(EXACT_TYPE)).otherwise(result)
    usual, cents = _usual_line_cents(*values)
    missing = quantity.isNull() | unit_price.isNull() | discount_percent.isNull()
    limited = F.transform(F.array(result), lambda r: F.when(F.abs(r) < MAX_LINE_CENTS, r))[0]
    return F.when(usual, cents).when(~missing, limited)


def cents_to_amount(cents: Column) -> Column:
    """Cents rounded half away from zero to a whole cent, as a double amount."""
    return F.round(cents, 0).cast("double") / 100


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    Spark's decimal division rounds the quotient to a finite scale, which can
    push a value just below a half onto it. The first estimate is therefore
    checked with exact multiplication and moved by one when it is off.
    Null when either side is null or the denominator is zero.
    """
    # Comparing decimals of different scales makes Spark round the finer one,
    # so both sides of each comparison are cast to one exact type first.
    a = F.abs(num).cast(DIVISION_TYPE)
    b = F.abs(den).cast(DIVISION_TYPE)
    q0 = F.round(F.try_divide(a, b), 0).cast(QUOTIENT_TYPE)
    low = (b * (q0 - _half())).cast(DIVISION_TYPE)
    high = (b * (q0 + _half())).cast(DIVISION_TYPE)
    q = (F.when(a < low, q0 - 1)
         .when(a >= high, q0 + 1)
         .otherwise(q0))
    negative = (num < 0) != (den < 0)
    return F.when(b != 0, F.when(negative, -q).otherwise(q))


def mean_cents_to_amount(sum_cents: Column, count: Column) -> Column:
    """Mean of cents (given its exact sum and count) as an amount rounded to the cent."""
    return (div_half_up(sum_cents, count.cast(COUNT_TYPE)).cast("double") / 100)


def ratio_percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half up to 2 places, for non-negative whole counts."""
    hundredths = div_half_up(num.cast(COUNT_TYPE) * F.lit(Decimal("10000")), den.cast(COUNT_TYPE))
    return hundredths.cast("double") / 100


def growth_percent(current: Column, previous: Column) -> Column:
    """``100 * (current - previous) / previous`` rounded half up to 2 places.

    Null when the previous value is null or zero, or the current one is null.
    """
    hundredths = div_half_up((current - previous) * F.lit(Decimal("10000")), previous)
    return F.when(previous != 0, hundredths.cast("double") / 100)
