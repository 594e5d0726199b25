"""Column expressions for dirty text: stripping, null tokens, numbers, names, emails.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schema import EMAIL_PATTERN, NULL_TOKENS

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER_ID = r"^[+-]?[0-9]+(\.0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def has_edge_space(c: Column | str) -> Column:
    """True when the text starts or ends with whitespace."""
    return _col(c) != strip(c)


def is_null_text(c: Column | str) -> Column:
    """True for null, blank, or a null token such as ``NULL`` or ``N/A`` (after stripping)."""
    s = strip(c)
    return _col(c).isNull() | (s == "") | s.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The stripped text, or null when the text stands for a missing value."""
    return F.when(is_null_text(c), F.lit(None).cast("string")).otherwise(strip(c))


def is_number(c: Column | str) -> Column:
    """True when the text is an optional sign, digits and an optional fraction."""
    return F.coalesce(_col(c).rlike(_NUMBER), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Stripped text read as a number (double), null when it is not one."""
    s = strip(c)
    return F.when(is_number(s), s.cast("double"))


def parse_percent(c: Column | str) -> Column:
    """Text read as a number after removing every ``%``."""
    return parse_number(F.replace(_col(c), F.lit("%"), F.lit("")))


def parse_integer_id(c: Column | str) -> Column:
    """Stripped text read as a whole-number key; a trailing ``.0`` is allowed."""
    s = strip(c)
    digits = F.regexp_replace(s, r"\.0$", "")
    return F.when(F.coalesce(s.rlike(_INTEGER_ID), F.lit(False)), digits.try_cast("bigint"))


def email_is_valid(c: Column | str) -> Column:
    """True when the stripped address matches the email rule; null is invalid."""
    return F.coalesce(strip(c).rlike("(?U)" + EMAIL_PATTERN), F.lit(False))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Runs are maximal sequences of letters of any script, so ``t-shirt`` gives
    ``T-Shirt`` and ``3d`` gives ``3D``; every other character is unchanged.
    A letter whose other case is several characters (``ß``, ``ﬁ``) has no
    single capital and stays, so that a second pass changes nothing.
    """
    first = lambda r: F.substring(r, 1, 1)
    capital = lambda r: F.when(F.length(F.upper(first(r))) == 1, F.upper(first(r))).otherwise(first(r))
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(capital(r), F.lower(F.translate(F.substring(r, 2, 1 << 30), "İ", "i"))))
        .otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))
