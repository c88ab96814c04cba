"""Number parsing and the three rounding rules of the warehouse.

1. Derived bar measures (``price_change``, ``daily_range``) are computed on doubles, scaled by
   100, rounded to the nearest integer with ties to even and scaled back, the way a dataframe
   library rounds binary floats. ``rint`` does exactly that; ``round`` and ``bround`` do not.
2. Stored money columns are DECIMAL(10,2): each double is taken at its shortest decimal form and
   rounded half away from zero, which is what Spark's double-to-decimal cast does.
3. Report means and sums are exact decimal arithmetic rounded half away from zero. ``avg`` on a
   decimal rounds to six places first, so means are written as ``sum / count``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
# Largest absolute value a DECIMAL(10,2) column holds.
MONEY_LIMIT = "99999999.99"

# A price: a decimal number with optional surrounding white space, sign and exponent.
PRICE_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# NaN in any letter case, which is read as a missing value.
NAN_PATTERN = r"^\s*[+-]?[nN][aA][nN]\s*$"
# A volume: an integer with optional surrounding white space and sign.
VOLUME_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def price_text_ok(text: Column) -> Column:
    """True when a price text parses: a decimal number or NaN."""
    return text.rlike(PRICE_PATTERN) | text.rlike(NAN_PATTERN)


def parse_price(text: Column) -> Column:
    """The double value of a price text; NaN and anything unparseable give NULL."""
    return (
        F.when(text.rlike(NAN_PATTERN), F.lit(None).cast("double"))
        .when(text.rlike(PRICE_PATTERN), strip_ws(text).try_cast("double"))
    )


def volume_text_ok(text: Column) -> Column:
    """True when a volume text is an integer that fits a BIGINT."""
    return text.rlike(VOLUME_PATTERN) & strip_ws(text).try_cast("bigint").isNotNull()


def parse_volume(text: Column) -> Column:
    return F.when(text.rlike(VOLUME_PATTERN), strip_ws(text).try_cast("bigint"))


def cents_half_even(x: Column) -> Column:
    """Round a double to 2 places with ties to even on the scaled binary value.

    Adding 0.0 turns the ``-0.0`` that ``rint`` can return into ``0.0``.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def to_money(x: Column | str) -> Column:
    """Store a double as DECIMAL(10,2), rounding its shortest decimal form half away from zero."""
    return _col(x).cast(MONEY_TYPE)


def fits_money(x: Column | str) -> Column:
    """True when a double is NULL or rounds into DECIMAL(10,2) (finite, |x| < 99999999.995)."""
    c = _col(x)
    return c.isNull() | (
        ~F.isnan(c)
        & (F.abs(c) < F.lit(99999999.995))
    )


def exact_mean(x: Column | str, places: int) -> Column:
    """Exact mean of the non-null decimals of a group, rounded half away from zero.

    ``sum / count`` keeps the full decimal precision; NULL when every value is NULL.
    """
    c = _col(x)
    return F.round(F.sum(c) / F.count(c), places)


def exact_sum(x: Column | str, places: int) -> Column:
    return F.round(F.sum(_col(x)), places)


def volume_millions(volume: Column | str) -> Column:
    """Exact sum of a volume column divided by one million, rounded half away from zero to 2 places.

    The sum runs in DECIMAL(38,0) so it can not overflow a BIGINT, and the integer divisor keeps
    the division decimal.
    """
    total = F.sum(_col(volume).cast("decimal(38,0)"))
    return F.round(total / F.lit(1000000).cast("decimal(7,0)"), 2)
