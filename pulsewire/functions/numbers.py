"""Exact number parsing and rounding as native Column expressions.

Money is carried as DECIMAL so sums do not depend on the order in which
partitions are combined; doubles appear only in final results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits ('.5', '+3', '4.').
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Exact money and quantities: 19 integer digits and 9 decimals, with room to sum ten billion of them.
AMOUNT_TYPE = "decimal(28,9)"
# Integers as text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_decimal(text: Column, dtype: str = AMOUNT_TYPE) -> Column:
    """The text, without surrounding blanks, read as a decimal number; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def parse_number(text: Column) -> Column:
    """The text, without surrounding blanks, read as a double when it is a decimal number of any length."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def product_in_cents(a: Column, b: Column) -> Column:
    """``a * b`` of two amounts, rounded once to two decimals with halves away from zero.

    Spark keeps 38 digits of a product. Factors with up to 12 integer digits and
    six decimals are multiplied exactly; of longer ones the product is cut to six
    decimals first. A product of more than 26 integer digits is NULL.
    """
    short_a, short_b = a.try_cast("decimal(18,6)"), b.try_cast("decimal(19,6)")
    exact = F.when((short_a == a) & (short_b == b), F.round(short_a * short_b, 2))
    return F.coalesce(exact, F.round(F.try_multiply(a, b), 2)).try_cast("decimal(28,2)")


def parse_integer(text: Column) -> Column:
    """The text read as a 64-bit integer when it is one; anything else is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def clamp_non_negative(c: Column) -> Column:
    """Negative numbers become zero; NULL stays NULL."""
    return F.when(c < 0, F.lit(0).cast("decimal(1,0)")).otherwise(c)


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor of ``num / den`` for integers with ``den > 0``."""
    r = F.pmod(num, den)
    return ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("bigint")


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer with halves to even, computed exactly.

    Both are integers; NULL when ``den`` is 0 or NULL.
    """
    r = F.pmod(num, den)
    q = floor_div(num, den)
    twice = 2 * r
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(den > 0, F.when(up, q + 1).otherwise(q))


def round_half_away_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer with halves away from zero, computed exactly.

    ``sign(num) * floor((2|num| + den) / (2 den))`` for integer ``num`` and ``den > 0``.
    """
    k = floor_div(2 * F.abs(num) + den, 2 * den)
    return F.when(den > 0, F.signum(num).cast("bigint") * k)
