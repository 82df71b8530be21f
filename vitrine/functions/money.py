"""Exact money arithmetic as column expressions.

Money is ``decimal(12,2)`` in the source and ``decimal(38,2)`` once summed.
Sums are widened to the Gold precision and quotients are rounded in integer
cents so no intermediate rounding creeps in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMED = T.DecimalType(38, 2)


def cent() -> Column:
    """One cent as an exact decimal literal (a Python float would be a double)."""
    return F.lit(Decimal("0.01"))


def zero() -> Column:
    """Zero money at the Gold precision."""
    return F.lit(Decimal("0.00")).cast(SUMMED)


def summed(c: Column) -> Column:
    """Sum of a money column at the Gold precision ``decimal(38,2)``.

    Values are widened before they are added: Spark would sum
    ``decimal(12,2)`` into ``decimal(22,2)``, which overflows long before the
    38 digits the Gold contracts allow.
    """
    return F.sum(c.cast(SUMMED))


def exact(c: Column) -> Column:
    """A money value widened to ``decimal(38,2)`` so arithmetic cannot overflow."""
    return c.cast(SUMMED)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """``amount / count`` rounded half away from zero to cents, exactly.

    ``amount`` is money with two places, ``count`` a positive integer; the
    result is null when ``count`` is null or zero.  The quotient is taken in
    integer cents (``q = cents div count`` and its remainder), so there is no
    double rounding through an intermediate scale.
    """
    whole = T.DecimalType(38, 0)
    cents = (amount.cast(SUMMED) * 100).cast(whole)
    n = count.cast(T.DecimalType(20, 0))
    magnitude = F.abs(cents)
    r = magnitude % n
    q = ((magnitude - r) / n).cast(whole)
    rounded = F.when(r * 2 >= n, q + 1).otherwise(q)
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed.cast(T.DecimalType(38, 0)) / 100).cast(SUMMED))
