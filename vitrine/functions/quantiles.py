"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading digits by which the values of a group are cut into slices.
DIGITS = 3


def _slice(value: Column) -> Column:
    """Number of digits, then the first of them: grows with whole values of 0 or more."""
    digits = value.cast("string")
    return F.length(digits) * 10 ** DIGITS + F.rpad(F.substring(digits, 1, DIGITS), DIGITS, "0").cast("int")


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[Fraction]) -> DataFrame:
    """Per group, an array ``quantiles``: the smallest values that at least such shares of its rows don't exceed.

    ``value`` holds whole numbers of 0 or more; rows without one do not count.  Equal
    values are counted together, and counts are summed within slices of like values and
    then over slices, so no task needs all values of a group.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    sliced = counted.withColumn("slice", _slice(F.col("value")))
    within = Window.partitionBy(*keys, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    up_to = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum("n").alias("in_slice"))
    slices = slices.select(*keys, "slice", (F.sum("in_slice").over(up_to) - F.col("in_slice")).alias("before"), F.sum("in_slice").over(whole).alias("rows"))
    a, b = sliced.withColumn("within", F.sum("n").over(within)).alias("a"), slices.alias("b")
    same = F.col("a.slice") == F.col("b.slice")
    for key in keys:
        same &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    reached = F.col("before") + F.col("within")
    least = [F.min(F.when(reached * share.denominator >= F.col("rows") * share.numerator, F.col("value"))) for share in shares]
    return a.join(b, same).groupBy(*(F.col(f"a.{key}").alias(key) for key in keys)).agg(F.array(*least).alias("quantiles"))
