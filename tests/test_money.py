"""Exact money helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.money import divide_to_cents, summed

amounts = st.decimals(min_value=Decimal("-99999999999999999.99"),
                      max_value=Decimal("99999999999999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, st.integers(min_value=0, max_value=10**12)), min_size=1, max_size=40))
def test_divide_to_cents_matches_decimal(spark, pairs):
    df = spark.createDataFrame([(a, n) for a, n in pairs], "amount decimal(38,2), n bigint")
    got = [r.q for r in df.select(divide_to_cents(F.col("amount"), F.col("n")).alias("q")).collect()]
    want = [None if n == 0 else (a / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for a, n in pairs]
    assert got == want


def test_half_cents_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("0.01"), 3),
                                (Decimal("-0.02"), 3), (Decimal("1.00"), None)],
                               "amount decimal(38,2), n bigint")
    got = [r.q for r in df.select(divide_to_cents(F.col("amount"), F.col("n")).alias("q")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.00"), Decimal("-0.01"), None]


def test_sums_do_not_overflow_twelve_digit_money(spark):
    big = Decimal("9999999999.99")
    df = spark.range(0, 20000).select(F.lit(big).cast("decimal(12,2)").alias("m"))
    assert df.agg(summed(F.col("m")).alias("s")).first().s == big * 20000
