"""UTC instants, date keys and periods do not depend on the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import table
from vitrine.functions.time import date_key, date_of_key, period_start, utc_wall_clock
from vitrine.operators.silver import stg_orders


def test_utc_date_west_of_utc(spark):
    # 01:30 UTC on New Year's day is still 31 December in Sao Paulo.
    df = table(spark, "shop_orders", [{"order_id": 1, "ordered_at": "2021-01-01T01:30:00Z"}])
    out = stg_orders(df).select(
        "ordered_at_utc", date_key(F.to_date("ordered_at_utc")).alias("k")
    ).first()
    assert out.ordered_at_utc == dt.datetime(2021, 1, 1, 1, 30)
    assert out.k == 20210101


def test_daylight_saving_overlap(spark):
    # 06:30 UTC on 2021-11-07 falls in New York's repeated hour.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = table(spark, "shop_orders", [{"order_id": 1, "ordered_at": "2021-11-07T06:30:00Z"},
                                          {"order_id": 2, "ordered_at": "2021-11-07T05:30:00Z"}])
        got = {r.order_id: r.ordered_at_utc for r in stg_orders(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert got == {1: dt.datetime(2021, 11, 7, 6, 30), 2: dt.datetime(2021, 11, 7, 5, 30)}


def test_null_instant_stays_null(spark):
    df = table(spark, "shop_orders", [{"order_id": 1, "ordered_at": None}])
    assert stg_orders(df).first().ordered_at_utc is None


def test_ntz_input_is_taken_as_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 59),)], "t timestamp_ntz")
    assert df.select(utc_wall_clock(df, "t").alias("u")).first().u == dt.datetime(2024, 5, 1, 23, 59)


def test_periods_and_keys(spark):
    df = spark.createDataFrame([(20240815,), (None,)], "k bigint")
    d = date_of_key(F.col("k"))
    row = df.select(
        d.alias("d"),
        period_start(d, "day").alias("day"),
        period_start(d, "month").alias("month"),
        period_start(d, "quarter").alias("quarter"),
        period_start(d, "year").alias("year"),
    ).collect()
    assert row[0].d == dt.date(2024, 8, 15) == row[0].day
    assert row[0].month == dt.date(2024, 8, 1)
    assert row[0].quarter == dt.date(2024, 7, 1)
    assert row[0].year == dt.date(2024, 1, 1)
    assert all(v is None for v in row[1])
