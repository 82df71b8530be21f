"""Periods in which a variant was out of stock, from the ledger of its movements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the time slices into which every ledger is cut, in microseconds: a day.
SLICE = 86_400_000_000


def _running(rows: DataFrame, value: str, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, Column]:
    """Running sum of ``value`` along each variant's ledger, without holding a ledger in one task.

    Each time slice is summed first; a row's sum is that of all earlier slices plus that
    within its own.
    """
    rows = store(rows)
    slices = rows.groupBy("variant_id", "slice").agg(F.sum(value).alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("variant_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("variant_id", "slice", earlier.alias("earlier"))
    within = F.sum(value).over(Window.partitionBy("variant_id", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("within", within).join(slices, ["variant_id", "slice"]), F.coalesce("earlier", F.lit(0)) + F.col("within")


def stock_outs(movements: DataFrame, store: Callable[[DataFrame], DataFrame], slice_micros: int = SLICE) -> DataFrame:
    """Unbroken periods with a balance of 0 or less, from a variant's first movement on.

    Movements of one instant take effect together.  ``back_at`` is null for a period
    that lasts.  Rows with a null variant, time or quantity are no movements.  ``store``
    writes an intermediate table and reads it back.
    """
    at = F.unix_micros("created_at")
    ledger = (movements.where("variant_id is not null and created_at is not null and quantity_delta is not null")
              .groupBy("variant_id", at.alias("at")).agg(F.sum("quantity_delta").cast("long").alias("delta"))
              .withColumn("slice", F.floor(F.col("at") / slice_micros)))
    balances, balance = _running(ledger, "delta", store)
    first = F.col("earlier").isNull() & (F.row_number().over(Window.partitionBy("variant_id", "slice").orderBy("at")) == 1)
    balances = balances.withColumn("balance", balance).withColumn("first", first)
    # A period starts where the balance falls from above 0, or with the first movement.
    starts = (F.col("balance") <= 0) & (F.col("first") | (F.col("balance") - F.col("delta") > 0))
    periods, number = _running(balances.select("variant_id", "slice", "at", "balance", starts.cast("long").alias("starts")), "starts", store)
    out = F.col("balance") <= 0
    return (periods.withColumn("period", number).where("period > 0").groupBy("variant_id", "period")
            .agg(F.min("at").alias("since"), F.min(F.when(~out, F.col("at"))).alias("back"), F.min(F.when(out, F.col("balance"))).alias("lowest_balance"))
            .select("variant_id", F.timestamp_micros("since").alias("out_since"), F.timestamp_micros("back").alias("back_at"), "lowest_balance"))
