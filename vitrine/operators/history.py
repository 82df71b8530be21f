"""Past versions of rows, from daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_versions(snapshots: DataFrame, columns: Sequence[str], day: str, days: Sequence[str]) -> DataFrame:
    """Unbroken runs of snapshots that hold a row with the same ``columns``, its key among them.

    ``day`` is the column with a snapshot's day and ``days`` lists all snapshots, also
    empty ones, as ``yyyy-mm-dd``.  ``valid_from`` is a run's first day, ``valid_to`` the
    first snapshot after it, null if the run lasts.  Two nulls are equal.
    """
    calendar = F.array(*(F.lit(d) for d in sorted(days)))
    rows = snapshots.select(*columns, F.array_position(calendar, F.col(day).cast("string")).alias("number"))
    # Within a run the number of the snapshot and that of the occurrence grow together.
    seen = F.dense_rank().over(Window.partitionBy(*columns).orderBy("number"))
    on = lambda number: F.get(calendar, number).cast("date")
    return (rows.withColumn("run", F.col("number") - seen).groupBy(*columns, "run")
            .agg(F.min("number").alias("first"), F.max("number").alias("last"))
            .select(*columns, on(F.col("first").cast("int") - 1).alias("valid_from"), on(F.col("last").cast("int")).alias("valid_to")))


def dim_product_history(snapshots: DataFrame, day: str, days: Sequence[str]) -> DataFrame:
    """Every version of each variant: its article number, name, price, currency and state, and when they held."""
    variants = snapshots.select(
        F.col("variant_id").alias("product_key"), "sku", F.col("name").alias("variant_name"), F.col("price").cast("decimal(12,2)").alias("list_price"),
        "currency", F.col("is_active").alias("variant_is_active"), day)
    return row_versions(variants, [c for c in variants.columns if c != day], day, days)
