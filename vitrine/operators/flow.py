"""How orders move from status to status, and how long each move takes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.quantiles import exact_quantiles
from vitrine.functions.time import period_start, utc_wall_clock

HOUR = 3_600_000_000.0  # microseconds


def order_flow(order_status_history: DataFrame) -> DataFrame:
    """Moves, orders and waiting times per pair of statuses and UTC month.

    An order's first status is a move from null, which has no waiting time.  Changes of
    one instant follow each other by history_id; entries of equal history_id are copies.
    Waiting times are exact quantiles: the shortest that half, or nine in ten, don't exceed.
    """
    changes = order_status_history.dropDuplicates(["history_id"])
    log = Window.partitionBy("order_id").orderBy("changed_at", "history_id")
    at = F.unix_micros("changed_at")
    keys = ["from_status", "to_status", "month_start"]
    moves = changes.select(
        "order_id", F.lag("status").over(log).alias("from_status"), F.col("status").alias("to_status"),
        period_start(utc_wall_clock(changes, "changed_at").cast("date")).alias("month_start"), (at - F.lag(at).over(log)).alias("waited"))
    # One row per order first: an exact count of orders then needs no set of them.
    counts = (moves.groupBy(*keys, "order_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*keys).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("orders")))
    waits = exact_quantiles(moves, keys, "waited", [Fraction(1, 2), Fraction(9, 10)])
    a, b = counts.alias("a"), waits.alias("b")
    same = F.lit(True)
    for key in keys:
        same &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    hours = lambda k: F.col("quantiles")[k] / HOUR
    return a.join(b, same, "left").select("a.*", hours(0).alias("median_hours"), hours(1).alias("p90_hours"))
