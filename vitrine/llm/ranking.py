"""Gapless ranks within groups of any size, without one task ever holding a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import stored


def ranked(frame: DataFrame, group: str, order: Sequence[str], purpose: str) -> DataFrame:
    """``frame`` with ``rank`` (from 0 in ``order``) and ``members`` of its non-null column ``group``.

    Rows are dealt out by ranges, so a group that holds most rows spreads over many
    tasks.  Each range numbers its own rows and adds those of earlier ranges.  Rows
    that are equal in ``order`` are told apart by where they were read.
    """
    keys = [group, *order, "_place"]
    spread = frame.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*keys)
    spread = stored(spread.withColumn("_range", F.spark_partition_id()), purpose)
    sizes = spread.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    of_group = Window.partitionBy(group)
    earlier = F.sum("_size").over(of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(group, "_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"),
                         F.sum("_size").over(of_group).alias("members"))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order, "_place"))
    return (spread.withColumn("_own", own).join(sizes, [group, "_range"])
            .withColumn("rank", F.col("_earlier") + F.col("_own") - 1)
            .drop("_place", "_range", "_own", "_earlier"))
