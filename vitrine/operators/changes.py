"""Changes between two states of a table, by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) of each key whose row was added, removed or changed.

    Both states have the same columns.  They are first reduced to a key and a digest of
    each row, nulls told from values, and one aggregate finds the keys that differ.
    Only those rows are then read in full to name their columns, in table order; a null
    equals a null.  ``changed_columns`` is null for added and removed keys.

    A key should be unique in each state.  Where it repeats, it counts as changed unless
    its number of rows and the least and greatest digest stay the same, and a column
    counts as changed if its least or greatest value does.
    """
    columns = [c for c in before.columns if c != key]

    def digests(state: DataFrame, first: bool) -> DataFrame:
        values = [v for c in columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
        return state.select(key, F.xxhash64(*values).alias("digest"), F.lit(first).alias("first"))

    stacked = digests(before, True).unionByName(digests(after, False))
    sides = [F.struct(F.count_if(side), F.min(F.when(side, F.col("digest"))), F.max(F.when(side, F.col("digest"))))
             for side in (F.col("first"), ~F.col("first"))]
    found = (stacked.groupBy(key).agg(sides[0].alias("old"), sides[1].alias("new"), F.max("first").alias("in_first"), F.min("first").alias("in_all"))
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    change = F.when(~F.col("in_first"), "added").when(F.col("in_all"), "removed").otherwise("changed")
    found = found.select(key, change.alias("change"))

    changed = found.where("change = 'changed'").select(key)
    rows = (before.withColumn("first", F.lit(True)).unionByName(after.withColumn("first", F.lit(False)))
            .join(changed, key, "left_semi"))

    def side_values(column: str, side: Column) -> Column:
        value = F.when(side, F.struct(F.col(f"`{column}`")))
        return F.struct(F.min(value), F.max(value))

    differs = [F.when(~side_values(c, F.col("first")).eqNullSafe(side_values(c, ~F.col("first"))), F.lit(c)) for c in columns]
    names = rows.groupBy(key).agg(F.array_compact(F.array(*differs)).alias("changed_columns"))
    return found.join(names, key, "left")
