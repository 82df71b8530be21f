"""A catalogue of all columns: types, nulls and numbers of distinct values.

Distinct values are counted by sketches of a fixed size, one per column, all filled in
one scan of a table.  Sketches merge, so parts of a table can be catalogued apart and
put together later without reading it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: 2**14 buckets give a standard error of 0.8 % in the distinct counts.
SKETCH_BITS = 14


def _sketched(column: str, dtype: T.DataType) -> Column:
    """A value as an integer or as text that differs exactly where the value does."""
    value = F.col(f"`{column}`")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(value)
    if isinstance(dtype, T.BooleanType):
        return value.cast("int")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return value
    return F.concat(F.lit("="), value.cast("string"))  # sketches skip empty text


def column_sketches(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: type, rows, nulls and a sketch of its values, from one scan."""
    fields = df.schema.fields
    terms = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        terms += [F.count(F.col(f"`{f.name}`")).alias(f"known{i}"), F.hll_sketch_agg(_sketched(f.name, f.dataType), SKETCH_BITS).alias(f"sketch{i}")]
    columns = F.array(*(F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"known{i}")).alias("null_count"), F.col(f"sketch{i}").alias("sketch")) for i, f in enumerate(fields)))
    return df.agg(*terms).select(F.lit(table).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*")


def merged_catalog(sketches: DataFrame) -> DataFrame:
    """The catalogue of all rows behind ``sketches``, the parts of each table put together."""
    return (sketches.groupBy("table_name", "column_name", "data_type")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count")))
