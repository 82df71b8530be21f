"""Generic data-quality checks.

Each check returns the violating rows as a DataFrame; an empty result is a
pass.  They are the building blocks of the declared check suite, which also
counts them cheaply (see :mod:`vitrine.plans.suite`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_RECORDS = "n_records"


def check_not_null(df: DataFrame, column: str, report: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is null (an empty string is not null).

    ``report`` picks the columns returned; by default the whole row.
    Repeated rows give repeated violations.
    """
    out = df.where(F.col(column).isNull())
    return out.select(*report) if report else out


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value held by more than one row, with its count.

    Values compare exactly; case and blanks matter.  The count is combined
    map-side, so a value repeated in a third of all rows is still one row
    per task before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(N_RECORDS))
        .where(F.col(N_RECORDS) > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-null value outside ``values``, with the rows holding it."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(N_RECORDS))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        report: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field``.

    A null key passes.  The parent may be the child itself (a tree).  An anti
    join needs no distinct parent keys, and without that step a key that very
    many children share can be split over several tasks.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    )
    out = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )
    return out.select(*report) if report else out


def check_composite_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each combination of ``columns`` held by more than one row.

    A row with a null part is skipped, as when the parts are concatenated
    into one key.
    """
    cols = list(columns)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(N_RECORDS))
        .where(F.col(N_RECORDS) > 1)
    )


def check_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each combination of ``columns`` held by more than one row, nulls equal.

    Unlike :func:`check_composite_unique`, rows with null parts group
    together and can violate.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(N_RECORDS))
        .where(F.col(N_RECORDS) > 1)
    )
