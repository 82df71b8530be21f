"""Personal-data audit of published column names.

Only names are inspected, never values.  A name is lower-cased and read as
underscore-separated tokens; the first class that matches wins.  The input
is a small metadata DataFrame of ``(table_name, column_name)`` built from the
schemas of the published relations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names containing the token "name" that are allowed in Gold.
NAME_EXEMPT = ("product_name", "variant_name", "category_name", "month_name")

# Classes in the order they are tried, with the tokens (or underscore-joined
# token pairs) that put a column in that class.
PII_CLASSES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("name", ("name",)),
    ("email", ("email", "e_mail")),
    ("phone", ("phone", "telephone", "mobile")),
    ("address", ("address", "street", "postal_code", "zip_code")),
    ("password_hash", ("password_hash",)),
)

COLUMNS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
])


def _has_token(name: Column, token: str) -> Column:
    # Whole underscore-delimited tokens: "e_mail" and "postal_code" are pairs.
    return name.rlike(f"(^|_){token}(_|$)")


def relation_columns(spark: SparkSession, relations: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name)`` for each column of the given relations."""
    rows = [(name, f.name) for name, df in relations.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def audit_pii_columns(columns: DataFrame, schema: str | None = None) -> DataFrame:
    """Columns whose names look like direct personal data, sorted by table and column.

    ``columns`` has ``table_name`` and ``column_name``; with ``schema``, it
    also has ``table_schema`` and only the relations of that schema (compared
    case-insensitively) are audited.
    """
    if schema is not None:
        columns = columns.where(F.lower(F.col("table_schema")) == schema.lower())
    name = F.lower(F.col("column_name"))
    klass = None
    for pii_type, tokens in PII_CLASSES:
        hit = F.lit(False)
        for t in tokens:
            hit = hit | _has_token(name, t)
        if pii_type == "name":
            hit = (hit | (name == "username")) & ~name.isin(list(NAME_EXEMPT))
        klass = F.when(hit, F.lit(pii_type)) if klass is None else klass.when(hit, F.lit(pii_type))
    flagged = columns.select(
        "table_name", name.alias("column_name"), klass.alias("pii_type")
    ).where(F.col("pii_type").isNotNull())
    return flagged.orderBy("table_name", "column_name")
