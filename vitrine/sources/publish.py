"""Publishing: Silver views by name, Gold tables behind their contracts.

A Gold table is written only when its column names, order and types equal
its contract; nothing is coerced to fit (``DataFrame.to`` would silently
round, drop and pad).  Nullability is left to the not-null checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.sources.tables import is_missing_path


class ContractError(ValueError):
    """A DataFrame's columns differ from the declared contract."""


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def contract_differences(schema: T.StructType, contract: T.StructType) -> list[str]:
    """Human-readable differences in names, order and types; empty if none."""
    problems = []
    have = [(f.name, f.dataType) for f in schema.fields]
    want = [(f.name, f.dataType) for f in contract.fields]
    have_names = [n for n, _ in have]
    want_names = [n for n, _ in want]
    for n in want_names:
        if n not in have_names:
            problems.append(f"missing column {n}")
    for n in have_names:
        if n not in want_names:
            problems.append(f"extra column {n}")
    if not problems and have_names != want_names:
        problems.append(f"column order {have_names} differs from {want_names}")
    types = dict(have)
    for n, dtype in want:
        if n in types and types[n] != dtype:
            problems.append(
                f"column {n} is {types[n].simpleString()}, contract says {dtype.simpleString()}"
            )
    return problems


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Return ``df`` unchanged if it matches ``contract``; raise otherwise."""
    problems = contract_differences(df.schema, contract)
    if problems:
        raise ContractError("; ".join(problems))
    return df


def publish_table(df: DataFrame, target: str, contract: T.StructType) -> None:
    """Rebuild the table at ``target`` in full, refusing a contract mismatch.

    The check runs before any file is touched, so a refused table leaves the
    previous contents of ``target`` readable and unchanged.
    """
    enforce_contract(df, contract).write.mode("overwrite").parquet(target)


def try_publish_table(df: DataFrame, target: str, contract: T.StructType) -> bool:
    """Like :func:`publish_table` but returns whether the table was written."""
    try:
        publish_table(df, target, contract)
    except ContractError:
        return False
    return True


def stored_rows(spark: SparkSession, target: str) -> int:
    """Rows currently stored at ``target``; 0 when nothing was published."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(target).count()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return 0
