"""Layer builds and the gated refresh: Bronze, then Silver, then Gold.

Each layer is built and then checked; when any check of a layer finds
violations, later layers are not built and keep their previous contents.
There is no automatic retry: Spark retries lost tasks, and a failed layer is
re-run by resuming from the stored earlier layer.

Bronze and Gold are written to a fresh run folder each and published only
after their checks pass, by appending the run to a publication log next to the
runs.  Readers take the latest published run, so a failed build never changes
what they see and no data is copied to publish it.
"""

from __future__ import annotations

import datetime as dt_
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.concurrency import run_concurrently
from vitrine.functions.frames import union_all
from vitrine.operators import gold as G
from vitrine.plans import suite
from vitrine.plans.models import silver_views
from vitrine.schemas import GOLD_CONTRACTS, GOLD_TABLES
from vitrine.sources.bronze import bronze_load, load_frames
from vitrine.sources.publish import publish_table
from vitrine.sources.tables import is_missing_path, present_tables, read_table, read_tables, table_path

#: A table folder, or tables by name.
Source = str | Mapping[str, DataFrame]

PUBLICATIONS = "_published"
PUBLICATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
])


class LayerFailed(Exception):
    """A layer's checks found violations; ``report`` has the rows of all layers that ran."""

    def __init__(self, report: DataFrame):
        self.report = report
        failed = report.where("violations > 0").select("layer", "check_name").distinct().limit(20).collect()
        super().__init__("failed checks: " + ", ".join(sorted(f"{r.layer}.{r.check_name}" for r in failed)))


def _union(spark: SparkSession, reports: Sequence[DataFrame]) -> DataFrame:
    return union_all([spark.createDataFrame([], suite.REPORT_SCHEMA), *reports])


def bronze_report(spark: SparkSession, bronze_folder: str, tables: Sequence[str]) -> DataFrame:
    """Not-null checks on each Bronze table's first column."""
    relations = read_tables(spark, bronze_folder, tables)
    return suite.collect_report(
        spark, suite.count_violations(spark, suite.bronze_checks(tables), relations)
    )


def _signalled(report: DataFrame, raise_on_failure: bool) -> DataFrame:
    if raise_on_failure and not suite.passed(report):
        raise LayerFailed(report)
    return report


def silver_build(spark: SparkSession, bronze_folder: str, tables: Sequence[str] | None = None,
                 raise_on_failure: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish one Silver view per Bronze table and run every declared Silver check.

    Returns the views and the report (one row per check); the layer passes
    when every check reports zero violations.  ``tables`` defaults to all tables
    in the folder.  With ``raise_on_failure`` a violation raises ``LayerFailed``.
    """
    views = silver_views(spark, bronze_folder, tables, publish=True)
    report = suite.collect_report(
        spark, suite.count_violations(spark, suite.silver_checks(list(views)), views)
    )
    return views, _signalled(report, raise_on_failure)


def _run_folder(layer_root: str, run_id: str) -> str:
    return f"{layer_root.rstrip('/')}/runs/{run_id}"


def _new_run_id() -> str:
    return f"{dt_.datetime.now(dt_.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _publish_run(spark: SparkSession, layer_root: str, run_id: str) -> None:
    marker = spark.createDataFrame([(run_id, dt_.datetime.now(dt_.timezone.utc))], PUBLICATION_SCHEMA)
    marker.coalesce(1).write.mode("append").json(f"{layer_root.rstrip('/')}/{PUBLICATIONS}")


def bronze_build(spark: SparkSession, source: Source, bronze_root: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Load Bronze into a new run and publish it if its checks pass; the report.

    ``source`` is a table folder or the tables themselves by name, as
    ``extract_jdbc`` returns them.  ``tables`` defaults to all that it holds.
    """
    run_id = _new_run_id()
    folder = _run_folder(bronze_root, run_id)
    if isinstance(source, str):
        tables = list(tables or present_tables(spark, source))
        bronze_load(spark, source, folder, tables)
    else:
        tables = list(tables or source)
        load_frames(spark, {t: source[t] for t in tables}, folder)
    report = bronze_report(spark, folder, tables)
    if suite.passed(report):
        _publish_run(spark, bronze_root, run_id)
    return report


def stored_bronze(spark: SparkSession, bronze_root: str) -> str:
    """The folder of the latest published Bronze."""
    run_id = published_run(spark, bronze_root)
    if run_id is None:
        raise ValueError(f"no Bronze was published under {bronze_root}")
    return _run_folder(bronze_root, run_id)


def write_gold(spark: SparkSession, silver: Mapping[str, DataFrame], run_folder: str) -> dict[str, DataFrame]:
    """Write the five Gold tables, each behind its contract, and read them back.

    ``fct_order_items`` is built from the stored ``fct_orders``, which cuts
    the lineage and keeps the payments aggregate from being recomputed; that
    chain runs alongside the three dimension writes.
    """
    def publish(name: str, df: DataFrame) -> None:
        publish_table(df, table_path(run_folder, name), GOLD_CONTRACTS[name])

    def facts() -> None:
        publish("fct_orders", G.fct_orders(silver["stg_orders"], silver["stg_payments"]))
        stored_orders = read_table(spark, run_folder, "fct_orders")
        publish("fct_order_items", G.fct_order_items(silver["stg_order_items"], stored_orders))

    run_concurrently([
        facts,
        lambda: publish("dim_customer", G.dim_customer(silver["stg_users"])),
        lambda: publish("dim_date", G.dim_date(silver["stg_orders"])),
        lambda: publish("dim_product", G.dim_product(
            silver["stg_product_variants"], silver["stg_products"], silver["stg_categories"])),
    ])
    return read_tables(spark, run_folder, GOLD_TABLES)


def gold_build(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str,
               raise_on_failure: bool = False) -> DataFrame:
    """Build, check and (only if every check passes) publish the Gold layer.

    With ``raise_on_failure`` a violation raises ``LayerFailed`` after the checks.
    """
    run_id = _new_run_id()
    run_folder = _run_folder(gold_root, run_id)
    tables = write_gold(spark, silver, run_folder)
    relations = dict(tables)
    for view in ("stg_products", "stg_categories", "stg_payments"):
        relations[view] = silver[view]
    report = suite.collect_report(
        spark, suite.count_violations(spark, suite.gold_checks(), relations)
    )
    if suite.passed(report):
        _publish_run(spark, gold_root, run_id)
    return _signalled(report, raise_on_failure)


def published_run(spark: SparkSession, layer_root: str) -> str | None:
    """The run id of a layer's latest published build, or None if none was published."""
    try:
        log = spark.read.schema(PUBLICATION_SCHEMA).json(f"{layer_root.rstrip('/')}/{PUBLICATIONS}")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    latest = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    return latest["run_id"] if latest else None


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame] | None:
    """The published Gold tables, or None when nothing was published yet."""
    run_id = published_run(spark, gold_root)
    if run_id is None:
        return None
    return read_tables(spark, _run_folder(gold_root, run_id), GOLD_TABLES)


def daily_refresh(spark: SparkSession, source: Source, root: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Bronze load, Silver views and checks, then Gold build and checks.

    Stops at the first layer whose checks fail.  Returns the union of the
    reports of the layers that ran.
    """
    reports = [bronze_build(spark, source, f"{root.rstrip('/')}/bronze", tables)]
    if suite.passed(reports[-1]):
        reports += _from_silver(spark, root)
    return _union(spark, reports)


def _from_silver(spark: SparkSession, root: str) -> list[DataFrame]:
    views, report = silver_build(spark, stored_bronze(spark, f"{root.rstrip('/')}/bronze"))
    reports = [report]
    if suite.passed(report):
        reports.append(gold_build(spark, views, f"{root.rstrip('/')}/gold"))
    return reports


def resume_refresh(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Resume a stopped refresh from the stored earlier layer; sources are not read.

    ``silver`` rebuilds Silver from stored Bronze and then Gold if Silver
    passes; ``gold`` rebuilds Gold alone from the Silver views over Bronze.
    """
    if layer == "silver":
        return _union(spark, _from_silver(spark, root))
    if layer == "gold":
        views = silver_views(spark, stored_bronze(spark, f"{root.rstrip('/')}/bronze"), publish=True)
        return _union(spark, [gold_build(spark, views, f"{root.rstrip('/')}/gold")])
    raise ValueError(f"layer must be 'silver' or 'gold', got {layer!r}")


LAYERS = ("bronze", "silver", "gold")


def refresh(spark: SparkSession, source: Source | None, root: str,
            layers: Sequence[str] = LAYERS, raise_on_failure: bool = False) -> DataFrame:
    """Build the given layers in order, gating each on its checks.

    ``("bronze", "silver", "gold")`` is the full daily refresh; a suffix
    such as ``("silver", "gold")`` or ``("gold",)`` rebuilds from the stored
    earlier layer without reading the sources (``source`` may then be
    None).  ``source`` is a table folder or extracted tables by name.  Empty sources are valid and give empty layers.  A scheduler sets
    ``raise_on_failure`` to get ``LayerFailed`` when a check finds violations.
    """
    wanted = tuple(layers)
    if wanted not in (LAYERS, LAYERS[1:], LAYERS[2:]):
        raise ValueError(f"layers must be a suffix of {LAYERS}, got {wanted}")
    if wanted[0] == "bronze":
        if source is None:
            raise ValueError("a Bronze load needs a source")
        report = daily_refresh(spark, source, root)
    else:
        report = resume_refresh(spark, root, wanted[0])
    return _signalled(report, raise_on_failure)


CONSISTENCY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("currency", T.StringType(), True),
    T.StructField("measure", T.StringType(), False),
    T.StructField("first_run", T.DecimalType(38, 2), True),
    T.StructField("second_run", T.DecimalType(38, 2), True),
])


def gold_fingerprint(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Per fact and currency: row count and money sums, as (table, currency, measure, value)."""
    money = T.DecimalType(38, 2)

    def measures(df: DataFrame, table: str, sums: Sequence[str]) -> DataFrame:
        agg = df.groupBy("currency").agg(
            F.count(F.lit(1)).cast(money).alias("rows"),
            *[F.sum(c).cast(money).alias(c) for c in sums],
        )
        pairs = F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("rows", *sums)
        ])
        return agg.select(F.lit(table).alias("table_name"), "currency",
                          F.explode(pairs).alias("m")).select(
            "table_name", "currency", "m.measure", "m.value"
        )

    return measures(fct_orders, "fct_orders", ("grand_total", "recognized_revenue")).unionByName(
        measures(fct_order_items, "fct_order_items", ("line_total",))
    )


def compare_fingerprints(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of (table, currency, measure) that differ or exist in one run only.

    Both runs are stacked and reduced by one aggregate, which groups null
    currencies together without a null-safe outer join.
    """
    stacked = first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2)))
    grouped = stacked.groupBy("table_name", "currency", "measure").agg(
        F.max(F.when(F.col("run") == 1, F.col("value"))).alias("first_run"),
        F.max(F.when(F.col("run") == 2, F.col("value"))).alias("second_run"),
        F.count_if(F.col("run") == 1).alias("n1"),
        F.count_if(F.col("run") == 2).alias("n2"),
    )
    same = (F.col("n1") > 0) & (F.col("n2") > 0) & F.col("first_run").eqNullSafe(F.col("second_run"))
    return grouped.where(~same).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONSISTENCY_SCHEMA.fields]
    )


def rerun_consistency(spark: SparkSession, silver: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build all of Gold twice from the same Silver and report any difference in its facts."""
    def build(i: int) -> DataFrame:
        gold = write_gold(spark, silver, f"{root.rstrip('/')}/run{i}")
        return gold_fingerprint(gold["fct_orders"], gold["fct_order_items"])

    first, second = run_concurrently([lambda: build(1), lambda: build(2)])
    return compare_fingerprints(first, second)
