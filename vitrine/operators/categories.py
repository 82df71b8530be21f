"""The category tree: ancestry by walking parent pointers, and revenue rolled up to roots.

The walk is a breadth-first expansion written as repeated joins: the
frontier (categories resolved at depth d) is joined with the categories
whose parent is in it, giving depth d + 1.  The walk starts at roots (null
parent) and at categories whose parent does not exist; what it does not
reach lies on or under a cycle.  The number of rounds is the
tree's depth, and each round is one distributed join, so the tree never
has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import summed
from vitrine.functions.time import date_of_key, period_start
from vitrine.sources.tables import work_root

OK, ORPHAN, CYCLE = "ok", "orphan", "cycle"

def _stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, with fresh column identities.

    A checkpoint keeps the attribute ids of the plan it came from, and the
    rounds of the walk all come from one lineage; re-aliasing the columns
    keeps their union unambiguous.
    """
    stored = df.checkpoint()
    return stored.select(*[F.col(c).alias(c) for c in stored.columns])


# Rounds of the walk between two checkpoints of its state.
_ROUNDS_PER_CHECKPOINT = 4


def _expand(nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """All nodes reachable downward from ``seeds``, materialised.

    ``nodes`` has (category_id, parent_category_id, slug); ``seeds`` has
    (category_id, root_category_id, depth, path, status).  A child inherits
    its parent's root and status, one more level of depth and the path
    extended by its own slug (null stays null).  A node already resolved is
    never expanded again, so even repeated ids cannot make the walk loop.

    Each round's plan contains the previous frontier and everything resolved
    so far, so without a cut it would grow exponentially with the depth.
    Rounds are cached, and every few rounds the frontier and the resolved
    set are checkpointed to the shared checkpoint folder, which resets the
    plan to stored leaves.
    """
    work_root(nodes.sparkSession)
    children = nodes.select(
        F.col("category_id").alias("child_id"),
        F.col("parent_category_id").alias("parent_id"),
        F.col("slug").alias("child_slug"),
    ).where(F.col("parent_id").isNotNull())
    frontier = _stored(seeds)
    resolved = frontier
    cached = []
    rounds = 0
    try:
        while True:
            rounds += 1
            step = (
                frontier.join(children, F.col("category_id") == F.col("parent_id"), "inner")
                .select(
                    F.col("child_id").alias("category_id"),
                    "root_category_id",
                    (F.col("depth") + 1).alias("depth"),
                    F.concat(F.col("path"), F.lit("/"), F.col("child_slug")).alias("path"),
                    "status",
                )
                .join(resolved.select("category_id"), "category_id", "left_anti")
                .dropDuplicates(["category_id"])
                .cache()
            )
            cached.append(step)
            if step.isEmpty():
                return _stored(resolved)
            resolved = resolved.unionByName(step)
            frontier = step
            if rounds % _ROUNDS_PER_CHECKPOINT == 0:
                resolved, frontier = _stored(resolved), _stored(frontier)
    finally:
        for df in cached:
            df.unpersist()


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Root, depth and path (slugs from the root, joined by ``/``) of every category.

    ``status`` is ``ok`` when the walk up reaches a root, ``orphan`` when it
    reaches a parent id with no category, ``cycle`` when it revisits a
    category; root, depth and path are null unless the status is ``ok``.
    One walk runs down from the roots and from the categories whose parent
    is missing at once; whatever it does not reach lies on or under a cycle.
    """
    nodes = categories.select("category_id", "parent_category_id", "slug")
    roots = nodes.where(F.col("parent_category_id").isNull()).select(
        "category_id",
        F.col("category_id").alias("root_category_id"),
        F.lit(0).alias("depth"),
        F.col("slug").alias("path"),
        F.lit(OK).alias("status"),
    )
    ids = nodes.select(F.col("category_id").alias("known_id")).distinct()
    dangling = (
        nodes.where(F.col("parent_category_id").isNotNull())
        .join(ids, F.col("parent_category_id") == F.col("known_id"), "left_anti")
        .select(
            "category_id",
            F.lit(None).cast(T.LongType()).alias("root_category_id"),
            F.lit(None).cast(T.IntegerType()).alias("depth"),
            F.lit(None).cast(T.StringType()).alias("path"),
            F.lit(ORPHAN).alias("status"),
        )
    )
    walked = _expand(nodes, roots.unionByName(dangling))
    out = nodes.select("category_id").join(walked, "category_id", "left")
    return out.select(
        F.col("category_id").cast(T.LongType()).alias("category_id"),
        F.col("root_category_id").cast(T.LongType()).alias("root_category_id"),
        F.col("depth").cast(T.IntegerType()).alias("depth"),
        F.col("path").cast(T.StringType()).alias("path"),
        F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
    )


def category_revenue_rollup(fct_order_items: DataFrame, dim_product: DataFrame,
                            ancestry: DataFrame, period: str = "month") -> DataFrame:
    """Merchandise revenue and units on captured lines per root category, currency and period.

    Lines are first reduced per (variant, currency, period), so the joins
    with the product dimension and the ancestry see one row per variant and
    period rather than every line.  Lines whose product, category or root is
    missing (orphan, cycle, null) count under a null root.
    """
    lines = fct_order_items.where(F.col("has_captured_payment")).withColumn(
        "period_start", period_start(date_of_key(F.col("date_key")), period)
    )
    per_variant = lines.groupBy("product_key", "currency", "period_start").agg(
        summed(F.col("line_total")).alias("revenue"),
        F.sum("qty").cast(T.LongType()).alias("qty"),
    )
    roots = ancestry.where(F.col("status") == OK).select("category_id", "root_category_id")
    product_root = dim_product.select("product_key", "category_id").join(
        roots, "category_id", "left"
    ).select("product_key", "root_category_id")
    joined = per_variant.join(product_root, "product_key", "left")
    return joined.groupBy("root_category_id", "currency", "period_start").agg(
        summed(F.col("revenue")).alias("merchandise_revenue"),
        F.sum("qty").cast(T.LongType()).alias("units"),
    )
