"""A Merkle manifest of a document table: one digest for all of it, and a short proof for each row.

Every document is a leaf.  The leaves of a language, in order of their ids, form a
tree, and the languages' roots form the top tree.  Whoever holds the root can check
one document with its proof alone.

``BLOCK`` neighbouring nodes are kept together with their level of the tree as one
string of hexadecimal digests.  Fixed-width substrings of it are hashed to the next
level, and the substrings on both sides of a node are its siblings.  The digest left
at the top of each block is a node of the next round, so a group of any size takes a
few rounds, and no task holds more than one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.ranking import ranked
from vitrine.llm.storage import stored

WIDTH = 64
#: Nodes hashed into one parent, and levels of the tree within one block.
FAN_OUT, LEVELS = 2, 8
BLOCK = FAN_OUT ** LEVELS
SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of one row's values: each its length in bytes, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings, from the lowest level up, lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _parents(level: str) -> str:
    """SQL: the level above, from fixed-width pieces of one string of digests."""
    piece = FAN_OUT * WIDTH
    return (f"array_join(transform(sequence(0, (length({level}) - 1) div {piece}), "
            f"i -> sha2(substring({level}, i * {piece} + 1, {piece}), 256)), '')")


def _siblings(levels: str, height: str) -> str:
    """SQL: what stands before and after the node ``at`` and its ancestors in their runs of FAN_OUT."""
    digests = f"{levels}[l]"
    node = f"at div cast(power({FAN_OUT}, l) as int)"
    run = f"({node}) div {FAN_OUT} * {FAN_OUT}"
    return (f"transform(slice(sequence(0, {LEVELS}), 1, {height}), l -> struct("
            f"cast(substring({digests}, {run} * {WIDTH} + 1, ({node} - {run}) * {WIDTH}) as string) as before, "
            f"cast(substring({digests}, ({node} + 1) * {WIDTH} + 1, ({run} + {FAN_OUT} - 1 - {node}) * {WIDTH}) as string) as after))")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (tree, rank, members, digest, ...), with its levels and the digest on top."""
    own = [c for c in nodes.columns if c not in ("tree", "rank", "members")]
    blocks = (nodes.groupBy("tree", F.expr(f"rank div {BLOCK}").alias("block"))
              .agg(F.first("members").alias("members"),
                   F.array_sort(F.collect_list(F.struct(F.expr(f"cast(rank % {BLOCK} as int)").alias("at"), *own))).alias("nodes"))
              .withColumn("level0", F.array_join("nodes.digest", "")))
    # A tree is as high as all its nodes need, also in a last block that holds few of them.
    steps = [f"members > {FAN_OUT ** k}" for k in range(LEVELS)]
    for k, further in enumerate(steps):
        blocks = blocks.withColumn(f"level{k + 1}", F.expr(f"if({further}, {_parents(f'level{k}')}, level{k})"))
    height = " + ".join(f"cast({further} as int)" for further in steps)
    return stored(blocks.select("tree", "block", "members", "nodes", F.array(*(f"level{k}" for k in range(LEVELS))).alias("levels"),
                                F.expr(height).alias("height"), F.col(f"level{LEVELS}").alias("top")), "manifest-blocks")


def _prove(nodes: DataFrame, most: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows (tree, rank, ..., siblings, subroot, root) of all ``nodes``; no tree has more than ``most``.

    ``above`` gives siblings, subroot and root of the trees' own roots (tree, digest).
    """
    blocks = _blocks(nodes)
    if most > BLOCK:
        tops = blocks.select("tree", F.col("block").alias("rank"), F.expr(f"(members - 1) div {BLOCK} + 1").alias("members"),
                             F.col("top").alias("digest"))
        higher = _prove(tops, (most - 1) // BLOCK + 1, above).drop("digest").withColumnRenamed("rank", "block")
    else:
        higher = above(blocks.select("tree", F.col("top").alias("digest"))).withColumn("block", F.lit(0).cast("long"))
    higher = higher.withColumnRenamed("siblings", "higher")
    rows = (blocks.join(higher, ["tree", "block"])
            .select("tree", "block", "levels", "height", "higher", "subroot", "root", F.explode("nodes").alias("node"))
            .select("*", F.col("node.at").alias("at")))
    own = [f"node.{c}" for c in nodes.columns if c not in ("tree", "rank", "members")]
    siblings = F.concat(F.expr(_siblings("levels", "height")), F.col("higher"))
    return rows.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("rank"), *own, siblings.alias("siblings"), "subroot", "root")


def _trees(leaves: DataFrame, order: list[str], above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``_prove`` for ``leaves`` (tree, digest, ...), numbered within each tree in the given order."""
    nodes = stored(ranked(leaves, "tree", order, "manifest-order"), "manifest-leaves")
    most = nodes.agg(F.max("members")).first()[0]
    return _prove(nodes, most or 1, above)


def _table_root(roots: DataFrame) -> DataFrame:
    """What lies above the root of the whole table: nothing."""
    return roots.select("tree", F.expr(f"cast(array() as {SIBLINGS})").alias("siblings"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _language_roots(roots: DataFrame) -> DataFrame:
    """What lies above each language's root: the tree of all of them."""
    top = _trees(roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"], _table_root)
    return top.select(F.col("language").alias("tree"), "siblings", F.col("digest").alias("subroot"), "root")


def prove(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (doc_id, lang, leaf, other columns).

    Adds ``subroot`` of the row's language, ``root`` of the whole table and
    ``siblings`` (before and after, level by level up to the root), so that
    ``fold(leaf, siblings)`` is the root.  A null language is a language of its own
    and comes first.  Rows with equal ids are ordered by leaf, so the order of the
    input never matters, and null ids come first.  An empty table gives an empty
    manifest.  Other columns are carried along; they may not bear the names added.
    """
    carried = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("carried")
    # One character before the language keeps null apart and first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    proven = _trees(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), carried), ["doc_id", "digest"], _language_roots)
    return proven.select("carried.*", "subroot", "root", "siblings")


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verify(documents: DataFrame) -> DataFrame:
    """Build the manifest of ``documents`` and check the rows as they are now seen against it.

    ``documents`` has the recorded columns doc_id, source, lang, n_chars and text, and
    a struct ``seen`` with the same fields.  Returns doc_id, leaf, subroot, root, a
    digest of the proof, the root to which the seen row leads, and whether that is the
    manifest's.  Nulls are values like any other; other columns are ignored.
    """
    leaves = documents.select("doc_id", "lang", leaf_digest(*(F.col(c) for c in FIELDS)).alias("leaf"),
                              leaf_digest(*(F.col(f"seen.{c}") for c in FIELDS)).alias("seen"))
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return (prove(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("seen"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
