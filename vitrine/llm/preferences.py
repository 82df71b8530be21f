"""Preference pairs as one prompt and two completions.

Only Spark SQL functions are used.  The turns that a chosen and a rejected
conversation share from the start become the prompt, rendered once.  What follows
becomes two completions, cut into segments that say whether the model is to learn
them: it learns what the assistant writes, not headers or other roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
TURN_END = "<|end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and turns, an array of (role, text) in order, from a row per turn.

    Rows that repeat a turn in full count once.  A null role reads as ``user``, a
    null text as an empty one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _segments(turns: Column) -> Column:
    """Segments (text, learnt) of turns: each header, then what was said with its end mark."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learnt")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == LEARNT_ROLE).alias("learnt")))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """A row per pair: pair_id, shared_turns, prompt, chosen and rejected.

    ``pairs`` has pair_id and two arrays of (role, text), chosen and rejected; a
    null array counts as empty, a null role as ``user`` and a null text as an empty one.  If one conversation continues the other, or both
    are equal, the shorter one's completion is empty.
    """
    none = F.expr("cast(array() as array<struct<role: string, text: string>>)")
    whole = lambda side: F.transform(F.coalesce(side, none), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))).alias(side)
    both = pairs.select("pair_id", whole("chosen"), whole("rejected"))
    # Where the turns first differ; past the end of one of them they always do.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    split = both.withColumn("shared_turns", shared)
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    said = F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END)))
    return split.select("pair_id", "shared_turns", F.array_join(said, "").alias("prompt"),
                        _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
