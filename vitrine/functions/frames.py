"""DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of same-schema DataFrames, matched by column name.

    The parts are combined pairwise as a balanced tree: every union is
    analysed when it is built, so a left-deep chain of n parts would
    re-analyse a growing plan n times.
    """
    if not parts:
        raise ValueError("nothing to union")
    level = list(parts)
    while len(level) > 1:
        paired = [a.unionByName(b) for a, b in zip(level[0::2], level[1::2])]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
