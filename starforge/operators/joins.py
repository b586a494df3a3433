"""Join helpers for flattening operational tables into dimensions and facts.

All are compositions of DataFrame joins, so Catalyst still chooses broadcast or
sort-merge joins (and adaptive execution splits skewed partitions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "left") -> DataFrame:
    """Join on `keys` where null matches null (`<=>`); still planned as a hash join.

    The right side's copies of the keys are dropped from the output.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def join_pick_first(left: DataFrame, right: DataFrame, keys: list[str], pick: str,
                    how: str = "left", null_safe: bool = False) -> DataFrame:
    """Join each left row to the right row with the smallest `pick` among its matches.

    The right side is first reduced to one row per key (a partially aggregated
    group-by), so the join never multiplies left rows and no fan-out is deduplicated
    afterwards.
    """
    reduced = right.groupBy(*keys).agg(F.min(pick).alias(pick))
    if null_safe:
        return join_null_safe(left, reduced, keys, how)
    return left.join(reduced, keys, how)


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on shared key columns, renaming clashing non-key columns with suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lhs = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rhs = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lhs.join(rhs, on, how)


def flatten_hierarchy(base: DataFrame, steps: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Follow a chain of parent tables with successive left joins.

    Each step is (parent, keys); select and rename the parent's columns before passing it
    so that no names clash.
    """
    return reduce(lambda acc, step: acc.join(step[0], step[1], "left"), steps, base)
