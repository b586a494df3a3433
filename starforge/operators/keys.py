"""Surrogate keys: gap-free numbering, continuation on append, and key lookups.

A global `row_number()` window runs in a single task, and `monotonically_increasing_id`
leaves gaps. Gap-free keys at any size are built in three distributed steps instead:

1. sort the distinct rows by the key order (a range-partitioned shuffle),
2. store the sorted partitions in the reliable checkpoint folder, so partition contents
   are fixed even when an executor is lost and a task is re-run,
3. count the rows of each partition (a tiny aggregate, one number per partition) and add
   each partition's running offset to the row's position inside its partition.

Only the per-partition counts reach the driver; rows never do.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage

_PART = "__sf_part"
_POS = "__sf_pos"


def key_order(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Ascending, nulls-last sort on the given columns (default: all, left to right).

    Strings compare by their UTF-8 bytes, which is Unicode code point order.
    """
    cols = columns if columns is not None else df.columns
    return [F.col(f"`{c}`").asc_nulls_last() for c in cols]


def number_rows(df: DataFrame, key_name: str, order: list[Column], start: int | Column = 1,
                presorted: bool = False) -> DataFrame:
    """Number the rows of `df` start, start+1, ... in `order`, with no gaps.

    `order` must be a total order on the rows, or equal rows get an arbitrary order among
    themselves. `start` may be a literal or a one-value Column expression. With
    `presorted`, `df` is already range-partitioned and sorted within partitions by
    `order`. The key comes first in the output.
    """
    columns = df.columns
    stored = cut_lineage(df if presorted else df.orderBy(*order))
    positioned = stored.select(
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
        *[F.col(f"`{c}`") for c in columns])
    counts = (positioned.groupBy(_PART).count().collect())
    n_parts = stored.rdd.getNumPartitions()
    per_part = [0] * n_parts
    for row in counts:
        per_part[row[_PART]] = row["count"]
    offsets = [0] + list(accumulate(per_part))[:-1]
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                             F.col(_PART) + 1) if offsets else F.lit(0).cast("long")
    # Position inside the partition: the generated id minus the partition's base value.
    in_part = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = (start_col.cast("long") + offset_of + in_part).alias(key_name)
    return positioned.select(key, *[F.col(f"`{c}`") for c in columns])


def add_surrogate_key(df: DataFrame, key_name: str, order_columns: list[str] | None = None,
                      start: int | Column = 1) -> DataFrame:
    """Deduplicate `df` and number its distinct rows 1..N in key order, key first.

    The order is ascending over `order_columns` (default all columns, left to right),
    nulls last, so the same input gives the same keys however it is partitioned.
    """
    if order_columns is None or set(order_columns) == set(df.columns):
        # Range-partitioning on every column sends equal rows to the same partition, so
        # the distinct needs no second shuffle and each partition is then sorted locally.
        order = key_order(df, order_columns)
        ranged = df.repartitionByRange(*order).distinct().sortWithinPartitions(*order)
        return number_rows(ranged, key_name, order, start, presorted=True)
    distinct = df.distinct()
    return number_rows(distinct, key_name, key_order(distinct, order_columns), start)


def append_with_keys(existing: DataFrame, candidates: DataFrame, key_name: str) -> DataFrame:
    """Append rows not yet in a keyed dimension, continuing its keys without renumbering.

    A candidate is new when no existing row equals it on every non-key column, with null
    equal to null. New rows get keys max+1, max+2, ... in ascending order of the non-key
    columns, nulls last. The existing rows come back unchanged.
    """
    value_cols = [c for c in existing.columns if c != key_name]
    cand = candidates.select(*value_cols).distinct()
    # Null-safe anti join: a left_anti join on eqNullSafe keys stays a hash join.
    cond = [cand[c].eqNullSafe(existing[c]) for c in value_cols]
    new_rows = cand.join(existing.select(*value_cols), cond, "left_anti")
    max_key = existing.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("m")).first()["m"]
    numbered = number_rows(new_rows, key_name, key_order(new_rows), start=max_key + 1)
    return existing.select(key_name, *value_cols).unionByName(numbered)


def key_map(dim: DataFrame, natural_keys: list[str], key_name: str) -> DataFrame:
    """One surrogate key per natural key: the lowest key when several rows share it."""
    return dim.groupBy(*natural_keys).agg(F.min(key_name).alias(key_name))


def lookup_key(fact: DataFrame, keys: DataFrame, fact_columns: list[str],
               key_columns: list[str], key_name: str) -> DataFrame:
    """Left-join a key map on equal natural keys; a miss or null key gives a null key.

    The map holds one row per natural key, so the lookup never multiplies fact rows.
    """
    renamed = keys.select(*[F.col(k).alias(f"__lk_{i}") for i, k in enumerate(key_columns)],
                          F.col(key_name))
    cond = [fact[f] == renamed[f"__lk_{i}"] for i, f in enumerate(fact_columns)]
    joined = fact.join(renamed, cond, "left")
    return joined.drop(*[f"__lk_{i}" for i in range(len(key_columns))])
