"""Order-dependent computations that stay distributed when one group is huge.

A window partitioned by a hot key (one customer with a third of all orders) puts that
whole group in one task, and an unpartitioned window puts the whole table in one task.
These operators avoid both:

1. sort the table globally by (group, order); range partitioning splits a hot group
   over many partitions,
2. store the sorted partitions in the reliable checkpoint folder,
3. run built-in windows within each stored partition,
4. add what a group that spans a boundary carries over from the partitions before. There
   are at most two such groups per partition, so this is small whatever the table's size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import cut_lineage

_PART = "__sf_part"
_POS = "__sf_pos"


def _sorted_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """`df` stored in `order`, with each row's partition and its position."""
    stored = cut_lineage(df.orderBy(*order))
    return stored.select(F.spark_partition_id().alias(_PART),
                         F.monotonically_increasing_id().alias(_POS),
                         *[F.col(f"`{c}`") for c in df.columns])


def running_totals(df: DataFrame, order: list[Column], value_col: str, rank_name: str,
                   running_name: str) -> tuple[DataFrame, Decimal]:
    """Global rank 1..N in `order` and the exact running sum of `value_col`.

    `value_col` must be a decimal column; sums are exact and nulls count as zero. Returns
    the DataFrame and the grand total (also exact). `order` must be a total order.
    """
    stored = _sorted_partitions(df, order)
    value = F.coalesce(F.col(value_col), F.lit(0)).cast("decimal(38,4)")
    parts = (stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(value).cast("decimal(38,4)").alias("s")).collect())
    before, rows, total = {}, 0, Decimal(0)
    for part in sorted(parts, key=lambda r: r[_PART]):
        before[part[_PART]] = (part[_PART], rows, total)
        rows, total = rows + part["n"], total + part["s"]
    offsets = df.sparkSession.createDataFrame(
        list(before.values()), f"{_PART} int, __sf_rows long, __sf_sum decimal(38,4)")
    so_far = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    out = (stored.withColumns({rank_name: F.row_number().over(so_far).cast("long"),
                               running_name: F.sum(value).over(so_far)})
           .join(F.broadcast(offsets), _PART)
           .withColumns({rank_name: F.col(rank_name) + F.col("__sf_rows"),
                         running_name: (F.col(running_name) + F.col("__sf_sum"))
                         .cast("decimal(38,4)")}))
    return out.select(*[f"`{c}`" for c in df.columns], rank_name, running_name), total


def _carried(stored: DataFrame, group_cols: list[str], lag_cols: list[str],
             fill_cols: list[str]) -> DataFrame:
    """What groups lying in several partitions bring into each partition but their first.

    One row per such partition and group: `rows` before it, the `lags` of the row before it
    and the last non-null `fills`.
    """
    fills = [F.max_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), F.col(_POS)))
             .alias(f"fill_{i}") for i, c in enumerate(fill_cols)]
    pieces = stored.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.struct(_POS, *[F.col(f"`{c}`").alias(f"lag_{i}") for i, c in enumerate(lag_cols)]),
                 _POS).alias("lags"), *fills)
    earlier = (Window.partitionBy(*group_cols).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    return pieces.select(
        F.col(_PART).alias("__sf_in"),
        *[F.col(f"`{c}`").alias(f"__sf_group_{i}") for i, c in enumerate(group_cols)],
        F.sum("rows").over(earlier).alias("__sf_rows"),
        F.last("lags").over(earlier).alias("__sf_lags"),
        *[F.last(f"fill_{i}", ignorenulls=True).over(earlier).alias(f"__sf_fill_{i}")
          for i in range(len(fill_cols))]).where("__sf_rows is not null")


def sequence_in_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       lag_cols: list[str], number_name: str = "row_number",
                       lag_prefix: str = "previous_", fill_cols: list[str] | None = None,
                       fill_prefix: str = "last_") -> DataFrame:
    """Row numbers, previous-row values and carried-forward values within groups,
    skew-safe.

    Equivalent to `row_number()`, `lag(c)` for `lag_cols` and `last(c, ignorenulls)` up
    to the current row for `fill_cols`, over `Window.partitionBy(group_cols)
    .orderBy(order)`; but a group larger than one task can hold is split over several
    partitions. `order` must totally order the rows of a group.
    """
    fill_cols = list(fill_cols or [])
    stored = _sorted_partitions(df, [F.col(c).asc_nulls_last() for c in group_cols] + list(order))
    rows = Window.partitionBy(_PART, *group_cols).orderBy(_POS)
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    local = stored.withColumns({
        "__sf_number": F.row_number().over(rows).cast("long"),
        **{f"__sf_lag_{i}": F.lag(f"`{c}`").over(rows) for i, c in enumerate(lag_cols)},
        **{f"__sf_last_{i}": F.last(f"`{c}`", ignorenulls=True).over(so_far)
           for i, c in enumerate(fill_cols)}})
    carried = _carried(stored, group_cols, lag_cols, fill_cols)
    same_group = F.col(_PART) == F.col("__sf_in")
    for i, c in enumerate(group_cols):
        same_group &= F.col(f"`{c}`").eqNullSafe(F.col(f"__sf_group_{i}"))
    first = F.col("__sf_number") == 1
    return local.join(F.broadcast(carried), same_group, "left").select(
        *[f"`{c}`" for c in df.columns],
        (F.col("__sf_number") + F.coalesce("__sf_rows", F.lit(0))).alias(number_name),
        *[F.when(first, F.col(f"__sf_lags.lag_{i}")).otherwise(F.col(f"__sf_lag_{i}"))
          .alias(lag_prefix + c) for i, c in enumerate(lag_cols)],
        *[F.coalesce(f"__sf_last_{i}", f"__sf_fill_{i}").alias(fill_prefix + c)
          for i, c in enumerate(fill_cols)])
