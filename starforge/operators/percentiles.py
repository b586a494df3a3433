"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_null_safe


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                      width: int) -> DataFrame:
    """Per group the smallest `value` that at least so many percent of its values don't exceed.

    Whole-number values are counted, then their counts summed over ranges of `width`. These few
    sums tell which range holds the percentile, so only the values of one range are put in
    order. Null values are left out; a group without others has no row. Null keys form a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__value")).agg(
        F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__range", F.floor(F.col("__value") / width))
    group = Window.partitionBy(*keys)
    ranges = (counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__in_range"))
              .withColumn("__upto", F.sum("__in_range").over(group.orderBy("__range")))
              .withColumn("__total", F.sum("__in_range").over(group)))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent"))
                                 for name, percent in percents.items()]))
    before = F.col("__upto") - F.col("__in_range")
    chosen = (ranges.withColumn("__p", wanted).withColumn("__before", before)
              .where((100 * F.col("__upto") >= F.col("__p.percent") * F.col("__total"))
                     & (100 * F.col("__before") < F.col("__p.percent") * F.col("__total")))
              .select(*keys, "__range", "__total", "__before", "__p"))
    values = join_null_safe(chosen, counts, [*keys, "__range"], "inner")
    upto = F.col("__before") + F.sum("__n").over(
        Window.partitionBy(*keys, "__p.name").orderBy("__value"))
    found = values.withColumn("__upto", upto).where(
        100 * F.col("__upto") >= F.col("__p.percent") * F.col("__total"))
    return found.groupBy(*keys).agg(*[
        F.min(F.when(F.col("__p.name") == name, F.col("__value"))).alias(name) for name in percents])
