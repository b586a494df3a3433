"""Keeping the current version of rows that arrive in several versions.

`latest_per_key` keeps, per key, the row that is greatest in the version order. It is a
`row_number() = 1` filter, which Spark plans with a partial group limit before the
shuffle, so each task ships at most one row per key it holds; repeated versions of a key
are cut map-side as a partial aggregate would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version_order: list[Column]) -> DataFrame:
    """One row per key: the first row in `version_order` (give it descending)."""
    rn = "__sf_rn"
    w = Window.partitionBy(*keys).orderBy(*version_order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key in a total `order` (ascending keep-first)."""
    return latest_per_key(df, keys, order)
