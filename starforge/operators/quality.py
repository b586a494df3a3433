"""Data-quality checks: primary keys, references between tables and row rules.

Each check pre-aggregates before it shuffles: a key value or referenced id held by a
third of all rows becomes one counted row before any join, so hot values cost nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_report(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """One row: table_name, key_columns, row_count, duplicate_keys, null_key_rows.

    duplicate_keys counts distinct complete (no null part) key values held by more than
    one row; null_key_rows counts rows with any key part null.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    per_key = (df.select(*key, any_null.alias("__null"))
               .groupBy(*key, "__null").agg(F.count(F.lit(1)).alias("n")))
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(~F.col("__null") & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"))
    return summary.select(F.lit(table).alias("table_name"),
                          F.lit(",".join(key)).alias("key_columns"),
                          "row_count", "duplicate_keys", "null_key_rows")


def foreign_keys_report(child: DataFrame, references: list[tuple[str, DataFrame, str, str]]
                        ) -> DataFrame:
    """One row per reference: relation, child_rows, null_rows, orphan_rows.

    `references` lists (child column, parent, parent column, relation), all of whole-number
    ids. The child is read once: its values are counted per reference, then meet the parents'.
    """
    values = F.array(*[F.struct(F.lit(n).alias("__ref"), F.col(column).cast("long").alias("__v"))
                       for n, (column, *_) in enumerate(references)])
    counts = (child.select(F.inline(values)).groupBy("__ref", "__v")
              .agg(F.count(F.lit(1)).alias("n")))
    parents = union_all([parent.select(F.lit(n).alias("__ref"), F.col(column).cast("long").alias("__v"))
                         for n, (_, parent, column, _) in enumerate(references)])
    marked = counts.join(parents.distinct().withColumn("__hit", F.lit(True)), ["__ref", "__v"], "left")
    missing = F.col("__v").isNull()
    sums = marked.groupBy("__ref").agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(missing, F.col("n"))).alias("null_rows"),
        F.sum(F.when(~missing & F.col("__hit").isNull(), F.col("n"))).alias("orphan_rows"))
    # An empty child still has a row for each of its references.
    listed = child.sparkSession.createDataFrame(
        [(n, relation) for n, (*_, relation) in enumerate(references)], "__ref int, relation string")
    return listed.join(F.broadcast(sums), "__ref", "left").select("relation", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("child_rows", "null_rows", "orphan_rows")])


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is true, else null."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    """unionByName over a list of DataFrames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns_report(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """One row per required column: table_name, column_name, null_rows (should be 0).

    All columns are counted in one aggregation pass over the table.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in required])
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                          F.col(f"`{c}`").alias("null_rows"))
                                 for c in required]))
    return counts.select(F.lit(table).alias("table_name"), stacked)
