"""Upserting order-header batches into a current-state orders table.

Header rows arrive in daily batches (by calendar day of modifieddate). The target table
holds one row per salesorderid: the highest revision seen. It is stored as

* a log of committed merges, `merges/n=<n>`, each holding the newest row per order of the
  days it took in, in a partition per day, and
* compacted snapshots, `snapshots/v=<n>`, holding the current state up to merge n.

A merge takes in every landed row that is newer than the stored revision of its order,
whether or not its day was merged before, so late rows arrive and a replay changes nothing.
A backfill commits `days_per_commit` days at a time, oldest first; a stopped one goes on from
the last commit. Snapshots are written only by `compact`. Reading takes the newest revision
per order over the last snapshot and the merges after it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.versions import latest_per_key
from starforge.plans.sales.current import latest_orders
from starforge.sources.sinks import dataset_root, list_names, path_exists
from starforge.sources.tables import Sources

_DAY = "batch_day"


class OrderStateTable:
    """A log of order-header merges with compacted snapshots."""

    def __init__(self, spark: SparkSession, root: str, days_per_commit: int = 365):
        self.spark = spark
        self.merges = os.path.join(root, "merges")
        self.snapshots = os.path.join(root, "snapshots")
        self.days_per_commit = days_per_commit

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        return sorted(int(name[len(prefix):]) for name in list_names(self.spark, folder)
                      if name.startswith(prefix))

    def _committed(self, folder: str, prefix: str) -> list[int]:
        return [n for n in self._numbers(folder, prefix) if path_exists(
            self.spark, os.path.join(folder, f"{prefix}{n}", "_SUCCESS"))]

    def current(self) -> DataFrame | None:
        """One row per order: its highest revision over every merged batch."""
        covered = max(self._committed(self.snapshots, "v="), default=0)
        parts = [self.spark.read.parquet(os.path.join(self.merges, f"n={n}")).drop(_DAY)
                 for n in self._committed(self.merges, "n=") if n > covered]
        if covered:
            parts.append(self.spark.read.parquet(os.path.join(self.snapshots, f"v={covered}")))
        return latest_orders(reduce(DataFrame.unionByName, parts)) if parts else None

    def merge(self, header: DataFrame, max_batches: int | None = None) -> int:
        """Merge the daily batches of `header` that hold news, oldest first; returns how many.

        `header` is whatever has landed: the newest files in daily operation, or the whole
        history for a backfill.
        """
        day = F.coalesce(F.date_format(F.to_date("modifieddate"), "yyyy-MM-dd"), F.lit("undated"))
        news = latest_orders_per_day(header.withColumn(_DAY, day))
        state = self.current()
        if state is not None:
            stored = state.select("salesorderid", F.col("revisionnumber").alias("__stored"))
            news = (news.join(stored, "salesorderid", "left")
                    .where("__stored is null or revisionnumber > __stored")
                    .select(*header.columns, _DAY))
        pending = [r[0] for r in news.select(_DAY).distinct().orderBy(_DAY).collect()]
        pending = pending[:max_batches]
        for start in range(0, len(pending), self.days_per_commit):
            days = pending[start:start + self.days_per_commit]
            number = max(self._numbers(self.merges, "n="), default=0) + 1
            # A day's rows go to few tasks, so each day partition gets few files.
            (news.where(F.col(_DAY).isin(days)).repartitionByRange(_DAY, "salesorderid")
             .write.partitionBy(_DAY).parquet(os.path.join(self.merges, f"n={number}")))
        return len(pending)

    def compact(self) -> None:
        """Fold every merge so far into a new snapshot."""
        number = max(self._committed(self.merges, "n="), default=0)
        if number > max(self._committed(self.snapshots, "v="), default=0):
            self.current().write.mode("overwrite").parquet(
                os.path.join(self.snapshots, f"v={number}"))


def latest_orders_per_day(rows: DataFrame) -> DataFrame:
    """Newest revision per order within each batch day."""
    return latest_per_key(rows, [_DAY, "salesorderid"], [F.col("revisionnumber").desc()])


def merge_header_batches(header: DataFrame, root: str, max_batches: int | None = None
                         ) -> DataFrame:
    """Merge pending batches into the table at `root` and return its current state."""
    table = OrderStateTable(header.sparkSession, root)
    table.merge(header, max_batches)
    return table.current()


def merge_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the order-header batches into the current-state orders table."""
    header = Sources(spark, base_dir)["salesorderheader"]
    root = dataset_root(spark, base_dir, "merge_order_headers")
    return merge_header_batches(header, root)
