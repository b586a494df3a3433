"""An exactly-once upsert sink for Structured Streaming, on plain Parquet.

Each micro-batch is reduced to its newest row per key and written to its own folder,
`batch=<id>`, replacing that folder if the batch is re-run after a failure; Spark re-runs
a batch with the same id and the same rows, so replays are idempotent. The current table
is the newest row per key over the latest snapshot and the batches after it. Every
`compact_every` batches the sink writes a new snapshot, `snapshot=<id>`, so reads touch
one snapshot plus a bounded number of batch folders however long the stream runs.
A snapshot counts only once its `_SUCCESS` marker exists, so a crash while writing one
leaves the previous state readable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from starforge.operators.versions import latest_per_key
from starforge.sources.sinks import list_names, path_exists


class UpsertLog:
    """Rows keyed by `keys`; a row replaces another when it is first in `newest_first`."""

    def __init__(self, path: str, keys: list[str], newest_first: list[Column],
                 compact_every: int = 20):
        self.path = path
        self.keys = keys
        self.newest_first = newest_first
        self.compact_every = compact_every

    def _ids(self, spark: SparkSession, prefix: str) -> list[int]:
        found = []
        for name in list_names(spark, self.path):
            if name.startswith(prefix):
                if prefix == "batch=" or path_exists(
                        spark, os.path.join(self.path, name, "_SUCCESS")):
                    found.append(int(name[len(prefix):]))
        return sorted(found)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: store the batch's newest row per key, idempotently."""
        newest = latest_per_key(batch, self.keys, self.newest_first)
        newest.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            self.current(spark, upto=batch_id).write.mode("overwrite").parquet(
                os.path.join(self.path, f"snapshot={batch_id}"))

    def current(self, spark: SparkSession, schema=None, upto: int | None = None) -> DataFrame:
        """The newest row per key (optionally over batches up to `upto` only)."""
        snapshots = [s for s in self._ids(spark, "snapshot=") if upto is None or s <= upto]
        base = snapshots[-1] if snapshots else -1
        batches = [b for b in self._ids(spark, "batch=")
                   if b > base and (upto is None or b <= upto)]
        paths = [os.path.join(self.path, f"batch={b}") for b in batches]
        if base >= 0:
            paths.insert(0, os.path.join(self.path, f"snapshot={base}"))
        if not paths:
            if schema is None:
                raise ValueError(f"no batches stored under {self.path}")
            return spark.createDataFrame([], schema)
        stored = spark.read.parquet(*paths)
        return latest_per_key(stored, self.keys, self.newest_first)
