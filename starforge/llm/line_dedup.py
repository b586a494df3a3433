"""Reversible line deduplication over cuckoo filters and exact reference tables.

An index knows which document holds which line. Its exact part is a table of references (line
key, document); its fast part is a set of cuckoo filters, one per shard of the keys and
insertion. New lines are looked up in the filters first, and only those that may be known are
joined with the references. Deleting a document takes away its references, and keys that
nothing refers to any more leave the filters, so lines come back that had been dropped as
repeats of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import ROW, land, read_table, store

MIN_CHARS = 10
SLOTS = 4
KICKS = 200
KEYS_PER_SHARD = 200_000
FILTERS = "shard int, batch int, cells binary, overflow array<long>"


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and in lower case; None if too short."""
    plain = line.strip(b" \t\n\v\f\r").lower()
    if len(plain) < MIN_CHARS or len(plain.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return blake2b(plain, digest_size=16).digest()


class CuckooFilter:
    """16-bit fingerprints in buckets of four; what finds no room is kept in full."""

    def __init__(self, cells: np.ndarray, overflow: set[int] | None = None):
        self.cells, self.overflow = cells, set() if overflow is None else overflow

    @classmethod
    def build(cls, hashes: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(hashes)) / SLOTS / 0.8))))
        made = cls(np.zeros((buckets, SLOTS), np.uint16))
        prints, first, second = made._places(hashes)
        waiting = np.arange(len(hashes))
        for places in (first, second):
            # All keys that still wait try one bucket at once; the i-th takes its i-th free cell.
            order = waiting[np.argsort(places[waiting], kind="stable")]
            wanted = places[order]
            cell = np.arange(len(order)) - np.searchsorted(wanted, wanted)
            cell += (made.cells[wanted] > 0).sum(axis=1)
            fits = cell < SLOTS
            made.cells[wanted[fits], cell[fits]] = prints[order[fits]]
            waiting = order[~fits]
        for n in waiting:
            made._push(int(hashes[n]), int(prints[n]), int(second[n]))
        return made

    def _places(self, hashes: np.ndarray):
        hashes = hashes.astype(np.int64).view(np.uint64)
        prints = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        return (np.asarray(prints, np.int64) * 0x5BD1E995 >> 7) & (len(self.cells) - 1)

    def _push(self, key: int, fingerprint: int, bucket: int) -> None:
        path = []
        for kick in range(KICKS):
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = fingerprint
                return
            slot = kick % SLOTS
            path.append((bucket, slot, fingerprint))
            fingerprint, self.cells[bucket, slot] = int(self.cells[bucket, slot]), fingerprint
            bucket ^= int(self._jump(fingerprint))
        # No room: undo the moves and keep the new key itself.
        for bucket, slot, placed in reversed(path):
            self.cells[bucket, slot], fingerprint = fingerprint, placed
        self.overflow.add(key)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        found = ((self.cells[first] == prints[:, None]).any(axis=1)
                 | (self.cells[second] == prints[:, None]).any(axis=1))
        return found | np.isin(hashes, np.fromiter(self.overflow, np.int64, len(self.overflow)))

    def remove(self, hashes: np.ndarray) -> None:
        """Take out keys that were put in earlier."""
        for key, fingerprint, *buckets in zip(hashes, *self._places(hashes)):
            if int(key) in self.overflow:
                self.overflow.remove(int(key))
                continue
            for bucket in buckets:
                held = np.flatnonzero(self.cells[bucket] == fingerprint)
                if len(held):
                    self.cells[bucket, held[0]] = 0
                    break

    def row(self, shard: int, batch: int) -> pd.DataFrame:
        return pd.DataFrame({"shard": [shard], "batch": [batch], "cells": [self.cells.tobytes()],
                             "overflow": [sorted(self.overflow)]})

    @classmethod
    def load(cls, row) -> CuckooFilter:
        cells = np.frombuffer(row.cells, np.uint16).reshape(-1, SLOTS).copy()
        return cls(cells, {int(key) for key in row.overflow})


def _line_references(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, keys = [], []
        for row, text in zip(batch[ROW], batch["text"]):
            held = {line_key(line) for line in (text or "").encode().split(b"\n")} - {None}
            keys.extend(held)
            rows.extend([row] * len(held))
        yield pd.DataFrame({ROW: np.array(rows, np.int64), "key": keys})


@dataclass
class LineIndex:
    """Stored references (key, doc_id, __row, batch) and the filters over their keys."""

    references: DataFrame
    filters: DataFrame
    shards: int
    batches: int = 1

    @staticmethod
    def _read(landed: DataFrame) -> DataFrame:
        # The document id rides along as text, so that a missing one stays missing.
        found = landed.select(ROW, "text").mapInPandas(_line_references, f"{ROW} long, key binary")
        return store(found, "lines").join(landed.select(ROW, "doc_id"), ROW)

    @classmethod
    def create(cls, landed: DataFrame) -> LineIndex:
        """Index the lines of `landed`."""
        references = store(cls._read(landed).withColumn("batch", F.lit(0)), "references")
        shards = references.count() // KEYS_PER_SHARD + 1
        keys = references.select("key").distinct()
        return cls(references, store(_build_filters(keys, shards, 0), "filters"), shards)

    def insert(self, landed: DataFrame) -> LineIndex:
        """The index with the lines of further documents; row numbers must be new."""
        lines = store(self._read(landed), "lines")
        keys = _sharded(lines.select("key").distinct(), self.shards)

        def look_up(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(keys), bool)
            for row in filters.itertuples():
                known |= CuckooFilter.load(row).contains(keys["hash"].to_numpy(np.int64))
            return pd.DataFrame({"key": keys["key"], "maybe": known})

        tested = store(keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
                       .applyInPandas(look_up, "key binary, maybe boolean"), "tested")
        known = (self.references.join(tested.where("maybe"), "key", "left_semi")
                 .groupBy("key").agg(F.min("batch").alias("batch")))
        placed = tested.join(known, "key", "left").select(
            "key", F.coalesce("batch", F.lit(self.batches)).alias("batch"))
        added = store(lines.join(placed, "key").select(*self.references.columns), "references")
        new = added.where(F.col("batch") == self.batches).select("key").distinct()
        filters = store(_build_filters(new, self.shards, self.batches), "filters")
        return LineIndex(self.references.unionByName(added), self.filters.unionByName(filters),
                         self.shards, self.batches + 1)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in `doc_ids` (doc_id)."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi")
        left = store(self.references.join(doc_ids, "doc_id", "left_anti")
                     .select(*self.references.columns), "references")
        unused = _sharded(gone.select("key", "batch").distinct().join(left, "key", "left_anti"),
                          self.shards)

        def take_out(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for row in filters.itertuples():
                held = CuckooFilter.load(row)
                held.remove(keys["hash"].to_numpy(np.int64))
                rows.append(held.row(row.shard, row.batch))
            return pd.concat(rows) if rows else filters

        filters = (self.filters.groupBy("shard", "batch").cogroup(unused.groupBy("shard", "batch"))
                   .applyInPandas(take_out, FILTERS))
        return LineIndex(left, store(filters, "filters"), self.shards, self.batches)

    def repeated(self) -> DataFrame:
        """key and first document of every line held by two documents or more."""
        return (self.references.groupBy("key")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("key", "first"))


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    hashed = keys.withColumn("hash", F.xxhash64("key"))
    return hashed.withColumn("shard", F.pmod(F.shiftright("hash", 24), F.lit(shards)).cast("int"))


def _build_filters(keys: DataFrame, shards: int, batch: int) -> DataFrame:
    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.build(group["hash"].to_numpy(np.int64))
        return made.row(group["shard"].iloc[0], batch)

    return (_sharded(keys, shards).select("shard", "hash").groupBy("shard")
            .applyInPandas(build, FILTERS))


def _rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, keys in zip(batch["text"], batch["keys"]):
            all_lines = (text or "").encode().split(b"\n")
            repeats = set() if keys is None else set(keys)
            kept = [x for x in all_lines if not repeats or line_key(x) not in repeats]
            texts.append(b"\n".join(kept).decode())
            lines.append(len(all_lines))
            dropped.append(len(all_lines) - len(kept))
        yield pd.DataFrame({ROW: batch[ROW], "text": texts, "n_lines": lines, "n_dropped": dropped,
                            "kept_sha256": [sha256(t.encode()).hexdigest() for t in texts]})


def drop_repeated_lines(landed: DataFrame, index: LineIndex) -> DataFrame:
    """__row, text without repeated lines, n_lines, n_dropped and kept_sha256 per row.

    A line stays in the document with the smallest id that holds it. Rows without an id never
    come first. A null or empty text is one empty line.
    """
    repeats = (index.references.join(index.repeated(), "key")
               .where("doc_id is null or doc_id != first")
               .groupBy(ROW).agg(F.collect_list("key").alias("keys")))
    return (landed.select(ROW, "text").join(store(repeats, "repeats"), ROW, "left")
            .mapInPandas(_rewrite, f"{ROW} long, text string, n_lines long, n_dropped long, "
                                   "kept_sha256 string"))


def lines_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and digest of every document after line deduplication.

    The documents enter the index in two insertions, as a corpus that grows would.
    """
    landed = land(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    later = F.pmod(F.xxhash64(ROW), F.lit(2)) == 1
    index = LineIndex.create(landed.where(~later)).insert(landed.where(later))
    kept = drop_repeated_lines(landed, index).drop("text")
    return landed.select(ROW, "doc_id").join(store(kept, "kept"), ROW).drop(ROW)
