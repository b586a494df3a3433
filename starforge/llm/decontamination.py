"""Finding benchmark items in documents by SimHash over item-sized windows.

A window can only reach the wanted similarity with an item if they share a word shingle, so
fingerprints are taken of all windows around such places, in the size of the item. A
multi-index looks them up: fingerprints are cut into one block more than the radius, and two
fingerprints within the radius then agree on at least one whole block. What it returns
within the radius is compared by exact weighted-shingle similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import (ROW, SHINGLE_WORDS, land, own_columns, read_table,
                                  shingle_hashes, store, word_hashes)

BITS = 64
RADIUS = 24
SIMILARITY = 0.75
ITEMS_PER_BLOCK = 20_000
MATCHES = f"{ROW} long, item_id string, start_word long, similarity double"


def _signs(shingles: np.ndarray) -> np.ndarray:
    bits = (shingles[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    return bits.astype(np.int32) * 2 - 1


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """One row of RADIUS + 1 block values per fingerprint (rows of bits)."""
    blocks = np.array_split(np.arange(BITS), RADIUS + 1)
    return np.stack([fingerprints[:, b] @ (1 << np.arange(len(b))) for b in blocks], axis=1)


class ItemIndex:
    """Fingerprints, block tables and shingle weights of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.items = []
        for item_id, text in items:
            words = word_hashes(text)
            if len(words):
                self.items.append((item_id, len(words), shingle_hashes(words)))
        self.by_size = defaultdict(list)
        for number, (_, size, _) in enumerate(self.items):
            self.by_size[size].append(number)
        self.prints = np.array([_signs(s).sum(axis=0) > 0 for _, _, s in self.items],
                               bool).reshape(-1, BITS)
        self.keys = _block_keys(self.prints)
        self.weights = [Counter(s.tolist()) for _, _, s in self.items]
        # Per shingle length: its known shingles, and the item sizes each occurs in.
        self.known = {}
        sizes = defaultdict(lambda: defaultdict(set))
        for _, size, shingles in self.items:
            for shingle in shingles.tolist():
                sizes[min(size, SHINGLE_WORDS)][shingle].add(size)
        for length, found in sizes.items():
            self.known[length] = (np.array(sorted(found), np.uint64), dict(found))

    def search(self, words: np.ndarray) -> Iterator[tuple[str, int, float]]:
        """(item, first word, similarity) of the best window for each item in a text."""
        best = {}
        for length, (known, sizes) in self.known.items():
            if len(words) < length:
                continue
            shingles = shingle_hashes(words, length)
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = defaultdict(list)
            for place in np.flatnonzero(known[at] == shingles):
                for size in sizes[int(shingles[place])]:
                    hits[size].append(place)
            for size, places in hits.items():
                span = size - length + 1
                starts = np.unique(np.add.outer(places, -np.arange(span)))
                for chunk in np.array_split(starts, len(starts) // 4096 + 1):
                    self._compare(shingles, chunk, span, size, best)
        for number, (similarity, start) in best.items():
            yield self.items[number][0], max(-start, 0), similarity

    def _compare(self, shingles, starts, span, size, best) -> None:
        # Windows reach over the ends of the text and are cut there.
        left, right = np.maximum(starts, 0), np.minimum(starts + span, len(shingles))
        used = np.unique(np.concatenate([np.arange(a, b) for a, b in zip(left, right)]))
        sums = np.vstack([np.zeros((1, BITS), np.int32), np.cumsum(_signs(shingles[used]), axis=0)])
        low, high = np.searchsorted(used, left), np.searchsorted(used, right)
        prints = (sums[high] - sums[low]) > 0
        keys = _block_keys(prints)
        for number in self.by_size[size]:
            near = np.flatnonzero((keys == self.keys[number]).any(axis=1))
            distance = (prints[near] != self.prints[number]).sum(axis=1)
            wanted = self.weights[number]
            for window in near[distance <= RADIUS]:
                found = Counter(shingles[left[window]:right[window]].tolist())
                shared = (found & wanted).total()
                similarity = shared / (found.total() + wanted.total() - shared)
                if similarity >= SIMILARITY:
                    match = (similarity, -int(left[window]))
                    best[number] = max(best.get(number, match), match)


def find_items(landed: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of `landed` that hold a benchmark item: __row, item_id, start_word, similarity.

    The documents are passed once per block of items, so an index never outgrows its block.
    The matches of a block are stored before the next index is built.
    Empty texts, null texts and items without words match nothing.
    """
    spark = landed.sparkSession
    blocks = benchmark.count() // ITEMS_PER_BLOCK + 1
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    found = spark.createDataFrame([], MATCHES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()]))
        matches = landed.select(ROW, "text").mapInPandas(_search(index), MATCHES)
        found = found.unionByName(store(matches, "matches"))
        index.destroy()
    return found


def _search(index):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row, *match) for row, text in zip(batch[ROW], batch["text"])
                    for match in index.value.search(word_hashes(text))]
            yield pd.DataFrame(rows, columns=[ROW, "item_id", "start_word", "similarity"])
    return run


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    docs = land(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    found = find_items(docs, read_table(spark, base_dir, "benchmark"))
    return docs.select(ROW, "doc_id").join(found, ROW).drop(ROW)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that hold a benchmark item, with its own columns."""
    landed = land(docs)
    found = find_items(landed, benchmark).select(ROW)
    return landed.join(found, ROW, "left_anti").select(*own_columns(docs))
