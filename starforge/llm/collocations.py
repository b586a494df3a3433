"""Phrases whose words stand together more often than chance would have it.

Phrases of two and three words are scored against the frequency of their parts. Counting every
n-gram of a large corpus at once would need memory for billions of rare ones, so there are two
passes. The first deals n-gram hashes to partitions; each keeps a Misra-Gries summary, whose
capacity exceeds the partition's mass divided by the threshold, so that every frequent n-gram
survives. The second counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read_table, store
from starforge.session import ship_package

MIN_COUNT = 10
ABSORB_PERCENT = 50
PHRASES = 2000
LONGEST = 3
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLOCK_BYTES = 4_000_000
COUNTERS = 1_000_000
COUNTS = "hash long, n long"
FREQUENT = "lang string, size int, phrase string, n long"
MAX_FILTER_BITS = 28

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(BREAKS)] = 2
_LETTERS = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 2 ** 64)
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, inverse))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Block:
    """The words of some texts of one language: A-Z lower-cased, cut at blanks and marks.

    `hashes[size]` and `firsts[size]` hold the hash and the first word of every run of `size`
    words without a mark between them.
    """

    def __init__(self, lang: str, texts: list[bytes]):
        self.data = b"\n".join(texts).lower()
        data = np.frombuffer(self.data, np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        forward, back = _powers(1 << max(16, len(data).bit_length()))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[data] * forward[:len(data)])))
        words = _mix((sums[self.ends] - sums[self.starts]) * back[self.starts])
        piece = np.cumsum(kind == 2)[self.starts]
        seed = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))
        self.hashes, self.firsts = {}, {}
        mixed = words ^ seed
        for size in range(1, LONGEST + 1):
            if size > 1:
                mixed = mixed[:-1] * np.uint64(_BASE) + words[size - 1:]
            together = piece[:len(mixed)] == piece[size - 1:]
            self.firsts[size] = np.flatnonzero(together)
            self.hashes[size] = _mix(mixed[together] + np.uint64(size))

    def phrase(self, first: int, size: int) -> bytes:
        return b" ".join([self.data[i:j] for i, j in zip(
            self.starts[first:first + size].tolist(), self.ends[first:first + size].tolist())])


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about BLOCK_BYTES, cut at marks so that no phrase is parted."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        end = max(text.rfind(bytes([mark]), start, start + BLOCK_BYTES) for mark in BREAKS)
        if end <= start:
            later = [at for mark in BREAKS
                     if (at := text.find(bytes([mark]), start + BLOCK_BYTES)) >= 0]
            end = min(later, default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The texts of each language, gathered into blocks of at least BLOCK_BYTES."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for part in _parts(text.encode()):
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= BLOCK_BYTES or sum(sizes.values()) >= 4 * BLOCK_BYTES:
                    largest = max(sizes, key=sizes.get)
                    sizes.pop(largest)
                    yield largest, Block(largest, waiting.pop(largest))
    for lang, texts in waiting.items():
        yield lang, Block(lang, texts)


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all n-grams with their number in each block."""
    for _, block in _blocks(batches):
        hashes, counts = np.unique(np.concatenate(list(block.hashes.values())),
                                   return_counts=True)
        yield pa.record_batch([hashes.view(np.int64), counts.astype(np.int64)], ["hash", "n"])


class FrequentItems:
    """Misra-Gries summary of weighted items, never losing one with `threshold` or more.

    When more than `capacity` items are held, the same amount is taken from all counts and what
    reaches zero goes. `taken` sums these amounts: no count is too low by more. It stays below
    the threshold, as it does by itself while the capacity exceeds the mass divided by the
    threshold; should the mass be larger, the capacity doubles instead.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.taken = threshold, capacity, 0
        self.items, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        items, counts = np.concatenate((self.items, items)), np.concatenate((self.counts, counts))
        order = np.argsort(items, kind="stable")
        items, counts = items[order], counts[order]
        first = np.flatnonzero(np.diff(items, prepend=~items[:1]))
        self.items, self.counts = items[first], np.add.reduceat(counts, first)
        while len(self.items) > self.capacity:
            at = len(self.items) - self.capacity - 1
            amount = int(np.partition(self.counts, at)[at])
            if self.taken + amount >= self.threshold:
                self.capacity *= 2
                continue
            self.taken += amount
            kept = self.counts > amount
            self.items, self.counts = self.items[kept], self.counts[kept] - amount

    def survivors(self) -> np.ndarray:
        return self.items[self.counts + self.taken >= self.threshold]


def frequent_hashes(counts: DataFrame, partitions: int, threshold: int) -> DataFrame:
    """Hashes that may occur `threshold` times: all that do, and few others."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, items, held = FrequentItems(threshold, COUNTERS), [], 0
        for batch in batches:
            items.append((batch.column("hash").to_numpy(), batch.column("n").to_numpy()))
            held += len(batch)
            if held >= COUNTERS // 2:
                summary.add(*map(np.concatenate, zip(*items)))
                items, held = [], 0
        if items:
            summary.add(*map(np.concatenate, zip(*items)))
        yield pa.record_batch([summary.survivors()], ["hash"])

    return counts.repartition(partitions, "hash").mapInArrow(summarise, "hash long")


def _filter_bits(hashes: DataFrame) -> tuple[int, bytes]:
    """One bit per leading bits of a hash, set where a hash of the table falls.

    Its size follows the table up to 2**28 bits, 32 MB. Beyond that it lets more through, which
    costs time but changes no result, as the counts that follow are exact.
    """
    width = min(MAX_FILTER_BITS, max(20, (16 * hashes.count()).bit_length()))

    def fill(key: tuple, rows) -> Iterator:
        import pandas as pd

        bits = np.zeros(1 << 20, bool)
        for frame in rows:
            bits[frame["bit"].to_numpy()] = True
        yield pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    bit = F.shiftrightunsigned("hash", 64 - width)
    parts = (hashes.select(F.shiftright(bit, 20).alias("part"), (bit % (1 << 20)).alias("bit"))
             .groupBy("part").applyInPandas(_typed(fill), "part long, bits binary").collect())
    found = {row["part"]: bytes(row["bits"]) for row in parts}
    return width, b"".join(found.get(n, bytes(1 << 17)) for n in range(1 << (width - 20)))


def _typed(fill):
    """`fill` with the annotations that tell Spark to pass each group in batches."""
    import pandas as pd

    fill.__annotations__ = {"key": tuple, "rows": Iterator[pd.DataFrame],
                            "return": Iterator[pd.DataFrame]}
    return fill


def count_frequent(texts: DataFrame, hashes: DataFrame, threshold: int) -> DataFrame:
    """Exact number of every n-gram of one to three words found `threshold` times or more.

    A row of size 0 holds the number of all words of its language.
    """
    width, bits = _filter_bits(hashes)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, np.uint8)
        for lang, block in _blocks(batches):
            yield rows(lang, 0, [b""], np.array([len(block.starts)]))
            for size, hashes in block.hashes.items():
                bit = (hashes >> np.uint64(64 - width)).astype(np.int64)
                kept = np.flatnonzero(table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                _, at, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                firsts = block.firsts[size][kept[at]].tolist()
                yield rows(lang, size, [block.phrase(first, size) for first in firsts], counts)

    def rows(lang: str, size: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        length = len(phrases)
        return pa.record_batch(
            [pa.repeat(lang, length), np.full(length, size, np.int32),
             pa.array(phrases, pa.string()), counts.astype(np.int64)],
            ["lang", "size", "phrase", "n"])

    return (texts.mapInArrow(count, FREQUENT).groupBy("lang", "size", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= threshold)))


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, best: int = PHRASES) -> DataFrame:
    """The `best` phrases of each language with their counts and score.

    A phrase found `a` times is cut after its first or second word into parts found `l` and `r`
    times; the cut with the lowest 1,000,000 * a * a / (l * r), rounded down, gives its score. A
    phrase that stands within a longer one at least half as frequent is left out. Texts
    without language count as `und`, null texts as empty, and repeated rows count each time.
    Equal scores are ordered by `a`, then by the phrase's bytes.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # About half as many n-grams as bytes: each partition's share stays below its counters.
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    partitions = 1 + size // (2 * min_count * COUNTERS)
    hashes = store(frequent_hashes(texts.mapInArrow(_count_hashes, COUNTS), partitions, min_count),
                   "frequent-hashes")
    counts = store(count_frequent(texts, hashes, min_count), "frequent-phrases")
    return rank_phrases(counts, best)


def rank_phrases(counts: DataFrame, best: int = PHRASES) -> DataFrame:
    """Score the phrases of `counts`, which holds their parts too, and keep the `best`."""
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    longer = (found.where("size = 3").select("lang", "a", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORB_PERCENT * F.col("a")))
    cuts = (kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
                        .alias("cut"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    parts = counts.where(f"size between 1 and {LONGEST - 1}")
    scored = (cuts
              .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")),
                    ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")),
                    ["lang", "rest"])
              # Counts of up to 15 digits: the products have 37 at most.
              .withColumn("score", F.expr(
                  "cast(1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) as decimal(38))"
                  " div (cast(l as decimal(15)) * cast(r as decimal(15)))"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return find_phrases(read_table(spark, base_dir, "documents"))
