"""Shared pieces of the text jobs: stored tables, whole-text words and word shingles."""

from __future__ import annotations

import uuid
from hashlib import blake2b
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import apply_defaults, checkpoint_dir, ship_package

ROW = "__row"
SHINGLE_WORDS = 5


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table `name` of the input folder."""
    apply_defaults(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and return the stored copy.

    Later steps read the files, so a lost executor never causes earlier steps to run again.
    For the same reason the shuffle files behind `df` are dropped as soon as it is written.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = new_folder(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that `store` wrote in this run and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _landed_names(docs: DataFrame) -> dict[str, str]:
    """The name of each column of `docs` once landed; one called `__row` gets a free name."""
    free = ROW
    while free in map(str.lower, docs.columns):
        free += "_"
    return {name: free if name.lower() == ROW else name for name in docs.columns}


def land(docs: DataFrame) -> DataFrame:
    """Store `docs` with a row number in `__row`, which tells repeated ids apart."""
    return store(docs.withColumnsRenamed(_landed_names(docs))
                 .withColumn(ROW, F.monotonically_increasing_id()), "documents")


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, to be selected from its landed copy."""
    return [F.col(f"`{landed}`").alias(name) for name, landed in _landed_names(docs).items()]


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    limit = 150_000

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(self) < self.limit:
            self[word] = value
        return value


_WORDS = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words: A-Z lower-cased, cut at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit hash per run of `size` words; a shorter text is a single shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))
