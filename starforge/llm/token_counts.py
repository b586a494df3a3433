"""Token counts through a cache of text digests.

Texts are joined by digest and tokenizer version to counts stored earlier. Only distinct
texts without a stored count are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.bpe import byte_level_encoder
from starforge.llm.common import new_folder, read_table, store
from starforge.sources.sinks import path_exists

CACHE = "digest binary, version string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file: another file never uses the same counts."""
    with open(path, "rb") as file:
        return sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of `docs`.

    A null text is empty: no bytes and no tokens. Repeated rows each keep their count, and long
    texts are counted whole. `tokenizer_path` names a byte-level vocabulary.
    The tokenizer sees exactly the stored text, so the digest is taken of its UTF-8 bytes.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    # `place` finds a row again without sending its text through a shuffle.
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("place"))
    rows = store(texts.select("doc_id", "place", F.unhex(F.sha2(F.col("text").cast("binary"), 256))
                              .alias("digest"), F.octet_length("text").cast("long")
                              .alias("n_bytes")), "text-digests")
    distinct = rows.groupBy("digest").agg(F.min("place").alias("place"))
    if path_exists(spark, cache_path):
        known = spark.read.schema(CACHE).parquet(cache_path).where(F.col("version") == version)
        distinct = distinct.join(known, "digest", "left_anti")
    misses = store(distinct.select("place"), "misses")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({
                "digest": [sha256(t.encode()).digest() for t in batch["text"]],
                "version": version,
                "n_tokens": [len(encoder.encode(t)) // 4 for t in batch["text"]]})

    (texts.join(misses, "place", "left_semi").select("text").mapInPandas(encode, CACHE)
     .dropDuplicates(["digest"]).write.mode("append").parquet(cache_path))
    counts = (spark.read.schema(CACHE).parquet(cache_path).where(F.col("version") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents")
    return (count_tokens(docs, path, new_folder(spark, "token-cache"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))
