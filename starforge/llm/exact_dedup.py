"""Exact deduplication as a stateful stream over text digests.

Every text is reduced to the SHA-256 of its normalised form (A-Z lower-cased). A stream
keeps state per digest, in Parquet files of the shared folder and without expiry: the number
of copies, the largest document id and the row where that text is found. Each micro-batch
adds its own part of the state, and parts are merged when they are read. Copies are combined
before the shuffle, so a text that makes up a third of the corpus reaches its state as one
row per input task. Rows that hit a known digest are then compared with the retained text
byte by byte; should two different texts ever share a digest, they are grouped by the text
itself.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import ROW, land, new_folder, own_columns, read_table, store


def normalised(text: Column) -> Column:
    """The compared form of a text: null is empty, A-Z become a-z, all else stays."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                       string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def update_copies(arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Feed the stored table `arrivals` (doc_id, __row, digest) to the stream.

    Returns digest, keep (doc_id and __row of the retained row) and copies, over all that ever
    arrived. Calling it again with the same `state_dir` and folder takes in only files that
    arrived since. A micro-batch that is repeated after a failure replaces its own part.
    """
    spark = arrivals.sparkSession
    source = arrivals.inputFiles()[0].rsplit("/", 1)[0]
    parts = f"{state_dir}/parts"

    def add_part(batch: DataFrame, number: int) -> None:
        (batch.groupBy("digest")
         .agg(F.max(F.struct("doc_id", ROW)).alias("keep"), F.count("*").alias("copies"))
         .write.mode("overwrite").parquet(f"{parts}/batch={number}"))

    (spark.readStream.schema(arrivals.schema).parquet(source)
     .writeStream.trigger(availableNow=True).option("checkpointLocation", f"{state_dir}/stream")
     .foreachBatch(add_part).start().awaitTermination())
    return (spark.read.parquet(parts).groupBy("digest")
            .agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies")))


def find_copies(landed: DataFrame, digest=text_digest) -> DataFrame:
    """One row per row of `landed`: __row, doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays; rows without an id come last, and
    of rows that repeat an id exactly one stays. Null texts equal the empty text.
    """
    spark = landed.sparkSession
    arrivals = store(landed.select("doc_id", ROW, digest(F.col("text")).alias("digest")),
                     "digests")
    if arrivals.isEmpty():
        groups = arrivals.select("digest", F.struct("doc_id", ROW).alias("keep"),
                                 F.lit(1).cast("long").alias("copies"))
    else:
        groups = store(update_copies(arrivals, new_folder(spark, "copies")), "groups")
    found = arrivals.join(groups, "digest")
    hits = store(found.where("copies > 1")
                 .select(ROW, F.col(f"keep.{ROW}").alias("keep_row"), "digest"), "hits")
    texts = landed.select(ROW, normalised(F.col("text")).alias("body"))
    retained = (texts.join(hits.where(F.col(ROW) == F.col("keep_row")).select(ROW), ROW)
                .select(F.col(ROW).alias("keep_row"), F.col("body").alias("kept_body")))
    clashes = store(texts.join(hits, ROW).join(retained, "keep_row")
                    .where(F.col("body") != F.col("kept_body")).select("digest").distinct(),
                    "clashes")
    columns = [ROW, "doc_id", F.col("keep.doc_id").alias("keep_id"),
               F.col("copies").alias("group_size"),
               (F.col(f"keep.{ROW}") == F.col(ROW)).alias("kept")]
    if clashes.isEmpty():
        result = found.select(*columns, "digest")
    else:
        clashing = arrivals.join(clashes, "digest").join(texts, ROW)
        by_text = clashing.groupBy("body").agg(F.max(F.struct("doc_id", ROW)).alias("keep"),
                                               F.count("*").alias("copies"))
        result = (found.join(clashes, "digest", "left_anti").select(*columns, "digest")
                  .unionByName(clashing.join(by_text, "body").select(*columns, "digest")))
    return result.withColumnRenamed("digest", "text_sha256")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_copies(land(docs)).select("doc_id", "keep_id", "group_size", "kept",
                                          "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without repeated texts, with its own columns."""
    landed = land(docs)
    kept = store(find_copies(landed).where("kept").select(ROW), "kept")
    return landed.join(kept, ROW, "left_semi").select(*own_columns(docs))
