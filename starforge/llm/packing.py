"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so documents and gaps of equal size
are interchangeable. They are sorted by size; sweeps from the longest documents down give
each size class the smallest gaps that still hold it, the i-th document taking the i-th gap,
then update these gaps and repeat. A sweep moves whole classes at once: its input is one
count per length, however large the corpus, and the documents find their place by joining
their rank within their length to the resulting plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.bpe import word_encoder
from starforge.llm.common import ROW, read_table, store

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first long, last long, sequence long, offset long"
RANK_ROWS = 500_000


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
               end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token pieces of each document: its ids and `end_id`, cut every `capacity` ids.

    A null text is empty and gives one piece of one id. With `keep_ids` the ids themselves
    are returned too.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id = None if doc_id is None else int(doc_id)
                ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype("int32")) if keep_ids else row)
                if len(rows) >= (1_000 if keep_ids else 10_000):
                    yield frame(rows)
                    rows = []
            if rows:
                yield frame(rows)

    def frame(rows: list) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out

    schema = PIECES + (", ids array<int>" if keep_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    # Ids travel as text so that a missing one does not turn its batch into floats.
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(encode, schema))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Places for `counts[length]` pieces per length, longest first, by best fit.

    Returns (length, first rank, last rank, sequence of the first rank, offset); the
    sequences of one entry follow each other. Gaps of one size are kept as ranges.
    """
    plan, gaps, opened = [], [], 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, sequence, size = gaps.pop(at)
            else:
                # New sequences take as many pieces of this length each as fit.
                gap, sequence = capacity, opened
                size = -(-left // (capacity // length))
                opened += size
            used = min(size, left)
            plan.append((length, rank, rank + used - 1, sequence, capacity - gap))
            if used < size:
                insort(gaps, (gap, sequence + used, size - used))
            if gap > length:
                insort(gaps, (gap - length, sequence, used))
            rank, left = rank + used, left - used
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored `pieces`; sequences have no holes.

    Ranks are counted within slices of a length, so one frequent length is shared out.
    """
    spark = pieces.sparkSession
    slices = max(1, pieces.count() // RANK_ROWS) * 4
    sliced = pieces.withColumn("__slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                                 F.lit(slices)))
    sizes = store(sliced.groupBy("length", "__slice").agg(F.count("*").alias("n")), "sizes")
    counts = {r["length"]: r["n"] for r in
              sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = sizes.select("length", "__slice",
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__base"))
    within = Window.partitionBy("length", "__slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (sliced.withColumn("__rank", F.row_number().over(within) - 1)
              .join(bases, ["length", "__slice"])
              .withColumn("__rank", F.col("__rank") + F.col("__base")))
    # The plan has a few thousand rows at most: it depends on `capacity` alone.
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    inside = ((ranked["length"] == plan["length"])
              & ranked["__rank"].between(plan["first"], plan["last"]))
    return ranked.join(F.broadcast(plan), inside).select(
        *[ranked[c] for c in pieces.columns],
        (plan["sequence"] + ranked["__rank"] - plan["first"]).alias("sequence_id"),
        plan["offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise `docs`, cut what is longer than a sequence and pack all pieces.

    Each piece comes with its token ids and its place in the sequences.
    """
    pieces = store(cut_pieces(docs, tokenizer_path, capacity, keep_ids=True)
                   .withColumn(ROW, F.monotonically_increasing_id()), "pieces")
    # Pieces are ranked without their ids, which join the places afterwards.
    places = pack(pieces.drop("ids"), capacity)
    return places.join(pieces.select(ROW, "ids"), ROW).drop(ROW)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and checksums of all documents packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), path).drop("ids")
