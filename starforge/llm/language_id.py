"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often a byte followed its one, two and three
predecessors. A byte not seen after a context escapes to the next shorter one. The trees are
counted over all training texts and then frozen, so the code length of a text is an exact sum;
the language that codes it shortest wins.

The trees tell the most frequent bytes apart; all others are one symbol in them. Which of
these bytes it was is coded after the byte before it, so rare scripts keep all their letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import read_table
from starforge.llm.toxicity import held_out
from starforge.session import ship_package

ORDER = 3
SYMBOLS = 40
CONTEXTS = SYMBOLS ** (ORDER + 1)
CODES = CONTEXTS + 256 * 256
BLOCK = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")


def _codes(text: str, table: np.ndarray) -> np.ndarray:
    """Each symbol with its ORDER predecessors as one number, then the pairs of bytes.

    A pair is a byte without a symbol of its own and the byte before it.
    """
    data = np.frombuffer((" " * ORDER + text.lower()).encode("utf-8", "replace"), np.uint8)
    symbols = table[data]
    count = len(symbols) - ORDER
    codes = np.zeros(count, np.int64)
    for i in range(ORDER + 1):
        codes = codes * SYMBOLS + symbols[i:i + count]
    shared = np.flatnonzero(symbols[ORDER:] == 0) + ORDER
    pairs = data[shared - 1].astype(np.int64) * 256 + data[shared]
    return np.concatenate([codes, CONTEXTS + pairs])


def code_lengths(counts: np.ndarray, symbols: int = SYMBOLS, longest: int = ORDER) -> np.ndarray:
    """Bits of each symbol after each full context, for counts of all contexts of one language.

    A context with n occurrences and d different successors escapes with d / (n + d).
    """
    probability = np.full(symbols, 1 / symbols)
    for order in range(longest + 1):
        seen = counts.reshape(-1, symbols ** order, symbols).sum(axis=0).astype(np.float64)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(probability.reshape(-1, symbols), (symbols if order else 1, 1))
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        probability = seen / np.maximum(total + kinds, 1) + escape * shorter
    return -np.log2(probability).astype(np.float32).ravel()


class LanguageModel:
    """Frozen code lengths per language."""

    def __init__(self, languages: list[str], table: np.ndarray, bits: np.ndarray):
        self.languages, self.table, self.bits = languages, table, bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability; `und` and 0 without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return "und", 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), BLOCK):
            codes = _codes(text[start:start + BLOCK], self.table)
            total += self.bits[codes].sum(axis=0, dtype=np.float64)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -900)).sum())


def train(docs: DataFrame) -> LanguageModel:
    """Count contexts over all rows of `docs` (text, lang) with both values.

    What reaches the driver is bounded by the number of contexts, not by the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("text is not null and lang is not null").select("text", "lang")

    def count_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
                counts += np.bincount(data, minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": counts})

    frequent = (known.select("text").mapInPandas(count_bytes, "byte long, n long").groupBy("byte")
                .agg(F.sum("n").alias("n")).where("n > 0").orderBy(F.desc("n"), "byte")
                .limit(SYMBOLS - 1).collect())
    # The most frequent bytes are symbols of their own, all others share symbol 0.
    table = np.zeros(256, np.int64)
    for symbol, row in enumerate(frequent, 1):
        table[row["byte"]] = symbol

    def count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(CODES, np.int32))
                codes, times = np.unique(_codes(text, table), return_counts=True)
                own[codes] += times.astype(np.int32)
        for lang, own in counts.items():
            codes = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "code": codes, "n": own[codes]})

    counted = (known.mapInPandas(count_contexts, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    bits = np.zeros((CODES, len(languages)), np.float32)
    for column, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        counts = np.zeros(CODES, np.int64)
        counts[own["code"].to_numpy(np.int64)] = own["n"].to_numpy(np.int64)
        bits[:CONTEXTS, column] = code_lengths(counts[:CONTEXTS])
        bits[CONTEXTS:, column] = code_lengths(counts[CONTEXTS:], 256, 1)
    return LanguageModel(languages, table, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts],
                               columns=["lang_pred", "score"])

    udf = F.pandas_udf(predict, "lang_pred string, score double")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        udf("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    return identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
