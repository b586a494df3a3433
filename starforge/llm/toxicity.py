"""Toxicity scores from a convolutional text classifier trained in numpy.

Words are hashed into an embedding table. Filters over one, two and three neighbouring words
slide over the whole text, the strongest response of each is kept, and a logistic layer
turns these into a score. Embeddings start from how much oftener a word occurs in toxic
than in clean training texts. Languages get their own decision threshold; the language of a
text is judged by its words, and every score is shifted so that 0.5 is the threshold. The
classifier learns from a bounded sample, the thresholds from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import _WORDS, read_table
from starforge.session import ship_package

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
SAMPLE_PER_CLASS = 3000
MIN_TEXTS = 4
EPOCHS = 8
LANGUAGE_TEXTS = 20
_LETTERS_ONLY = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def word_buckets(text: str | None) -> np.ndarray:
    """Embedding rows of a text's words, ending in padding so that no text is too short."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_LETTERS_ONLY).split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return np.concatenate([buckets, np.zeros(max(WIDTHS), np.int64)])


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    constant: float
    languages: np.ndarray
    thresholds: np.ndarray

    def prepare(self) -> None:
        """Multiply embeddings and filters once, so that scoring only looks up and adds."""
        self.tables = [[(self.embedding @ part).astype(np.float32) for part in kernel]
                       for kernel in self.kernels]

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """Largest response of every filter, computed in blocks of words."""
        best = np.full((len(WIDTHS), FILTERS), -np.inf)
        reach = max(WIDTHS) - 1
        for start in range(0, len(buckets) - reach, 50_000):
            block = buckets[start:start + 50_000 + reach]
            for w, tables in enumerate(self.tables):
                count = len(block) - len(tables) + 1
                sums = sum(table[block[i:i + count]] for i, table in enumerate(tables))
                best[w] = np.maximum(best[w], sums.max(axis=0))
        return np.maximum(best + self.biases, 0).ravel()

    def logit(self, buckets: np.ndarray) -> float:
        return float(self.responses(buckets) @ self.output + self.constant)

    def language(self, buckets: np.ndarray) -> int:
        return int(self.languages[buckets].sum(axis=0).argmax())

    def score(self, text: str | None) -> float:
        buckets = word_buckets(text)
        shifted = self.logit(buckets) - self.thresholds[self.language(buckets)]
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))


def _word_odds(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(texts, toxic):
        counts[int(label), np.unique(buckets)] += 1
    totals = np.bincount(toxic.astype(int), minlength=2)[:, None]
    rates = np.log((counts + 0.5) / (totals + 1))
    odds = np.where(counts.sum(axis=0) >= MIN_TEXTS, rates[1] - rates[0], 0)
    odds[0] = 0
    return odds


def _word_languages(texts: list[np.ndarray], langs: list) -> np.ndarray:
    names = sorted({lang for lang in langs if lang is not None}) or [None]
    counts = np.full((BUCKETS, len(names)), 0.1)
    for buckets, lang in zip(texts, langs):
        if lang in names:
            np.add.at(counts[:, names.index(lang)], buckets, 1)
    table = np.log(counts / counts.sum(axis=0))
    table[0] = 0
    return table.astype(np.float32)


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut between two neighbouring logits that leaves the fewest errors.

    `logits` are distinct and rise; `toxic` and `clean` count the texts at each.
    """
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
        [[clean.sum()], clean.sum() - np.cumsum(clean)])
    edges = np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]])
    cuts = np.flatnonzero(errors == errors.min())
    widest = cuts[np.argmax(np.diff(edges)[cuts])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def fit(texts: list[np.ndarray], toxic: np.ndarray, langs: list, seed: int = 7) -> ToxicityModel:
    """Train the classifier on bucketed texts with labels 0 and 1."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.01, (BUCKETS, SIZE))
    embedding[:, 0] = _word_odds(texts, toxic) / 2
    embedding[0] = 0
    kernels = [rng.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS]
    for kernel in kernels:
        kernel[:, 0, :] += 0.5 / len(kernel)
    biases = np.zeros((len(WIDTHS), FILTERS))
    output = np.full((len(WIDTHS), FILTERS), 0.1)
    constant = -1.0
    weight = np.where(toxic == 1, (toxic == 0).sum(), (toxic == 1).sum()) / max(len(toxic), 1) * 2
    for epoch in range(EPOCHS):
        rate = 0.05 / (1 + epoch)
        for n in rng.permutation(len(texts)):
            buckets = texts[n]
            vectors = embedding[buckets]
            tops, values = [], np.empty_like(biases)
            for w, kernel in enumerate(kernels):
                count = len(buckets) - len(kernel) + 1
                sums = sum(vectors[i:i + count] @ part for i, part in enumerate(kernel))
                tops.append(sums.argmax(axis=0))
                values[w] = sums.max(axis=0) + biases[w]
            active = np.maximum(values, 0)
            logit = np.clip((active * output).sum() + constant, -30, 30)
            error = rate * weight[n] * (1 / (1 + np.exp(-logit)) - toxic[n])
            back = error * output * (values > 0)
            output -= error * active + rate * 1e-4 * output
            constant -= error
            biases -= back
            for w, kernel in enumerate(kernels):
                for i in range(len(kernel)):
                    rows = buckets[tops[w] + i]
                    used = embedding[rows]
                    np.add.at(embedding, rows, -back[w][:, None] * kernel[i].T)
                    kernel[i] -= back[w] * used.T
            embedding[0] = 0
    model = ToxicityModel(embedding, kernels, biases, output.ravel(), constant,
                          _word_languages(texts, langs), np.zeros(0))
    model.prepare()
    return model


def set_thresholds(model: ToxicityModel, counts: pd.DataFrame) -> None:
    """Choose the thresholds from `counts`: language, logit, toxic and clean texts."""
    def best(rows: pd.DataFrame) -> float:
        sums = rows.groupby("logit")[["toxic", "clean"]].sum().sort_index()
        return _best_threshold(sums.index.to_numpy(), sums["toxic"].to_numpy(),
                               sums["clean"].to_numpy())

    model.thresholds = np.full(model.languages.shape[1], best(counts))
    for language, own in counts.groupby("language"):
        if min(own["toxic"].sum(), own["clean"].sum()) >= LANGUAGE_TEXTS:
            model.thresholds[language] = best(own)


def count_scores(docs: DataFrame, marked: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Toxic and clean texts of `marked` (doc_id, toxic) per language and hundredth of a logit.

    What reaches the driver is bounded by the number of languages. Texts are scored before the
    join, so that only numbers are moved.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            buckets = [word_buckets(t) for t in texts]
            yield pd.DataFrame({
                "language": [shared.value.language(b) for b in buckets],
                "logit": [round(min(max(shared.value.logit(b), -30), 30), 2) for b in buckets]})

    udf = F.pandas_udf(judge, "language int, logit double")
    return (docs.where(~held_out(F.col("doc_id"))).select("doc_id", udf("text").alias("found"))
            .join(marked, "doc_id").groupBy("found.language", "found.logit")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
            .toPandas())


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame,
          sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Fit a model on at most `sample_per_class` toxic and as many clean labelled texts.

    Its thresholds come from all labelled texts in their natural ratio. Held-out documents are never used. None if either class is missing.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    marked = marked.where(~held_out(F.col("doc_id")))
    chosen = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample_per_class) for label in (0, 1)]
    sample = (docs.select("doc_id", "text", "lang")
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .orderBy("doc_id", "text").toPandas())
    toxic = sample["toxic"].to_numpy(np.int64)
    if len(set(toxic)) < 2:
        return None
    model = fit([word_buckets(t) for t in sample["text"]], toxic,
                [lang if isinstance(lang, str) else None for lang in sample["lang"]])
    set_thresholds(model, count_scores(docs, marked, model))
    return model


def toxicity(model: ToxicityModel | None, spark: SparkSession):
    """A column function giving the toxicity of a text, 0 to 1; 0 without a model."""
    if model is None:
        return lambda text: F.lit(0.0)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, base_dir, "documents")
    score = toxicity(train(docs, read_table(spark, base_dir, "labels")), spark)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the texts scored 0.5 or more, with its own columns."""
    score = toxicity(train(docs, labels), docs.sparkSession)
    return docs.where(score(F.col("text")) < 0.5)
