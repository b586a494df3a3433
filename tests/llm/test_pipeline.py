"""The corpus pipeline from raw documents to packed sequences. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

TOXIC = ["vile", "scum", "idiots", "filth"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and toxic texts, an exact copy, a near copy, a benchmark passage and odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts = {n: " ".join(rng.choices(words, k=60)) for n in range(1, 301)}
    for n in range(201, 301):
        texts[n] = " ".join(rng.choices(words, k=20) + rng.choices(TOXIC, k=20))
    item = " ".join(rng.choices(words, k=30))
    texts |= {401: texts[1].upper(), 402: texts[2] + " end", 403: f"{texts[3][:200]} {item}",
              404: None, 405: "", 406: " ".join(rng.choices(words, k=20_000))}
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ([(n, text, "xx", 88) for n, text in texts.items()],
                      "doc_id long, text string, lang string, __row int"),
        "labels": ([(n, int(n > 200)) for n in range(1, 301)], "doc_id long, toxic int"),
        "benchmark": ([("item", item), ("none", None)], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_stage_removes_its_documents_and_packing_keeps_the_rest(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, folder), name)
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    clean = set(range(1, 201))
    assert len(ids["toxicity"] & clean) >= 190
    assert len(ids["toxicity"] & set(range(201, 301))) <= 10
    # Of equal texts the largest id stays, of near copies the smallest.
    if {1, 401} <= ids["toxicity"]:
        assert 1 not in ids["exact_dedup"] and 401 in ids["exact_dedup"]
    if {2, 402} <= ids["exact_dedup"]:
        assert 402 not in ids["near_dedup"] and 2 in ids["near_dedup"]
    assert 403 not in ids["decontamination"]
    assert ids["near_dedup"] - ids["decontamination"] <= {403}
    assert ids["packing"] == ids["decontamination"]
    places = sorted((r.sequence_id, r.offset, r.length) for r in docs.collect())
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
