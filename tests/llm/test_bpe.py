"""Encoding by fragments against the tokenizer itself. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from starforge.llm import bpe

PIECES = ["'", "s", "t", "re", "ll", "'re", " ", "  ", "\n", "\t", " ", "　", " ", "\x85",
          "a", "Z", "é", "é", "中", "文", "1", "23", "!", "..", "%)", "&*", "#$", "<|endoftext|>", "<|", "|>", "≠",
          "😀", "\x1f", "\x00", "½", "ΑΣ", " ", "�", " the", " Wort", "İ"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]


def made_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("limit", [300_000, 3])
def test_fragments_give_the_ids_of_the_whole_text(limit, monkeypatch):
    monkeypatch.setattr(bpe.FragmentEncoder, "limit", limit)
    for path, make in zip(paths(), (bpe.byte_level_encoder, bpe.word_encoder)):
        make.cache_clear()
        encoder, tokenizer = make(path), bpe.load_tokenizer(path)
        for text in made_texts(8000):
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        make.cache_clear()


def test_words_with_marks_are_encoded_once():
    for path, make in zip(paths(), (bpe.byte_level_encoder, bpe.word_encoder)):
        make.cache_clear()
        encoder = make(path)
        for marks in (b",", b"%)"):
            ids = encoder[b"word" + marks]
            assert encoder.get(b"word" + marks) == ids == encoder[b"word"] + encoder[marks]
        make.cache_clear()


def test_documents_make_the_round_trip(spark):
    path = paths()[0]
    texts = [*made_texts(300), None, "", "word " * 100_000, "same", "same"]
    docs = spark.createDataFrame([(n % 250, text, "x") for n, text in enumerate(texts)],
                                 "doc_id long, text string, bits string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert sorted(r["decoded"] for r in rows) == sorted(text or "" for text in texts)
    assert all(r["decoded"] == (r["text"] or "") and r["bits"] == "x" for r in rows)
    assert bpe.decode_documents(bpe.encode_documents(docs.limit(0), path), path).count() == 0


def test_decoding_equals_the_tokenizer_for_any_ids(spark):
    path, rng = paths()[0], random.Random(6)
    made = [[rng.randrange(50_257) for _ in range(rng.randint(0, 9))] for _ in range(200)]
    rows = [(n, bytearray(np.array(ids, "<u4").tobytes())) for n, ids in enumerate(made)]
    found = bpe.decode_documents(spark.createDataFrame(rows, "n int, ids binary"), path).collect()
    decode = bpe.load_tokenizer(path).decode
    assert {r["n"]: r["decoded"] for r in found} == {
        n: decode(ids, skip_special_tokens=False) for n, ids in enumerate(made)}
