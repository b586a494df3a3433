"""Phrase scores against plain counting, and the summary's promise. All texts are invented."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import collocations

UPPER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_phrases(rows, min_count, best):
    """Every n-gram of up to three words counted in a dictionary."""
    counts, words, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            part = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(part)
            for size in (1, 2, 3):
                counts[lang or "und"].update(
                    tuple(part[i:i + size]) for i in range(len(part) - size + 1))
    for lang, n in counts.items():
        listed = []
        for phrase, a in n.items():
            longer = max((n[p] for p in n if len(p) == 3 and phrase in (p[:2], p[1:])), default=0)
            if len(phrase) == 1 or a < min_count or (longer >= min_count and 2 * longer >= a):
                continue
            score, cut = min((10 ** 6 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            listed.append((-score, -a, " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        found += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(listed)[:best], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "new", "york", "times", "é", "É", "a", "b c", "\x1f", "x'y", "\x00"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!?"]
    made = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60)))) for _ in range(90)]
    return made + made[:5] + [("en", None), ("xx", ""), ("en", "new york times " * 40)]


def test_phrases_equal_plain_counts(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    expected = plain_phrases(rows, 10, 50)
    assert sorted(map(tuple, collocations.find_phrases(docs, best=50).collect())) == expected
    assert len(expected) > 20


def test_long_texts_are_cut_only_at_marks(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 20)
    for text in (b"one two three. four five six seven eight, nine ten", b"no mark " * 9, b"", b"." * 70):
        parts = list(collocations._parts(text))
        assert b"".join(parts) == text
        assert all(part[:1] in b".,;:!?\n" for part in parts[1:])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.find_phrases(docs).count() == 0


def test_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(1)
    for capacity in (5, 40, 3000):
        summary, exact = collocations.FrequentItems(10, capacity), Counter()
        for _ in range(30):
            items = np.concatenate((rng.integers(0, 2000, 400), np.full(200, 7), rng.integers(0, 9, 50)))
            exact.update(items.tolist())
            summary.add(items, np.ones(len(items), np.int64))
        frequent = {item for item, n in exact.items() if n >= 10}
        assert frequent <= set(summary.survivors().tolist())
        assert summary.taken < 10
