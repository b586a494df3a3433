"""Text jobs against brute-force versions on small invented documents.

All texts, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import (bpe, decontamination, exact_dedup, jaccard_join, language_id,
                           license_scan, line_dedup, packing, personal_data, token_counts, toxicity)
from starforge.llm.common import ROW, land, new_folder, store

DOCS = "doc_id long, text string, lang string, digest string, node int"


def vocabulary(size: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, a long one, odd rows and columns named like internal ones."""
    rng, words = random.Random(3), vocabulary(4000, 1)
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(30)]
    for base in texts[:8]:
        for _ in range(4):
            parts = base.split()
            parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    texts += [None, "", " \n\t ", "One", "one", "One", texts[0].upper(), texts[0]]
    texts += [" ".join(rng.choices(words, k=30_000)), "Größe Ä ä", "GRÖßE Ä ä"]
    made = [(n * 7, text, "xx", "d", 1) for n, text in enumerate(texts)]
    return made + [made[5], (None, "a row without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_copies(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(-1 if doc_id is None else doc_id)
    found = exact_dedup.find_copies(land(docs)).collect()
    expected = sorted((-1 if d is None else d, max(groups[lower(t)]), len(groups[lower(t)]),
                       sha256(lower(t).encode()).hexdigest()) for d, t, *_ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"],
                   -1 if r["keep_id"] is None else r["keep_id"], r["group_size"],
                   r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(empty).count() == 0


def test_texts_with_one_digest_are_told_apart(docs, rows):
    from pyspark.sql import functions as F

    weak = exact_dedup.find_copies(land(docs), digest=lambda text: F.length(
        F.coalesce(text, F.lit(""))).cast("string"))
    assert weak.where("kept").count() == len({lower(t) for _, t, *_ in rows})


def test_later_arrivals_meet_earlier_ones(spark):
    def arrivals(*rows):
        return spark.createDataFrame(rows, "doc_id long, __row long, digest string")

    def copies():
        return sorted((r["digest"], *r["keep"], r["copies"])
                      for r in exact_dedup.update_copies(table, state).collect())

    table = store(arrivals((1, 10, "a"), (5, 11, "a"), (2, 12, "b")), "arrivals")
    state = new_folder(spark, "copies")
    assert copies() == [("a", 5, 11, 2), ("b", 2, 12, 1)]
    arrivals((3, 20, "a"), (9, 21, "b"), (4, 22, "c")).write.mode("append").parquet(
        table.inputFiles()[0].rsplit("/", 1)[0])
    assert copies() == [("a", 5, 11, 3), ("b", 9, 21, 2), ("c", 4, 22, 1)]
    assert copies() == [("a", 5, 11, 3), ("b", 9, 21, 2), ("c", 4, 22, 1)]


def test_near_copies(docs, rows, empty):
    sets = []
    for doc_id, text, *_ in rows:
        words = lower(text).split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for n, (doc_id, *_) in enumerate(rows):
        first[group[n]] = min(first.get(group[n], 10 ** 9), 10 ** 9 if doc_id is None else doc_id)
    expected = sorted((doc_id, len(sets[n]), first[group[n]])
                      for n, (doc_id, *_) in enumerate(rows) if doc_id is not None)
    found = jaccard_join.find_near_copies(land(docs))
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"])
                  for r in found.where("doc_id is not null").collect()) == expected
    assert found.where("kept").count() == len(first)
    assert jaccard_join.drop_near_copies(empty).count() == 0


def test_related_texts_are_not_all_compared_with_each_other(spark, monkeypatch):
    # Made-up variants of one text, all related but none similar enough, and one near copy.
    rng = random.Random(5)
    texts = []
    for n in range(80):
        words = [f"word{i}" for i in range(150)]
        for i in rng.sample(range(5, 145), 6):
            words[i] = f"other{n}-{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " end")], "doc_id long, text string")
    compared = []
    linked = jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, *rest: (
        compared.append(pairs.count()), linked(pairs, *rest))[1])
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.find_near_copies(land(docs)).collect()}
    assert found == {**{n: n for n in range(80)}, 100: 7}
    assert sum(compared) < 10 * len(found)


@pytest.mark.parametrize("drop", [
    exact_dedup.drop_copies, jaccard_join.drop_near_copies,
    lambda docs: decontamination.drop_contaminated(
        docs, docs.where("doc_id = 3").select(F.lit("x").alias("item_id"), "text"))])
def test_filters_keep_columns_named_like_the_row_number(spark, drop):
    texts = ["one two three four five six", "seven eight nine ten eleven", "red blue green black white"]
    docs = spark.createDataFrame([(n, t, 88 + n, "x") for n, t in enumerate(texts, 1)],
                                 "doc_id long, text string, __ROW int, __row_ string")
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} >= {tuple(r) for r in docs.collect()[:2]}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.cut_pieces(docs, path, keep_ids=True).collect()
    ids = {}
    for piece in sorted(pieces, key=lambda p: (p["doc_id"] is None, p["doc_id"] or 0, p["piece"])):
        if piece["doc_id"] not in (None, 35):
            ids.setdefault(piece["doc_id"], []).extend(piece["ids"])
    encode = bpe.load_tokenizer(path).encode
    assert ids == {d: [*encode(t or "", add_special_tokens=False).ids, 0]
                   for d, t, *_ in rows if d not in (None, 35)}
    packed = packing.pack_documents(docs, path).collect()
    assert len(packed) == len(pieces)
    places = {}
    for row in packed:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_sequences_hold_the_token_ids(docs, rows):
    path = tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(docs, path).collect()
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
               and len(r["ids"]) == r["length"] for r in packed)
    encode = bpe.load_tokenizer(path).encode
    assert sum(len(r["ids"]) for r in packed) == sum(
        len(encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)


def test_plan_opens_as_many_sequences_as_best_fit_one_by_one():
    rng = random.Random(5)
    counts = {n: rng.randint(0, 20) for n in range(1, 101)}
    plan = packing.plan_best_fit(counts, 100)
    fill = {}
    for length, first, last, sequence, offset in plan:
        for n in range(last - first + 1):
            fill.setdefault(sequence + n, []).append((offset, length))
    assert sum(len(v) for v in fill.values()) == sum(counts.values())
    gaps = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((100 if gap is None else gap) - length)
    assert len(fill) == len(gaps)
    assert max(sum(n for _, n in parts) for parts in fill.values()) <= 100


def test_token_counts_use_the_cache(spark, docs, rows, empty):
    path, cache = tokenizer("byte_bpe_50k.json"), new_folder(spark, "cache")
    encode = bpe.load_tokenizer(path).encode
    expected = sorted((len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids))
                      for _, t, *_ in rows)
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache).collect()
        assert sorted((r["n_bytes"], r["n_tokens"]) for r in found) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_lines_come_back_when_a_document_is_deleted(spark):
    landed = land(spark.createDataFrame([
        (1, "a line that repeats\nshort\nonly here, once"), (2, "  A LINE that repeats\t\nshort"),
        (3, "a line that repeats"), (4, None)], "doc_id long, text string"))
    index = line_dedup.LineIndex.create(landed.where("doc_id = 3")).insert(landed.where("doc_id != 3"))

    def texts(index, rows):
        found = line_dedup.drop_repeated_lines(rows, index).join(rows.select(ROW, "doc_id"), ROW)
        return {r["doc_id"]: r["text"] for r in found.collect()}

    assert texts(index, landed) == {1: "a line that repeats\nshort\nonly here, once", 2: "short",
                                    3: "", 4: ""}
    less = index.delete(spark.createDataFrame([(1,)], "doc_id long"))
    assert texts(less, landed.where("doc_id != 1")) == {2: "  A LINE that repeats\t\nshort", 3: "",
                                                        4: ""}


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 20_000)
    held = line_dedup.CuckooFilter.build(keys[:10_000])
    assert held.contains(keys[:10_000]).all()
    assert held.contains(keys[10_000:]).mean() < 0.01
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all()
    assert held.contains(keys[:5_000]).mean() < 0.01


def test_personal_data(spark):
    docs = spark.createDataFrame([
        (1, "é mail a.b@c.de_x@d.ee 10.0.0.1 1.2.3.999 card 4111 1111 1111 1111"),
        (2, "tel +1 (555) 010-9999, IBAN GB82 WEST 1234 5698 7654 32, 4111111111111112"),
        (3, "ssn 078-05-1120"), (4, "order 078-05-1120"), (5, None)], "doc_id long, text string")
    proposals = personal_data.propose(docs)
    found = {(r["doc_id"], r["kind"], r["match"]): (r["start"], r["end"]) for r in
             personal_data.confirmed_spans(proposals).join(proposals, ROW).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(found) == {(1, "email", "a.b@c.de"), (1, "email", "_x@d.ee"), (1, "ip", "10.0.0.1"),
                          (1, "card", "4111 1111 1111 1111"), (2, "phone", "+1 (555) 010-9999"),
                          (2, "iban", "GB82 WEST 1234 5698 7654 32"), (3, "ssn", "078-05-1120")}
    assert all(texts[d][slice(*place)] == match for (d, _, match), place in found.items())


def personal_spans(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    proposals = personal_data.propose(docs)
    return {(r["doc_id"], r["kind"], r["match"]) for r in
            personal_data.confirmed_spans(proposals).join(proposals, ROW).collect()}


def test_account_numbers_end_at_their_length(spark):
    # Published sample numbers, not real accounts.
    found = personal_spans(spark, ["IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF",
                                   "GB82 WEST 1234 5698 7654 32 2024", "DE89370400440532013000EUR",
                                   "DE88 3704 0044 0532 0130 00"])
    assert {f for f in found if f[1] == "iban"} == {
        (0, "iban", "DE89 3704 0044 0532 0130 00"), (1, "iban", "GB82 WEST 1234 5698 7654 32"),
        (2, "iban", "DE89370400440532013000")}


def test_context_words_reach_lists_and_stand_on_both_sides(spark):
    numbers = [f"{n}-05-1120" for n in range(100, 130)]
    found = personal_spans(spark, ["SSN: 078-05-1120, 219-09-9999", "078-05-1120 (SSN)",
                                   "SSN: " + ", ".join(numbers), "order 078-05-1120, 219-09-9999",
                                   "SSN 078-05-1120 and 219-09-9999"])
    assert {(d, match) for d, kind, match in found if kind == "ssn"} == {
        (0, "078-05-1120"), (0, "219-09-9999"), (1, "078-05-1120"), *((2, n) for n in numbers),
        (4, "078-05-1120"), (4, "219-09-9999")}


def test_licenses(spark):
    filler = " ".join(vocabulary(50, 2))
    docs = spark.createDataFrame(
        [(n, f"{filler} {notice} {filler}") for n, notice in
         enumerate(license_scan.TEMPLATES.values())] + [(90, "a driving licence"), (91, None), (92, "")],
        "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(docs).collect()}
    assert found == set(enumerate(license_scan.TEMPLATES))


def test_full_license_texts_and_headers(spark):
    filler = " ".join(vocabulary(50, 2))
    known = license_scan.all_templates()
    docs = spark.createDataFrame([(n, f"{filler} {text} {filler}") for n, (_, text) in
                                  enumerate(known)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(docs).collect()}
    assert {(n, name) for n, (name, _) in enumerate(known)} <= found
    short = len(license_scan.TEMPLATES) + len(license_scan.HEADERS)
    assert {f for f in found if f[0] < short} == {(n, known[n][0]) for n in range(short)}


def test_long_templates_of_the_caller(spark):
    text = " ".join(vocabulary(60, 13))
    docs = spark.createDataFrame([(1, f"before {text} after")], "doc_id long, text string")
    assert license_scan.find_licenses(docs, {"own": text}).count() == 1


def test_benchmark_items(spark):
    words = vocabulary(3000, 4)
    items = [" ".join(words[n * 40:n * 40 + 15 + n]) for n in range(30)]
    changed = items[20].split()
    changed[0] = "other"
    docs = [(1, " ".join([*words[2000:2300], items[3].upper(), *words[2300:2400]])), (2, items[7]),
            (3, " ".join([*words[2500:2600], *changed])), (4, " ".join(words[1500:2900])),
            (5, None), (6, ""), (7, " ".join(items[9].split()[:8]))]
    found = decontamination.find_items(
        land(spark.createDataFrame(docs, "doc_id long, text string")),
        spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id int, text string"))
    starts = {r["item_id"]: r["start_word"] for r in found.collect()}
    assert set(starts) == {"3", "7", "20"}
    assert (starts["3"], starts["7"]) == (300, 0)


def test_held_out_accuracy_of_languages(spark, empty):
    rng = random.Random(6)
    spoken = {"aa": "the of and ing ther tion", "bb": "der die und ung sch keit"}
    docs = [(n, " ".join(rng.choices(parts.split(), k=12)), lang)
            for n in range(100) for lang, parts in spoken.items()]
    table = spark.createDataFrame([*docs, (900, None, "aa"), (901, "12 .", None)],
                                  "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 50"))
    found = language_id.identify(table, model).join(table, "doc_id")
    assert all(model.predict(text)[0] == lang for _, text, lang in docs)
    assert found.where("doc_id >= 900 and lang_pred != 'und'").count() == 0
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_rare_scripts_are_told_apart(spark):
    # Invented word lists; the Latin texts use more different bytes than there are symbols.
    rng = random.Random(9)
    latin = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789.,;:!?()-+*/=", k=6))
             for _ in range(500)]
    spoken = {"en": latin, "ru": "это был новый дом мы жили там ещё вчера".split(),
              "uk": "це був новий дім ми жили там ще вчора її є".split()}
    docs = [(" ".join(rng.choices(words, k=300 if lang == "en" else 12)), lang)
            for _ in range(60) for lang, words in spoken.items()]
    model = language_id.train(spark.createDataFrame(docs[:90], "text string, lang string"))
    assert all(model.predict(text)[0] == lang for text, lang in docs[90:])


def test_held_out_accuracy_of_toxicity(spark, empty):
    rng, words = random.Random(7), vocabulary(300, 8)
    docs, labels = [], []
    for n in range(400):
        text = rng.choices(words, k=40)
        if n % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["badword", "worseword"])
        docs.append((n, " ".join(text), "aa"))
        labels.append((n, int(n % 4 == 0)))
    docs = spark.createDataFrame([*docs, (999, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    wrong = sum((n in kept) == (n % 4 == 0) for n in range(400))
    assert wrong <= 8 and 999 in kept
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_thresholds_use_all_labelled_texts(spark):
    # "mixed" stands in all toxic texts and in a sixth of the many clean ones.
    rng, words = random.Random(11), vocabulary(300, 12)
    docs, labels = [], []
    for n in range(1500):
        toxic = int(n % 15 == 0)
        text = rng.choices(words, k=20) + ["mixed"] * (toxic or n % 6 == 1)
        docs.append((n, " ".join(text), "aa"))
        labels.append((n, toxic))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, labels, sample_per_class=40)
    learnable = docs.join(labels, "doc_id").where(~toxicity.held_out(docs["doc_id"])).collect()
    wrong = sum((model.score(r["text"]) >= 0.5) != r["toxic"] for r in learnable)
    assert wrong <= sum(r["toxic"] for r in learnable)
