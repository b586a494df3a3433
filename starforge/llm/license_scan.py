"""License statements in texts, found with Spark's own functions.

Texts are cut into overlapping windows of words. MinHash bands of a window retrieve the
templates that share a value with it, and the share of a template's word shingles found in
the window decides. Templates of similar length form a class with windows long enough to hold
each of them whole and with so many bands that a match is missed once in a million.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import ROW, SHINGLE_WORDS, read_table, store

# Notices by which texts name their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": "licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "ISC": "Released under the ISC License.",
    "Unlicense": "Released under the Unlicense.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released under CC0 1.0.",
    "All-rights-reserved": "All rights reserved.",
}
GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {1} as published by the Free Software Foundation, either version {2} of the License, or "
    "(at your option) any later version. This {0} is distributed in the hope that it will be "
    "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
# Other wordings and the headers of source files.
HEADERS = [
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0",
     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0",
     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", "3")),
]
CONTAINMENT = 0.75
MISSED = 1e-6


def all_templates() -> list[tuple[str, str]]:
    """License and wording of all notices, headers and full texts."""
    texts = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return [*TEMPLATES.items(), *HEADERS, *((t.stem, t.read_text("utf-8")) for t in texts)]


def words(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"),
                                F.lit(0))


def shingles(tokens: Column, size: int) -> Column:
    """Hashes of the distinct runs of `size` words; fewer words are one shingle."""
    last = F.greatest(F.size(tokens) - size + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(
        F.slice(tokens, i, size))))


def bands(parts: Column, count: Column) -> Column:
    """One MinHash value per band, tagged with the number of the band."""
    return F.transform(F.sequence(F.lit(1), count), lambda band: F.xxhash64(
        band, F.array_min(F.transform(parts, lambda part: F.xxhash64(part, band)))))


@dataclass
class LengthClass:
    """Templates of similar length: shingle size, longest template and words to look for."""

    size: int
    longest: int
    bands: int = 1
    anchors: set[str] = field(default_factory=set)
    members: list[tuple[int, str, list[str], set]] = field(default_factory=list)

    @property
    def window(self) -> int:
        return self.longest + max(1, self.longest // 2)

    @property
    def step(self) -> int:
        return max(1, self.longest // 4)

    def add(self, license: str, tokens: list[str]) -> None:
        """Add a template, the anchors that none of its matches lacks, and its bands."""
        runs = {tuple(tokens[i:i + self.size]) for i in range(len(tokens) - self.size + 1)}
        needed = math.ceil(CONTAINMENT * len(runs))
        # A match lacks `spare` shingles at most, so one more than these must hold an anchor.
        spare = len(runs) - needed
        left = {run for run in runs if not self.anchors.intersection(run)}
        for word in sorted(set(tokens), key=lambda w: (-len(w), w)):
            if len(runs) - len(left) > spare:
                break
            self.anchors.add(word)
            left = {run for run in left if word not in run}
        alike = needed / (self.window - self.size + 1 + spare)
        if alike < 1:
            self.bands = max(self.bands, math.ceil(math.log(MISSED) / math.log(1 - alike)))
        # Templates that share half of their shingles are rivals for the same words.
        rivals = {family for family, _, _, other in self.members
                  if 2 * len(runs & other) >= min(len(runs), len(other))}
        family = min(rivals, default=len(self.members))
        self.members = [(family if f in rivals else f, *rest) for f, *rest in self.members]
        self.members.append((family, license, tokens, runs))


def length_classes(templates: list[tuple[str, list[str]]]) -> list[LengthClass]:
    """Templates (license, words) by length, doubling from class to class."""
    classes = {}
    for license, tokens in templates:
        if tokens:
            size = min(SHINGLE_WORDS, len(tokens))
            longest = size if len(tokens) < SHINGLE_WORDS else max(
                8, 1 << (len(tokens) - 1).bit_length())
            classes.setdefault((size, longest), LengthClass(size, longest)).add(license, tokens)
    return list(classes.values())


def _windows(tokens: Column, number: int, group: LengthClass) -> Column:
    """Windows of one class that hold an anchor, with their shingles."""
    anchors = F.array(*[F.lit(word) for word in sorted(group.anchors)])
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1)), F.lit(group.step))
    parts = F.filter(
        F.transform(starts, lambda i: F.struct(
            i.alias("first_word"), F.slice(tokens, i, group.window).alias("part"))),
        lambda w: F.arrays_overlap(w["part"], anchors))
    return F.when(F.arrays_overlap(tokens, anchors), F.transform(parts, lambda w: F.struct(
        F.lit(number).alias("class"), w["first_word"].alias("first_word"),
        shingles(w["part"], group.size).alias("held")))).otherwise(F.array())


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """doc_id, license, first_word and containment of each license named in a row of `docs`.

    Null and empty texts name none. Repeated rows are reported each. Of rival templates that
    match the same place, such as two versions of a license, the best one counts.
    """
    spark = docs.sparkSession
    wordings = list(templates.items()) if templates else all_templates()
    known = spark.createDataFrame(wordings, "license string, notice string")
    groups = length_classes([(r["license"], r["tokens"]) for r in known.select(
        "license", words(F.col("notice")).alias("tokens")).collect()])
    windows = store(
        docs.select("doc_id", F.monotonically_increasing_id().alias(ROW),
                    words(F.col("text")).alias("tokens"))
        .select("doc_id", ROW, F.explode_outer(F.concat(*[
            _windows(F.col("tokens"), n, group) for n, group in enumerate(groups)])).alias("w"))
        .where("w is not null").select("doc_id", ROW, "w.*"), "windows")
    wanted = [spark.createDataFrame(
        [(n, f, license, tokens) for f, license, tokens, _ in group.members],
        "class int, family int, license string, tokens array<string>").select(
            "class", "family", "license", shingles(F.col("tokens"), group.size).alias("wanted"))
        for n, group in enumerate(groups)]
    index = wanted[0]
    for more in wanted[1:]:
        index = index.unionByName(more)
    counts = F.array(*[F.lit(group.bands) for group in groups])[F.col("class")]
    lengths = F.array(*[F.lit(float(group.window)) for group in groups])[F.col("class")]
    index = index.withColumn("band", F.explode(bands(F.col("wanted"), counts)))
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    nearby = (Window.partitionBy(ROW, "class", "family").orderBy("place").rangeBetween(-1, 1))
    # The index has about a hundred rows per template.
    return (windows.withColumn("band", F.explode(bands(F.col("held"), counts)))
            .join(F.broadcast(index), ["class", "band"])
            .select("doc_id", ROW, "class", "family", "license", "first_word",
                    share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT)
            .withColumn("place", F.col("first_word") / lengths)
            .withColumn("best", F.max("containment").over(nearby))
            .where(F.col("containment") == F.col("best"))
            .groupBy(ROW, "doc_id", "license")
            .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("place"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.place") - 1).alias("first_word"),
                    "best.containment"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in the documents."""
    return find_licenses(read_table(spark, base_dir, "documents"))
