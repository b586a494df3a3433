"""Jaccard join of documents over word shingles, by vertical partitioning.

All shingles of the corpus lie in one global order, from rare to frequent. Two sets with a
similarity of 3/4 must share a shingle among the first quarter of each, so only these are
matched. Parity sketches rule out most candidate pairs without losing a similar one. The
others are counted fragment by fragment of the order, and the partial overlaps are summed per
pair. A pair leaves as soon as the fragments still to come cannot make it similar.

Equal sets are joined into one node first. Within a group of near copies, each node is
first compared with a few pivots; only pairs not yet connected that way are compared one by
one, and leave the join only if their sketches allow it. So every link between components is
found without listing all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import (ROW, discard, land, own_columns, read_table, shingle_hashes,
                                  store)
from starforge.operators.graph import connected_components

SKETCH_BITS = 18
PARITY_BITS = 512
FRAGMENTS = 3
PIVOTS = 8

BYTE_CODES = np.array([int.from_bytes(blake2b(bytes([byte]), digest_size=8).digest(), "little")
                       for byte in range(256)], np.uint64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_CODES[IS_SPACE] = 0
BASE = np.uint64(0xD1342543DE82EF95)
POWERS = np.cumprod(np.full(256, BASE))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words: A-Z lower-cased, cut at ASCII white space.

    A word is hashed as a polynomial of its bytes, for all words of the text at once.
    """
    data = np.frombuffer(b" %b " % (text or "").encode("utf-8", "replace").lower(), np.uint8)
    gaps = np.flatnonzero(IS_SPACE[data])
    widths = np.diff(gaps, append=len(data))
    places = np.arange(len(data)) - np.repeat(gaps, widths)
    longest = widths.max()
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, BASE))
    words = np.add.reduceat(BYTE_CODES[data] * powers[places], gaps)[widths > 1]
    words ^= words >> np.uint64(32)
    words *= np.uint64(0xFF51AFD7ED558CCD)
    return words ^ (words >> np.uint64(33))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingle hashes of a text, in rising order."""
    shingles = np.sort(shingle_hashes(word_hashes(text)))
    return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of the shingles falls into it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    slots = (shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS) & 1).view(np.int64)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        sets = [_slots(shingle_set(text)) for text in batch["text"]]
        counts += np.bincount(np.concatenate(sets), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": used, "n": counts[used]})


def global_order(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The order of all shingles, from rare to frequent, and its cut into fragments.

    Shingles are counted over all `texts` by hash prefix, in a table of fixed size. Returned
    are the place and the fragment of each prefix; shingles of one prefix follow by hash.
    Fragments hold about equally many shingles. The result of the join is the same for any
    order.
    """
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    summed = (texts.select("text").mapInPandas(_frequencies, "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts[summed["slot"].to_numpy(np.int64)] = summed["n"].to_numpy(np.int64)
    rising = np.argsort(counts, kind="stable")
    before = np.cumsum(counts[rising]) - counts[rising]
    places, fragments = np.empty(len(counts), np.int32), np.empty(len(counts), np.int8)
    places[rising] = np.arange(len(counts))
    fragments[rising] = np.minimum(FRAGMENTS * before // max(counts.sum(), 1), FRAGMENTS - 1)
    return places, fragments


def _describe(order):
    """Size, key, sketch and leading shingles, in the global order, of each text's set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, _ = order.value
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"]]
            leading = []
            for shingles in sets:
                size = len(shingles)
                ranked = np.argsort(places[_slots(shingles)], kind="stable")
                leading.append(shingles[ranked[:size - -(-3 * size // 4) + 1]].view(np.int64))
            yield pd.DataFrame({ROW: batch[ROW], "n_shingles": [len(s) for s in sets],
                                "set_key": [blake2b(s.tobytes(), digest_size=16).digest()
                                            for s in sets],
                                "parities": [_parities(s) for s in sets], "leading": leading})
    return run


def _fragments(order):
    """Each text's set, cut into the fragments of the global order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, fragments = order.value
        for batch in batches:
            parts = {f"part_{i}": [] for i in range(FRAGMENTS)}
            for text in batch["text"]:
                shingles = shingle_set(text)
                fragment = fragments[_slots(shingles)]
                for i, part in enumerate(parts.values()):
                    part.append(shingles[fragment == i].view(np.int64))
            yield pd.DataFrame({"node": batch["node"], **parts})
    return run


def _similar_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The `pairs` (a, b) whose sketches allow a Jaccard similarity of 3/4 or more.

    At that similarity two sets differ in at most a seventh of their summed sizes.
    """
    left, right = (
        sketches.select(F.col("node").alias(end), F.col("n_shingles").alias(f"size_{end}"),
                        F.col("parities").alias(f"in_{end}")) for end in "ab")
    differing = F.aggregate(F.zip_with("in_a", "in_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    return (pairs.join(left, "a").join(right, "b")
            .where(7 * differing <= F.col("size_a") + F.col("size_b"))
            .select("a", "b", "size_a", "size_b"))


def _linked(pairs: DataFrame, landed: DataFrame, sketches: DataFrame, order) -> DataFrame:
    """The `pairs` (a, b) whose shingle sets have a Jaccard similarity of 3/4 or more."""
    possible = store(_similar_sketches(pairs, sketches), "possible-pairs")
    involved = store(possible.select(F.explode(F.array("a", "b")).alias(ROW)).distinct(),
                     "involved")
    parts = ", ".join(f"part_{i} array<long>" for i in range(FRAGMENTS))
    fragments = store(landed.join(involved, ROW, "left_semi")
                      .select(F.col(ROW).alias("node"), "text")
                      .mapInPandas(_fragments(order), f"node long, {parts}"), "fragments")
    counted, shared, rest_a, rest_b = possible, F.lit(0), F.col("size_a"), F.col("size_b")
    for i in range(FRAGMENTS):
        left, right = (fragments.select(F.col("node").alias(end),
                                        F.col(f"part_{i}").alias(f"in_{end}")) for end in "ab")
        # 7 * shared >= 3 * (size_a + size_b) is a similarity of 3/4 or more. The last
        # fragment leaves no rest, so its test is exact.
        following = store(
            counted.join(left, "a").join(right, "b")
            .select("a", "b", "size_a", "size_b",
                    (shared + F.size(F.array_intersect("in_a", "in_b"))).alias("shared"),
                    (rest_a - F.size("in_a")).alias("rest_a"),
                    (rest_b - F.size("in_b")).alias("rest_b"))
            .where("7 * (shared + least(rest_a, rest_b)) >= 3 * (size_a + size_b)"), "counted")
        discard(counted)
        counted, shared, rest_a, rest_b = following, *map(F.col, ("shared", "rest_a", "rest_b"))
    discard(involved, fragments)
    return counted.select("a", "b")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component of each of `nodes` under the links (a, b)."""
    numbered = links.withColumn("link", F.struct("a", "b"))
    ends = (numbered.select(F.col("a").alias("node"), "link")
            .unionByName(numbered.select(F.col("b").alias("node"), "link")))
    found = connected_components(ends, "node", "link")
    return store(nodes.join(found, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")), "components")


def link_components(landed: DataFrame, described: DataFrame, sketches: DataFrame,
                    order) -> DataFrame:
    """node and component of all nodes that may have a near copy.

    `sketches` (node, n_shingles, parities) names one row of `landed` for each shingle set.
    """
    leading = (described.select(F.col(ROW).alias("node"), F.col("n_shingles").alias("size"), "leading")
               .join(sketches.select("node"), "node", "left_semi")
               .select("node", "size", F.posexplode("leading").alias("place", "token")))
    postings = store(leading.withColumn("n", F.count("*").over(Window.partitionBy("token")))
                     .where("n > 1").drop("n"), "postings")
    nodes = store(postings.select("node").distinct(), "nodes")
    links = _linked(_pivot_pairs(postings), landed, sketches, order)
    components = _components(nodes, links)
    labelled = store(_label_postings(postings, components, sketches), "labelled-postings")
    discard(postings)
    rest = _linked(_unconnected_pairs(labelled), landed, sketches, order)
    discard(labelled)
    if rest.isEmpty():
        return components
    return _components(nodes, links.unionByName(rest))


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Each node with the pivots that it shares most leading shingles with.

    The pivot of a shingle is one of its nodes. Shingles are dealt into classes, and those of
    one class prefer the same nodes, so that a group of near copies has a few pivots.
    """
    weight = F.xxhash64("node", F.pmod("token", F.lit(PIVOTS)))
    pivots = postings.groupBy("token").agg(
        F.min(F.struct(weight.alias("w"), "node", "size")).alias("pivot"))
    shared = (postings.join(pivots, "token")
              .where("node != pivot.node and 4 * least(size, pivot.size) >= "
                     "3 * greatest(size, pivot.size)")
              .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b")).count())
    nearest = Window.partitionBy("a").orderBy(F.col("count").desc(), "b")
    return (shared.withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= PIVOTS).select("a", "b"))


def _label_postings(postings: DataFrame, components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Postings with the component and sketch of their node and its shingles just before."""
    before = Window.partitionBy("node").orderBy("place").rowsBetween(-2, -1)
    return (postings.join(components, "node").join(sketches.select("node", "parities"), "node")
            .withColumn("before", F.collect_list("token").over(before)))


def _unconnected_pairs(labelled: DataFrame) -> DataFrame:
    """Pairs of nodes that share a leading shingle, may be similar and are not connected.

    One side leaves out the largest component of each shingle, so its nodes never meet. Similar
    sets are sure to meet at the first shingle they share: all shingles before it differ, and
    these are few. Meetings at later shingles are left out where they can be told.
    """
    several = (labelled.groupBy("token", "component").count().groupBy("token")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                    F.count("*").alias("n")).where("n > 1").drop("n"))
    opened = labelled.join(several, "token")
    x, y = opened.where("component != largest").alias("x"), opened.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    differing = sum(F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i]))
                    for i in range(PARITY_BITS // 64))
    return (x.join(y, (F.col("x.token") == F.col("y.token"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (7 * F.abs(F.col("x.size") - F.col("y.size")) <= sizes)
                   & (7 * (F.col("x.place") + F.col("y.place")) <= sizes)
                   & (7 * differing <= sizes)
                   & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .distinct())


def find_near_copies(landed: DataFrame) -> DataFrame:
    """One row per row of `landed`: __row, doc_id, n_shingles, component_id, kept.

    A text without words, or a null one, is linked with nothing. One row per component is
    kept, that with the smallest doc_id; rows without an id come last.
    """
    order = landed.sparkSession.sparkContext.broadcast(global_order(landed))
    described = store(landed.select(ROW, "text").mapInPandas(
        _describe(order), f"{ROW} long, n_shingles long, set_key binary, parities array<long>, "
                          "leading array<long>"), "shingle-sets")
    equal = store(described.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min(ROW).alias("node")), "equal-sets")
    sketches = store(described.select(F.col(ROW).alias("node"), "n_shingles", "parities")
                     .join(equal.select("node"), "node"), "sketches")
    components = link_components(landed, described, sketches, order)
    discard(sketches)
    labelled = (described.drop("parities", "leading").join(equal, "set_key", "left").drop("set_key")
                .join(components, "node", "left")
                .withColumn("component", F.when(F.col("n_shingles") == 0, F.col(ROW))
                            .otherwise(F.coalesce("component", "node")))
                .join(landed.select(ROW, "doc_id"), ROW))
    labelled = store(labelled.select(ROW, "doc_id", "n_shingles", "component"), "labelled")
    discard(described, equal)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    groups = labelled.groupBy("component").agg(first.alias("first"))
    return labelled.join(groups, "component").select(
        ROW, "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col(f"first.{ROW}") == F.col(ROW)).alias("kept"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_near_copies(land(docs)).drop(ROW)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near copies, with its own columns."""
    landed = land(docs)
    kept = store(find_near_copies(landed).where("kept").select(ROW), "kept")
    return landed.join(kept, ROW, "left_semi").select(*own_columns(docs))
