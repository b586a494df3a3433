"""The trie of conversation openings, to find what a cache of shared prefixes would save.

A conversation is the path of its turns. Paths are sorted and dealt to shards by range, so
a node's conversations stand together. Only nodes on the path that splits two shards can have
members in both. These form the skeleton, a small trie sent to every task: shards finish all
other nodes by themselves and return partial sums for the skeleton, which are then combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import store
from starforge.session import cut_lineage, ship_package

TURN_BYTES = 20
CHUNK_ROWS = 50_000
PARTS = ("skeleton int, shard int, part int, conv_id long, depth long, parent_conv_id long, "
         "parent_skeleton int, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, ends string")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
NOTHING = sha256().hexdigest()


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns as bytes: a digest of role and text, and the text's length."""
    def turn(item):
        role, text = (F.coalesce(item[name], F.lit("")) for name in ("role", "text"))
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                        F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    turns = F.coalesce("turns", F.array().cast("array<struct<role string, text string>>"))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, turn), "")).alias("path"))


def split_path(path: bytes) -> list[bytes]:
    return [path[i:i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)]


def shared_turns(one: bytes, other: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    end = min(len(one), len(other))
    if one[:end] == other[:end]:
        return end // TURN_BYTES
    return next(i for i in range(0, end, TURN_BYTES)
                if one[i:i + TURN_BYTES] != other[i:i + TURN_BYTES]) // TURN_BYTES


def build_skeleton(shards: Iterator) -> dict[tuple[int, bytes], int]:
    """Numbers of the nodes that lie on both sides of a split, by parent and turn.

    `shards` gives each shard's first and last path in order. The root is number 0; parents
    come before their children. The size is bounded by the number of shards times the
    turns that neighbours share.
    """
    skeleton: dict[tuple[int, bytes], int] = {}
    last = None
    for row in shards:
        if last is not None:
            node = 0
            for turn in split_path(bytes(row["first"]))[:shared_turns(last, bytes(row["first"]))]:
                node = skeleton.setdefault((node, turn), len(skeleton) + 1)
        last = bytes(row["last"])
    return skeleton


def smaller(found: int | None, other: int) -> int:
    return other if found is None else min(found, other)


class Node:
    """An open node: sums over what has been seen below it."""

    __slots__ = ("skeleton", "turn", "conv_id", "convs", "children", "leaves", "saved", "ends",
                 "digest", "waiting")

    def __init__(self, turn: bytes, skeleton: int | None):
        self.turn, self.skeleton = turn, skeleton
        self.conv_id = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.digest = None
        self.waiting: list[tuple] = []


class ShardTrie:
    """Nodes of one shard, built from its sorted paths with the open nodes on a stack."""

    def __init__(self, shard: int, skeleton: dict[tuple[int, bytes], int]):
        self.shard, self.skeleton = shard, skeleton
        self.stack, self.last = [Node(b"", 0)], b""
        self.rows: list[tuple] = []
        self.parts = 0

    def add(self, path: bytes, conv_id: int) -> None:
        if path != self.last:
            keep = shared_turns(self.last, path)
            self.close_to(keep)
            for turn in split_path(path)[keep:]:
                above = self.stack[-1].skeleton
                number = None if above is None else self.skeleton.get((above, turn))
                self.stack.append(Node(turn, number))
            self.last = path
        node = self.stack[-1]
        node.convs += 1
        node.conv_id = smaller(node.conv_id, conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) >= CHUNK_ROWS:
            self.flush_ends(node)

    def flush_ends(self, node: Node) -> None:
        """Pass on the conversations that end at a node: digested, or as text for the skeleton."""
        if not node.ends:
            return
        text = ",".join(node.ends)
        node.ends = []
        if node.skeleton is None:
            if node.digest is None:
                node.digest = sha256()
            else:
                text = "," + text
            node.digest.update(text.encode())
        else:
            self.parts += 1
            self.rows.append((node.skeleton, self.shard, self.parts, *[None] * 9, text))

    def close_to(self, depth: int) -> None:
        while len(self.stack) > depth + 1:
            self.close(self.stack.pop(), self.stack[-1])

    def close(self, node: Node, parent: Node | None) -> None:
        self.flush_ends(node)
        if parent is not None:
            parent.convs += node.convs
            parent.conv_id = smaller(parent.conv_id, node.conv_id)
        if node.skeleton is not None:
            self.rows.append((node.skeleton, self.shard, None, node.conv_id, None, None, None,
                              node.convs, node.children, node.leaves, node.saved, None, None))
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * int.from_bytes(node.turn[16:], "big")
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        depth = len(self.stack)
        row = (depth, node.convs, node.children, node.leaves, node.saved,
               node.digest.hexdigest() if node.digest else NOTHING)
        self.rows += [self.finished(conv_id, node.conv_id, None, *rest)
                      for conv_id, *rest in node.waiting]
        if parent.skeleton is None:
            # The parent's smallest conversation is known when it closes.
            parent.waiting.append((node.conv_id, *row))
        else:
            self.rows.append(self.finished(node.conv_id, None, parent.skeleton, *row))

    def finished(self, conv_id, parent_conv_id, parent_skeleton, depth, *sums) -> tuple:
        return (None, self.shard, None, conv_id, depth, parent_conv_id, parent_skeleton, *sums, None)

    def take(self) -> pd.DataFrame:
        names = [field.split()[0] for field in PARTS.split(", ")]
        frame = pd.DataFrame(self.rows, columns=names, dtype=object)
        self.rows = []
        return frame


def digest_ends(chunks: DataFrame) -> DataFrame:
    """Digest of all conversations that end at each skeleton node, read as a stream in order."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            for number, text in zip(batch["skeleton"], batch["ends"]):
                if number != node:
                    if node is not None:
                        yield pd.DataFrame({"skeleton": [node], "digest": [state.hexdigest()]})
                    node, state = number, sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
        if node is not None:
            yield pd.DataFrame({"skeleton": [node], "digest": [state.hexdigest()]})

    return (chunks.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part")
            .select("skeleton", "ends").mapInPandas(digest, "skeleton int, digest string"))


def combine_skeleton(skeleton: dict[tuple[int, bytes], int], parts: DataFrame) -> list[tuple]:
    """Add up the shards' partial sums and pass them from each skeleton node to its parent."""
    sums = {row["skeleton"]: row.asDict() for row in
            parts.where("skeleton is not null and ends is null").groupBy("skeleton")
            .agg(F.min("conv_id").alias("conv_id"),
                 *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
            .collect()}
    digests = dict(digest_ends(parts.where("ends is not null")).collect())
    above = {number: (parent, turn) for (parent, turn), number in skeleton.items()}
    depth = {0: 0}
    for number in sorted(above):
        depth[number] = depth[above[number][0]] + 1
    for number in sorted(above, reverse=True):
        node, (parent, turn) = sums[number], above[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * int.from_bytes(turn[16:], "big")
        sums[parent]["n_children"] += 1
        sums[parent]["n_leaves"] += node["n_leaves"]
        sums[parent]["saved_tokens"] += node["saved_tokens"]
    if 0 in sums:
        sums[0]["n_leaves"] = sums[0]["n_leaves"] or 1
    return [(number, node["conv_id"], depth[number],
             sums[above[number][0]]["conv_id"] if number else None, node["n_convs"],
             node["n_children"], node["n_leaves"], node["saved_tokens"],
             digests.get(number, NOTHING)) for number, node in sums.items()]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of `conversations` (conv_id, turns: array of role, text).

    A node is the first `depth` turns of conversation `conv_id`, the smallest that begins so;
    the root has depth 0 and all conversations. `n_convs` counts those with this opening,
    `n_children` its continuations, `n_leaves` the childless nodes below it or itself, and
    `saved_tokens` the bytes a cache of this subtree would save: each node's text once for every
    conversation but the first. `ends_sha256` digests the ids that end here, in order.

    A null role or text is empty, null turns are none. Rows without an id are left out, repeated
    ids count each time. Without conversations there are no nodes. The turns of one conversation
    must fit a task; any number of conversations may be equal.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    order = ["path", "conv_id"]
    paths = cut_lineage(conversation_paths(conversations).repartitionByRange(*order)
                        .sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id()))
    ends = (paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
            .orderBy("shard"))
    skeleton = build_skeleton(ends.toLocalIterator())
    shared = spark.sparkContext.broadcast(skeleton)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = None
        for batch in batches:
            for path, conv_id, shard in zip(batch["path"], batch["conv_id"].tolist(),
                                            batch["shard"].tolist()):
                trie = trie or ShardTrie(shard, shared.value)
                trie.add(path, conv_id)
                if len(trie.rows) >= CHUNK_ROWS:
                    yield trie.take()
        if trie is not None:
            trie.close_to(0)
            trie.close(trie.stack[0], None)
            yield trie.take()

    parts = store(paths.mapInPandas(build, PARTS), "trie-parts")
    top = spark.createDataFrame(combine_skeleton(skeleton, parts), "skeleton int, " + NODES)
    known = F.broadcast(top.select(F.col("skeleton").alias("parent_skeleton"),
                                   F.col("conv_id").alias("__above")))
    names = [field.split()[0] for field in NODES.split(", ")]
    return (parts.where("skeleton is null").join(known, "parent_skeleton", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__above"))
            .select(*names).unionByName(top.select(*names)))
