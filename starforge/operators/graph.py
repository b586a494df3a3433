"""Connected components over a membership relation, as iterated DataFrame joins.

Nodes are linked when they share a group (for example persons sharing an address).
Instead of materialising every pair of nodes in a group, which is quadratic in the group
size, labels flow through the bipartite node–group graph: each round, a group takes the
smallest label of its nodes and each node the smallest label of its groups, then jumps to
its label's own label. The first steps are grouped minimums (partial aggregation absorbs
a hot group); the jump makes long chains settle in a logarithmic number of rounds. The
label table is written to the reliable checkpoint folder every round so lineage stays
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Return (node, component): the smallest node id reachable through shared groups.

    `memberships` holds one row per (node, group). Every node in it gets a component.
    Labels only ever get smaller, so the rounds end when none changes.
    """
    edges = cut_lineage(memberships.select(F.col(node).alias("n"), F.col(group).alias("g"))
                        .where(F.col("n").isNotNull() & F.col("g").isNotNull()).distinct())
    labels = cut_lineage(edges.select("n").distinct().withColumn("label", F.col("n")))
    while True:
        group_label = (edges.join(labels, "n").groupBy("g")
                       .agg(F.min("label").alias("glabel")))
        proposed = (edges.join(group_label, "g").groupBy("n")
                    .agg(F.min("glabel").alias("proposed")))
        stepped = (labels.join(proposed, "n", "left")
                   .select("n", F.col("label").alias("old"),
                           F.least("label", F.coalesce("proposed", "label")).alias("label")))
        # Pointer jumping: a node also takes its label's label. Both lie in the node's
        # component, so this only shortcuts long chains (rounds grow with the log of the
        # chain length instead of its length).
        hop = stepped.select(F.col("n").alias("label"), F.col("label").alias("label2"))
        updated = (stepped.join(hop, "label", "left")
                   .select("n", F.least("label", F.coalesce("label2", "label")).alias("label"),
                           "old"))
        updated = cut_lineage(updated.select(
            "n", "label", (F.col("label") < F.col("old")).alias("changed")))
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
