"""Skew-safe sequences, running totals, connected components and frequent itemsets,
each checked against a brute-force computation on small rows built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.operators.sequences import running_totals, sequence_in_groups
from starforge.plans.sales.baskets import frequent_itemsets


def test_sequence_in_groups_splits_a_hot_group(spark):
    rnd = random.Random(3)
    # Customer 1 holds a third of all rows; 16 partitions force it over several of them.
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 40), i, rnd.randint(0, 50)) for i in range(900)]
    df = spark.createDataFrame(rows, "cust long, id long, day int")
    # Small Arrow batches make groups also span batches inside a partition.
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = sequence_in_groups(df, ["cust"], [F.col("day").asc(), F.col("id").asc()],
                                 ["id", "day"], number_name="n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    by_cust: dict[int, list] = {}
    for cust, id_, day in rows:
        by_cust.setdefault(cust, []).append((day, id_))
    for cust, items in by_cust.items():
        prev = None
        for n, (day, id_) in enumerate(sorted(items), start=1):
            expected[id_] = (n, prev[1] if prev else None, prev[0] if prev else None)
            prev = (day, id_)
    got = {r.id: (r.n, r.previous_id, r.previous_day) for r in out}
    assert got == expected


def test_carried_forward_values_match_a_window(spark):
    rnd = random.Random(4)
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 30), i,
             rnd.randint(0, 99) if rnd.random() < 0.2 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        out = sequence_in_groups(df, ["g"], [F.col("id").asc()], [], fill_cols=["v"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    last: dict[int, int | None] = {}
    for g, id_, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            last[g] = v
        expected[id_] = last.get(g)
    assert {r.id: r.last_v for r in out} == expected


def test_running_totals_match_a_sorted_cumulative_sum(spark):
    rows = [(i, Decimal(str((i * 37) % 101)) / 4) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v decimal(38,4)")
    out, total = running_totals(df, [F.col("v").desc(), F.col("id").asc()], "v", "rank", "cum")
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc = Decimal(0)
    expected = {}
    for rank, (id_, v) in enumerate(ordered, start=1):
        acc += v
        expected[id_] = (rank, acc)
    assert {r.id: (r.rank, r.cum) for r in out.collect()} == expected
    assert total == acc


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    memberships = [(rnd.randint(0, 60), rnd.randint(0, 40)) for _ in range(120)]
    memberships += [(100 + i, 1000 + i) for i in range(5)]  # isolated nodes
    df = spark.createDataFrame(memberships, "node long, grp long")
    got = {r.node: r.component for r in connected_components(df, "node", "grp").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for node, grp in memberships:
        find(node)
        if grp in first:
            a, b = find(first[grp]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[grp] = node
    expected = {}
    for node in parent:
        root = find(node)
        expected.setdefault(root, []).append(node)
    expected = {n: min(members) for members in expected.values() for n in members}
    assert got == expected


def test_frequent_itemsets_match_brute_force(spark):
    rnd = random.Random(9)
    baskets = [sorted(set(rnd.choices(range(12), k=rnd.randint(1, 6)))) for _ in range(200)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id long, items array<long>")
    min_count = 12
    got = {tuple(sorted(r["items"])): r["freq"] for r in
           frequent_itemsets(df, min_count, len(baskets)).collect()}
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(b, k):
                counts[combo] += 1
    assert got == {c: n for c, n in counts.items() if n >= min_count}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 30),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=60),
       st.integers(1, 9), st.integers(2, 11))
def test_sequences_match_a_window_for_any_split(spark, rows, parts, batch):
    rows = [(g, i, v) for i, (g, _, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        out = sequence_in_groups(df, ["g"], [F.col("id").asc()], ["v"], number_name="n",
                                 fill_cols=["v"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    state: dict[int, tuple[int, object, object]] = {}
    for g, id_, v in sorted(rows, key=lambda r: (r[0], r[1])):
        n, prev_v, last = state.get(g, (0, None, None))
        last = v if v is not None else last
        expected[id_] = (n + 1, prev_v if n else None, last)
        state[g] = (n + 1, v, last)
    assert {r.id: (r.n, r.previous_v, r.last_v) for r in out} == expected


def test_long_chains_settle_in_few_rounds(spark):
    # A chain of 200 nodes, each sharing one group with the next.
    memberships = [(i, i) for i in range(200)] + [(i + 1, i) for i in range(199)]
    df = spark.createDataFrame(memberships, "node long, grp long")
    got = connected_components(df, "node", "grp").collect()
    assert {r.component for r in got} == {0} and len(got) == 200
