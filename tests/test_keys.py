"""Surrogate keys: gap-free, order-defined, independent of partitioning; lookups."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.keys import (add_surrogate_key, append_with_keys, key_map,
                                      lookup_key)

SCHEMA = "id long, name string, amount int"


def _keys(df, key="k"):
    return {tuple(r[1:]): r[0] for r in df.select(key, *[c for c in df.columns if c != key])
            .collect()}


def test_keys_are_one_to_n_in_column_order_with_nulls_last(spark):
    rows = [(2, "b", None), (1, None, 5), (1, "a", 3), (None, "z", 1), (1, "a", 3),
            (1, "é", 1), (1, "f", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    keyed = add_surrogate_key(df, "k").orderBy("k").collect()
    assert [r.k for r in keyed] == list(range(1, 7))
    assert keyed[0].k == 1 and keyed[0].name == "a"
    # Strings compare by code point: 'f' (U+0066) sorts before 'é' (U+00E9).
    names = [r.name for r in keyed if r.id == 1]
    assert names == ["a", "f", "é", None]
    assert keyed[-1].id is None  # a null id sorts last


def test_same_keys_whatever_the_partitioning(spark):
    data = [(i % 37, f"n{i % 11}", i % 5) for i in range(500)]
    one = spark.createDataFrame(data, SCHEMA).repartition(1)
    seven = spark.createDataFrame(data, SCHEMA).repartition(7)
    assert _keys(add_surrogate_key(one, "k")) == _keys(add_surrogate_key(seven, "k"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", None])),
                max_size=40), st.integers(1, 6))
def test_keys_cover_one_to_n_exactly(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    keys = sorted(r.k for r in add_surrogate_key(df, "k").collect())
    assert keys == list(range(1, len(set(rows)) + 1))


def test_empty_input_gives_empty_keyed_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = add_surrogate_key(df, "k")
    assert out.columns == ["k", "id", "name", "amount"]
    assert out.count() == 0


def test_append_keeps_existing_keys_and_continues_numbering(spark):
    existing = add_surrogate_key(spark.createDataFrame([(1, "a", None), (2, "b", 1)], SCHEMA),
                                 "k")
    candidates = spark.createDataFrame([(1, "a", None), (0, "c", 2), (3, None, 1)], SCHEMA)
    out = {tuple(r[1:]): r.k for r in append_with_keys(existing, candidates, "k").collect()}
    assert out[(1, "a", None)] == 1 and out[(2, "b", 1)] == 2  # unchanged, null == null
    assert out[(0, "c", 2)] == 3 and out[(3, None, 1)] == 4
    assert len(out) == 4


def test_lookup_takes_lowest_key_and_never_multiplies_rows(spark):
    dim = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "k long, nk long")
    fact = spark.createDataFrame([(10,), (10,), (20,), (30,), (None,)], "nk long")
    out = lookup_key(fact, key_map(dim, ["nk"], "k"), ["nk"], ["nk"], "k")
    got = sorted((r.nk if r.nk is not None else -1, r.k if r.k is not None else -1)
                 for r in out.collect())
    assert got == [(-1, -1), (10, 1), (10, 1), (20, 3), (30, -1)]


def test_numbering_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("a"))
    plan = add_surrogate_key(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=25),
       st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "c", None])), max_size=25))
def test_append_keeps_old_keys_and_numbers_new_rows_contiguously(spark, old, new):
    schema = "x int, y string"
    existing = add_surrogate_key(spark.createDataFrame(old, schema), "k")
    before = {(r.x, r.y): r.k for r in existing.collect()}
    out = {(r.x, r.y): r.k for r in
           append_with_keys(existing, spark.createDataFrame(new, schema), "k").collect()}
    assert {key: out[key] for key in before} == before
    added = sorted(v for key, v in out.items() if key not in before)
    start = max(before.values(), default=0)
    assert added == list(range(start + 1, start + 1 + len(set(new) - set(before))))


def test_keys_are_stable_across_actions(spark):
    # Each action re-reads the stored, sorted partitions, so a re-run task (for example
    # after a lost executor) sees the same rows in the same order and gives the same keys.
    df = spark.range(3000).select((F.col("id") * 7919 % 1009).alias("a"))
    keyed = add_surrogate_key(df.repartition(5), "k")
    first = {r.a: r.k for r in keyed.collect()}
    second = {r.a: r.k for r in keyed.collect()}
    assert first == second and sorted(first.values()) == list(range(1, 1010))
