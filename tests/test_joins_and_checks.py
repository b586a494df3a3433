"""Join helpers and column checks on small rows built here."""

from __future__ import annotations

from starforge.operators.joins import (flatten_hierarchy, join_null_safe, join_pick_first,
                                       join_with_suffixes)
from starforge.operators.quality import (first_failed_rule, foreign_keys_report,
                                         primary_key_report, required_columns_report)
from pyspark.sql import functions as F


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    right = spark.createDataFrame([(None, 7), (None, 8), (1, 9)], "k int, v int")
    out = sorted((r.k if r.k is not None else -1, r.v)
                 for r in join_null_safe(left, right, ["k"]).collect())
    assert out == [(-1, 7), (-1, 8), (1, 9)]  # plain equality would give 2 rows


def test_pick_first_never_multiplies_rows(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "t int, x string")
    right = spark.createDataFrame([(1, 30), (1, 20), (None, 50), (None, 40)], "t int, id int")
    out = {r.x: r.id for r in join_pick_first(left, right, ["t"], "id", null_safe=True)
           .collect()}
    assert out == {"a": 20, "b": 40, "c": None}


def test_suffixes_and_hierarchy(spark):
    product = spark.createDataFrame([(1, "bike", 10)], "productid int, name string, sub int")
    sub = spark.createDataFrame([(10, "road", 100)], "sub int, subname string, cat int")
    cat = spark.createDataFrame([(100, "cycles")], "cat int, catname string")
    flat = flatten_hierarchy(product, [(sub, ["sub"]), (cat, ["cat"])]).first()
    assert (flat.name, flat.subname, flat.catname) == ("bike", "road", "cycles")
    clash = spark.createDataFrame([(1, "other")], "productid int, name string")
    joined = join_with_suffixes(product, clash, ["productid"])
    assert {"name_x", "name_y"} <= set(joined.columns)


def test_key_and_column_reports(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c"), (3, "d")],
                               "id int, name string")
    pk = primary_key_report(df, "t", ["id"]).first()
    assert (pk.row_count, pk.duplicate_keys, pk.null_key_rows) == (5, 1, 1)
    req = {r.column_name: r.null_rows for r in
           required_columns_report(df, "t", ["id", "name"]).collect()}
    assert req == {"id": 1, "name": 1}
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    fk = foreign_keys_report(df, [("id", parent, "id", "t.id->p.id")]).first()
    assert (fk.child_rows, fk.null_rows, fk.orphan_rows) == (5, 1, 1)
    rule = first_failed_rule([("null_id", F.col("id").isNull()),
                              ("no_name", F.col("name").isNull())])
    got = sorted(str(r.r) for r in df.select(rule.alias("r")).collect())
    assert got == ["None", "None", "None", "no_name", "null_id"]
