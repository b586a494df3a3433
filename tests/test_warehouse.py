"""Loading jobs: refresh idempotence, stored dimensions, partition replacement, batch
merging with replay and resume, schema enforcement and the quarantine tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans.sales import merge, quality, warehouse
from starforge.plans.sales.current import latest_orders
from starforge.plans.sales.star import DIMENSION_NAMES, FACT_NAMES
from starforge.sources.sinks import ParquetStore
from starforge.sources.tables import SchemaMismatch, Sources, conform_exact, read_raw
from starforge.sources.schemas import RAW_SCHEMAS
from tests.conftest import rows_of


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_full_refresh_twice_writes_identical_tables(spark, small_dir):
    root = _fresh("wh-")
    first = warehouse.write_warehouse(Sources(spark, small_dir), root)
    snapshot = {n: rows_of(spark.read.parquet(p)) for n, p in first.items()}
    warehouse.write_warehouse(Sources(spark, small_dir), root)
    again = {n: rows_of(spark.read.parquet(os.path.join(root, n))) for n in first}
    assert snapshot == again
    assert set(first) == set(DIMENSION_NAMES) | set(FACT_NAMES)


def test_facts_only_refresh_reads_dimensions_and_leaves_them(spark, small_dir):
    root = _fresh("wh-")
    warehouse.write_warehouse(Sources(spark, small_dir), root)
    before = {n: sorted(os.listdir(os.path.join(root, n))) for n in DIMENSION_NAMES}
    facts_before = {n: rows_of(spark.read.parquet(os.path.join(root, n))) for n in FACT_NAMES}
    warehouse.refresh_facts(Sources(spark, small_dir), root)
    after = {n: sorted(os.listdir(os.path.join(root, n))) for n in DIMENSION_NAMES}
    assert before == after  # the dimension files were not rewritten
    facts_after = {n: rows_of(spark.read.parquet(os.path.join(root, n))) for n in FACT_NAMES}
    assert facts_before == facts_after


def test_export_rewrites_only_the_months_it_is_given(spark, small_dir):
    from starforge.plans.sales.star import StarSchema
    root = _fresh("export-")
    fact = StarSchema(Sources(spark, small_dir)).fact_internet_sales()
    report = warehouse.export_facts({"fact_internet_sales": fact}, root)
    counts = {(r.order_year, r.order_month): r.row_count for r in report.collect()}
    assert sum(counts.values()) == fact.count()
    year, month = sorted(counts)[0]
    one_month = fact.where(F.floor(F.col("orderdatekey") / 100) == year * 100 + month).limit(1)
    again = warehouse.export_facts({"fact_internet_sales": one_month}, root)
    new_counts = {(r.order_year, r.order_month): r.row_count for r in again.collect()}
    assert new_counts[(year, month)] == 1
    assert {k: v for k, v in new_counts.items() if k != (year, month)} == {
        k: v for k, v in counts.items() if k != (year, month)}


def test_merge_in_steps_with_replay_equals_latest_versions(spark, small_dir):
    header = read_raw(spark, small_dir, "salesorderheader")
    root = _fresh("merge-")
    table = merge.OrderStateTable(spark, root, days_per_commit=30)
    assert table.merge(header, max_batches=10) == 10
    assert table.merge(header, max_batches=55) == 55  # goes on after the merged days
    table.compact()
    assert os.listdir(os.path.join(root, "snapshots"))
    total_days = header.select(F.to_date("modifieddate")).distinct().count()
    assert table.merge(header, max_batches=200) == 200
    table = merge.OrderStateTable(spark, root)
    assert table.merge(header) == total_days - 265
    assert table.merge(header) == 0  # replaying everything is a no-op
    assert rows_of(table.current()) == rows_of(latest_orders(header))


def test_rows_that_land_after_their_day_was_merged_arrive(spark, small_dir):
    header = read_raw(spark, small_dir, "salesorderheader")
    first, second = latest_orders(header).orderBy("salesorderid").limit(2).collect()
    landed = spark.createDataFrame([first], header.schema)
    changed = first.asDict() | {"revisionnumber": first["revisionnumber"] + 1, "status": 6}
    new = second.asDict() | {"modifieddate": first["modifieddate"]}
    later = spark.createDataFrame([changed, new], header.schema)
    for compact in (False, True):
        table = merge.OrderStateTable(spark, _fresh("merge-"))
        assert table.merge(landed) == 1
        if compact:
            table.compact()
        assert table.merge(later) == 1
        assert rows_of(table.current()) == rows_of(later)


def test_text_dates_lose_any_white_space_around_them(spark):
    from starforge.functions.dates import parse_text_date

    df = spark.createDataFrame([("\t1990-02-01\n",), ("\u00a001/02/1990 ",)], "d string")
    assert {str(r[0]) for r in df.select(parse_text_date("d")).collect()} == {"1990-02-01"}


def test_reading_with_a_missing_column_or_wrong_type_fails(spark):
    df = spark.createDataFrame([(1, "x")], "salesorderid long, comment string")
    with pytest.raises(SchemaMismatch, match="missing column"):
        conform_exact(df, RAW_SCHEMAS["salesorderheader"], "salesorderheader")
    bad = spark.createDataFrame([(1, 2, 3)], "specialofferid int, productid long, "
                                "modifieddate long")
    with pytest.raises(SchemaMismatch, match="declared"):
        conform_exact(bad, RAW_SCHEMAS["specialofferproduct"], "specialofferproduct")


def test_quarantine_splits_lines_into_clean_and_quarantined_tables(spark, odd_dir):
    s = Sources(spark, odd_dir)
    classified = quality.classify_lines(s["salesorderdetail"], s["salesorderheader"],
                                        s["product"], s["specialofferproduct"])
    root = _fresh("quarantine-")
    out = quality.quarantine_lines(classified, os.path.join(root, "clean"),
                                   os.path.join(root, "bad"))
    clean = spark.read.parquet(os.path.join(root, "clean"))
    bad = spark.read.parquet(os.path.join(root, "bad"))
    assert clean.count() + bad.count() == s["salesorderdetail"].distinct().count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert out.where(F.col("reason").isNull()).count() == clean.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= set(
        quality.LINE_RULES)


def test_fact_lines_are_unique_and_every_key_resolves(spark, odd_dir):
    from starforge.plans.sales.star import StarSchema
    from starforge.plans.sales.warehouse import check_star_references

    star = StarSchema(Sources(spark, odd_dir), share_current=True)
    for fact in ("fact_internet_sales", "fact_reseller_sales"):
        df = star.table(fact)
        assert df.count() == df.select("salesorderdetailid").distinct().count()
    root = _fresh("wh-")
    warehouse.write_warehouse(Sources(spark, odd_dir), root)
    report = check_star_references(ParquetStore(spark, root)).collect()
    assert report and all(r.orphan_rows == 0 for r in report)
    assert any(r.null_rows > 0 for r in report)  # misses stay, with a null key


def test_month_partitions_are_pruned_on_read(spark, small_dir):
    from starforge.plans.sales.star import StarSchema

    root = _fresh("export-")
    fact = StarSchema(Sources(spark, small_dir)).fact_internet_sales()
    warehouse.export_facts({"fact_internet_sales": fact}, root)
    stored = spark.read.parquet(os.path.join(root, "fact_internet_sales"))
    one_year = stored.where((F.col("order_year") == 2023) & (F.col("order_month") == 5))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        one_year._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert one_year.count() == fact.where(
        F.floor(F.col("orderdatekey") / 100) == 202305).count()
