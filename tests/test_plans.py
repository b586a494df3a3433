"""Physical-plan checks: no Python in the star-schema hot path, no cartesian products,
pruned scans, pushed filters and a partial group limit before the version shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starforge.plans.sales import quality, reports, star, warehouse
from starforge.session import apply_defaults
from starforge.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [star.fact_internet_sales, star.fact_reseller_sales,
                                 reports.revenue_by_territory_month, reports.sales_cube,
                                 quality.check_foreign_keys, reports.customer_pareto,
                                 reports.customer_order_intervals])
def test_no_python_and_no_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, small_dir):
    df = reports.revenue_by_territory_month(spark, small_dir)
    text = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    detail_schema = [line for line in text.splitlines()
                     if "ReadSchema" in line and "salesorderdetailid" in line]
    assert detail_schema and "carriertrackingnumber" not in detail_schema[0]
    header_schema = [line for line in text.splitlines()
                     if "ReadSchema" in line and "revisionnumber" in line]
    assert header_schema and "comment" not in header_schema[0]


def test_filters_reach_the_scan(spark, small_dir):
    df = star.dim_customer(spark, small_dir)
    # The keyed dimension is read back from its checkpoint; its source plan filters
    # store-less customers at the Parquet scan.
    from starforge.plans.sales.dimensions import customer_rows
    from starforge.sources.tables import Sources
    s = Sources(spark, small_dir)
    rows = customer_rows(s["salescustomer"], s["person"], s["address"])
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNull(storeid)" in text
    assert df.count() > 0


def test_latest_versions_limit_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.revenue_by_territory_month(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    reports.customer_pareto, reports.customer_order_intervals, reports.territory_running_revenue,
    reports.top_products_by_revenue, reports.product_rank_in_subcategory,
    reports.store_sales_ranking, reports.customer_cohort_retention, reports.freight_allocation,
    quality.check_primary_keys, star.dim_customer])
def test_no_window_over_the_whole_table(spark, small_dir, job):
    assert not _has_global_window(_plan(job(spark, small_dir)))


def _has_global_window(plan: str) -> bool:
    """True when a window's input comes through a single-partition exchange.

    Such a window runs in one task. Global aggregates, which exchange one partial row per
    task into a single partition, are fine and are not windows.
    """
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            for below in lines[i + 1:]:
                if "Exchange" in below:
                    if "SinglePartition" in below:
                        return True
                    break
    return False


def test_global_window_detector_sees_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _has_global_window(_plan(df))


def test_large_tables_are_not_broadcast(spark):
    # Sorted ids shrink to a small part of their size when stored, but a broadcast unpacks them.
    apply_defaults(spark)
    keys = spark.range(1_000_000).groupBy("id").agg(F.max("id").alias("key"))
    joined = spark.range(1_000_000).join(keys, "id").agg(F.count("key"))
    assert joined.collect()[0][0] == 1_000_000
    assert "BroadcastHashJoin" not in _plan(joined)


def test_line_outcomes_read_and_deal_the_lines_once(spark, small_dir):
    s = Sources(spark, small_dir)
    plan = _plan(warehouse.line_outcomes(s["salesorderheader"], s["salesorderdetail"],
                                         s["salescustomer"]))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "salesorderdetailid" in line]
    dealt = [line for line in plan.splitlines() if re.search(r"hashpartitioning\(salesorderdetailid", line)]
    assert len(scans) == len(dealt) == 1
