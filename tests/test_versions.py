"""Published versions: overlapping loads, readers that stay, failed loads and comparisons."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from starforge.plans.sales import warehouse
from starforge.sources.tables import Sources
from tests.conftest import rows_of


def test_refreshes_and_counts_run_together(spark, small_dir):
    early = warehouse.full_refresh(spark, small_dir)
    jobs = [warehouse.full_refresh, warehouse.facts_only_refresh, warehouse.warehouse_row_counts]
    with ThreadPoolExecutor(3) as pool:
        full, facts, counts = pool.map(lambda job: rows_of(job(spark, small_dir)), jobs)
    assert rows_of(early) == full and len(facts) == 2 and len(counts) == 12


def test_version_changes_add_up(spark, odd_dir):
    rows = {r.table_name: r for r in warehouse.warehouse_version_changes(spark, odd_dir).collect()}
    assert len(rows) == 9
    assert all(r.rows_before + r.added - r.removed == r.rows_after for r in rows.values())
    assert rows["fact_internet_sales"].added > 0
    stored = {r.table_name: r.row_count for r in warehouse.full_refresh(spark, odd_dir).collect()}
    assert stored == {name: r.rows_after for name, r in rows.items()}


def test_every_line_row_has_an_outcome(spark, odd_dir):
    rows = {r.outcome: r for r in warehouse.fact_load_reconciliation(spark, odd_dir).collect()}
    detail = Sources(spark, odd_dir)["salesorderdetail"]
    assert sum(r.line_rows for r in rows.values()) == detail.count()
    for outcome in ("internet", "reseller"):
        r = rows[outcome]
        assert (r.line_rows, r.units) == (r.fact_rows, r.fact_units) and r.line_rows > 0
        assert r.amount == pytest.approx(r.fact_amount)
    assert rows["repeat"].line_rows == detail.count() - detail.distinct().count()
