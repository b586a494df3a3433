"""Natural-key dimensions: one stacked table, deduplicated except for employees."""

from __future__ import annotations

import json

from starforge.plans.sales import dimensions as dims
from starforge.plans.sales import star
from starforge.sources.tables import Sources


def test_natural_dimensions_hold_every_dimension_row(spark, odd_dir):
    out = star.dims_natural_key(spark, odd_dir)
    counts = {r.dimension: r["count"] for r in out.groupBy("dimension").count().collect()}
    s = Sources(spark, odd_dir)
    assert counts["customer"] == dims.customer_rows(
        s["salescustomer"], s["person"], s["address"]).distinct().count()
    assert counts["product"] == s["product"].select(*dims.PRODUCT_COLUMNS).distinct().count()
    # Employees keep one row per history entry, repeats included.
    assert counts["employee"] == dims.employee_rows(
        s["employee"], s["employeedepartmenthistory"], s["person"]).count()
    sample = out.where("dimension = 'promotion'").first()
    attributes = json.loads(sample.attributes)
    assert "description" in attributes and "|" in sample.natural_key
