"""Current state of orders and order lines.

Headers arrive in revisions (rows equal in salesorderid and revisionnumber are copies);
lines arrive in versions by modifieddate (rows equal in salesorderdetailid and
modifieddate are copies) and sometimes repeat exactly. Every report over "current lines"
starts here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.money import line_amount_exact
from starforge.operators.versions import latest_per_key


def latest_orders(header: DataFrame) -> DataFrame:
    """One row per salesorderid: its highest revisionnumber."""
    return latest_per_key(header, ["salesorderid"], [F.col("revisionnumber").desc()])


def latest_lines(detail: DataFrame) -> DataFrame:
    """One row per salesorderdetailid: its latest modifieddate (copies collapse)."""
    return latest_per_key(detail, ["salesorderdetailid"], [F.col("modifieddate").desc()])


def channel(flag: str = "onlineorderflag"):
    """'online', 'reseller' or 'unknown' from the online-order flag."""
    c = F.col(flag)
    return F.when(c, "online").when(~c, "reseller").otherwise("unknown")


def current_lines(header: DataFrame, detail: DataFrame,
                  header_columns: list[str] | None = None,
                  line_columns: list[str] | None = None) -> DataFrame:
    """Latest line versions inner-joined on salesorderid to latest order versions.

    Adds `amount` (exact orderqty × unitprice × (1 − unitpricediscount), null when the
    price is null). Columns are pruned before the join so the shuffle carries only what
    the report needs.
    """
    hcols = header_columns or ["orderdate", "territoryid", "onlineorderflag"]
    lcols = line_columns or ["salesorderdetailid", "orderqty", "productid", "specialofferid",
                             "unitprice", "unitpricediscount"]
    orders = latest_orders(header.select("salesorderid", "revisionnumber", *[
        c for c in hcols if c not in ("salesorderid", "revisionnumber")]))
    lines = latest_lines(detail.select("salesorderid", "modifieddate", *[
        c for c in lcols if c not in ("salesorderid", "modifieddate")]))
    joined = lines.join(orders.drop("revisionnumber"), "salesorderid", "inner")
    return joined.withColumn("amount", line_amount_exact())


def with_order_periods(df: DataFrame, date_col: str = "orderdate") -> DataFrame:
    """Add order_month (first day of the month) and order_year."""
    return df.withColumns({
        "order_month": month_start(date_col),
        "order_year": F.year(date_col),
    })
