"""Quality jobs over the raw order tables: keys, references, line rules and lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import elapsed, month_start
from starforge.functions.money import line_amount_exact
from starforge.operators.quality import (first_failed_rule, foreign_keys_report,
                                         primary_key_report, required_columns_report,
                                         union_all)
from starforge.plans.sales.current import latest_lines, latest_orders
from starforge.sources.schemas import (FOREIGN_KEYS, PRIMARY_KEYS, RAW_TABLES,
                                      REQUIRED_COLUMNS)
from starforge.sources.sinks import dataset_root, write_table
from starforge.sources.tables import Sources


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key violations per raw table: repeated key values and null key parts."""
    s = Sources(spark, base_dir)
    return union_all([primary_key_report(s[t], t, list(PRIMARY_KEYS[t])) for t in RAW_TABLES])


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and orphan child rows for each declared reference between raw tables."""
    s = Sources(spark, base_dir)
    return union_all([
        foreign_keys_report(s[table], [
            (ccol, s[parent], pcol, f"{child}.{ccol}->{parent}.{pcol}")
            for child, ccol, parent, pcol in FOREIGN_KEYS if child == table])
        for table in dict.fromkeys(child for child, *_ in FOREIGN_KEYS)])


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in the columns each raw table declares NOT NULL, one row per column.

    Each table is scanned once, counting every required column in the same pass.
    """
    s = Sources(spark, base_dir)
    return union_all([required_columns_report(s[t], t, list(REQUIRED_COLUMNS[t]))
                      for t in RAW_TABLES])


LINE_RULES = ("orphan_order", "bad_quantity", "missing_price", "bad_discount",
              "unknown_product", "offer_not_for_product")


def classify_lines(detail: DataFrame, header: DataFrame, product: DataFrame,
                   offer_product: DataFrame) -> DataFrame:
    """Distinct line rows with `reason`: the first rule they fail, or null.

    Membership tests are left joins to the distinct key sets of the reference tables;
    each key set holds one row per key, so a line is never multiplied.
    """
    lines = detail.distinct()
    orders = header.select("salesorderid").distinct().withColumn("__has_order", F.lit(True))
    products = product.select("productid").distinct().withColumn("__has_product", F.lit(True))
    links = (offer_product.select("specialofferid", "productid").distinct()
             .withColumn("__has_link", F.lit(True)))
    marked = (lines.join(orders, "salesorderid", "left")
              .join(products, "productid", "left")
              .join(links, ["specialofferid", "productid"], "left"))
    reason = first_failed_rule([
        ("orphan_order", F.col("__has_order").isNull()),
        ("bad_quantity", F.col("orderqty") <= 0),
        ("missing_price", F.col("unitprice").isNull()),
        ("bad_discount", (F.col("unitpricediscount") < 0) | (F.col("unitpricediscount") > 1)),
        ("unknown_product", F.col("__has_product").isNull()),
        ("offer_not_for_product", F.col("__has_link").isNull()),
    ])
    return marked.withColumn("reason", reason).select(*detail.columns, "reason")


def quarantine_lines(classified: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to `clean_path` and failing rows with reason to `quarantine_path`.

    The classified rows are stored once and both outputs are read from that copy, so the
    classification runs once. Returns the stored (salesorderdetailid, modifieddate,
    reason) rows.
    """
    staged = os.path.join(os.path.dirname(clean_path.rstrip("/")), "_classified")
    write_table(classified, staged)
    stored = classified.sparkSession.read.parquet(staged)
    write_table(stored.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(stored.where(F.col("reason").isNotNull()), quarantine_path)
    return stored.select("salesorderdetailid", "modifieddate", "reason")


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate order lines; clean lines and quarantined lines go to separate tables."""
    s = Sources(spark, base_dir)
    classified = classify_lines(s["salesorderdetail"], s["salesorderheader"], s["product"],
                                s["specialofferproduct"])
    root = dataset_root(spark, base_dir, "quarantine_order_lines")
    return quarantine_lines(classified, os.path.join(root, "clean_order_lines"),
                            os.path.join(root, "quarantined_order_lines"))


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose header subtotal disagrees with the sum of their current lines.

    Lines are reduced to one row per order before meeting the orders.
    """
    s = Sources(spark, base_dir)
    orders = latest_orders(s["salesorderheader"].select("salesorderid", "revisionnumber",
                                                        "subtotal"))
    lines = latest_lines(s["salesorderdetail"].select(
        "salesorderid", "salesorderdetailid", "modifieddate", "orderqty", "unitprice",
        "unitpricediscount"))
    per_order = (lines.withColumn("amount", line_amount_exact())
                 .groupBy("salesorderid")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum("amount").alias("total"),
                      F.count_if(F.col("unitprice").isNull()).alias("null_prices")))
    joined = orders.join(per_order, "salesorderid", "left")
    line_total = F.when(F.col("line_count").isNull() | (F.col("null_prices") > 0), None
                        ).otherwise(F.col("total")).cast("decimal(38,8)")
    out = joined.select("salesorderid", "subtotal",
                        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
                        line_total.alias("line_total"))
    # 28 digits on both sides leave the difference all 8 decimals.
    subtotal, total = (F.col(c).cast("decimal(28,8)") for c in ("subtotal", "line_total"))
    out = out.withColumn("difference", (subtotal - total).cast("decimal(38,8)"))
    return out.where(F.col("line_total").isNull() | (F.abs(F.col("difference")) > 0.01))


def offer_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines whose special offer did not apply on the order date or quantity."""
    s = Sources(spark, base_dir)
    orders = latest_orders(s["salesorderheader"].select("salesorderid", "revisionnumber",
                                                        "orderdate"))
    lines = latest_lines(s["salesorderdetail"].select(
        "salesorderid", "salesorderdetailid", "modifieddate", "specialofferid", "orderqty"))
    offers = s["specialoffer"].select("specialofferid", "startdate", "enddate", "minqty",
                                      "maxqty")
    joined = lines.join(orders, "salesorderid", "inner").join(offers, "specialofferid", "inner")
    date_bad = (F.col("orderdate") < F.col("startdate")) | (F.col("orderdate") > F.col("enddate"))
    qty_bad = (F.col("orderqty") < F.col("minqty")) | (
        F.col("maxqty").isNotNull() & (F.col("orderqty") > F.col("maxqty")))
    rules = F.filter(F.array(F.when(date_bad, F.lit("date")), F.when(qty_bad, F.lit("quantity"))),
                     lambda r: r.isNotNull())
    return joined.select("salesorderdetailid", "specialofferid",
                         F.explode(rules).alias("rule"))


def late_arrivals_report(spark: SparkSession, base_dir: str,
                         late_after_days: int = 30) -> DataFrame:
    """Header versions and line rows written more than 30 days after their order date."""
    s = Sources(spark, base_dir)
    header = s["salesorderheader"]
    limit = F.make_dt_interval(F.lit(late_after_days))

    def summarise(rows: DataFrame, table: str) -> DataFrame:
        return (rows.withColumn("order_month", month_start("orderdate"))
                .groupBy("order_month")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("modifieddate") > F.col("orderdate") + limit)
                     .alias("late_rows"),
                     F.max(elapsed("DAY", "orderdate", "modifieddate")).cast("bigint")
                     .alias("max_delay_days"))
                .select(F.lit(table).alias("table_name"), "order_month", "row_count",
                        "late_rows", "max_delay_days"))

    headers = header.distinct().select("orderdate", "modifieddate")
    orders = latest_orders(header.select("salesorderid", "revisionnumber", "orderdate"))
    lines = (s["salesorderdetail"].distinct().select("salesorderid", "modifieddate")
             .join(orders.select("salesorderid", "orderdate"), "salesorderid", "inner"))
    return summarise(headers, "salesorderheader").unionByName(
        summarise(lines, "salesorderdetail"))


def latest_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order line: its latest version, all nine columns."""
    return latest_lines(Sources(spark, base_dir)["salesorderdetail"])
