"""Sales reports over current order lines and over the star schema.

Money is summed exactly (DECIMAL) and cast to double only in the final projection, so
figures do not depend on how rows were partitioned. Every report takes `(spark,
base_dir)` and returns a DataFrame; the building blocks it uses (current lines, the star
schema) take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import days_between, month_start
from starforge.functions.money import (as_double, line_amount_exact, line_discount_exact,
                                       line_gross_exact)
from starforge.operators.sequences import running_totals, sequence_in_groups
from starforge.plans.sales.current import (channel, current_lines, latest_orders,
                                           with_order_periods)
from starforge.plans.sales.star import StarSchema
from starforge.sources.tables import Sources

AS_OF = dt.date(2025, 1, 1)


def _amount_sum(name: str = "revenue", col: str = "amount"):
    return as_double(F.sum(col)).alias(name)


# ---------------------------------------------------------------- star-schema reports


def online_units_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold online by product category and order year, from the star schema."""
    star = StarSchema(Sources(spark, base_dir))
    fact = star.fact_with_keys("fact_internet_sales", ["product_key"])
    product = star.dim_product().select("product_key", "productcategoryname")
    joined = fact.join(product, "product_key", "left")
    return (joined.withColumn("order_year", F.floor(F.col("orderdatekey") / 10000).cast("int"))
            .groupBy("productcategoryname", "order_year")
            .agg(F.sum("orderqty").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def reseller_sales_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller orders, lines, units and sales per salesperson and order year."""
    star = StarSchema(Sources(spark, base_dir))
    fact = star.fact_with_keys("fact_reseller_sales", ["employee_key"])
    emp = star.dim_employee().select("employee_key", "employeekey")
    joined = fact.join(emp, "employee_key", "left").withColumn("amount", line_amount_exact())
    return (joined.withColumn("order_year", F.floor(F.col("orderdatekey") / 10000).cast("int"))
            .groupBy("employeekey", "order_year")
            .agg(F.count_distinct("salesorderid").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("orderqty").cast("bigint").alias("units"),
                 _amount_sum("sales")))


def salesperson_quota_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly reseller sales of each salesperson against their stored sales quota."""
    src = Sources(spark, base_dir)
    star = StarSchema(src)
    fact = star.fact_with_keys("fact_reseller_sales", ["employee_key"])
    emp = star.dim_employee().select("employee_key", "employeekey")
    sales = (fact.join(emp, "employee_key", "inner")
             .where(F.col("employeekey").isNotNull())
             .withColumn("amount", line_amount_exact())
             .withColumn("order_year", F.floor(F.col("orderdatekey") / 10000).cast("int"))
             .groupBy("employeekey", "order_year")
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("sales_exact")))
    quota = src["employee"].select(F.col("businessentityid").alias("employeekey"),
                                   "salesquota")
    out = sales.join(quota, "employeekey", "left")
    attainment = F.when((F.col("salesquota").isNull()) | (F.col("salesquota") == 0), None
                        ).otherwise(F.col("sales_exact").cast("double")
                                    / F.col("salesquota").cast("double"))
    return out.select("employeekey", "order_year",
                      F.col("sales_exact").cast("double").alias("sales"), "salesquota",
                      attainment.alias("attainment"))


def store_sales_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five stores with the highest reseller revenue in each territory."""
    star = StarSchema(Sources(spark, base_dir))
    fact = star.fact_with_keys("fact_reseller_sales", ["reseller_key", "territory_key"])
    res = star.dim_reseller().select("reseller_key", "storeid", "name")
    ter = star.dim_sales_territory().select("territory_key", "territoryid")
    joined = (fact.join(res, "reseller_key", "left").join(ter, "territory_key", "left")
              .where(F.col("storeid").isNotNull())
              .withColumn("amount", line_amount_exact()))
    per_store = (joined.groupBy("territoryid", "storeid", "name")
                 .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue_exact")))
    w = Window.partitionBy("territoryid").orderBy(F.col("revenue_exact").desc(),
                                                  F.col("storeid").asc())
    ranked = per_store.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return ranked.select("territoryid", F.col("rank").cast("int"), "storeid", "name",
                         F.col("revenue_exact").cast("double").alias("revenue"))


# ---------------------------------------------------------- current-line reports


def _src(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(spark, base_dir)


def revenue_by_territory_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per territory, channel and order month."""
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    return (lines.withColumn("channel", channel())
            .groupBy("territoryid", "channel", "order_month")
            .agg(F.count_distinct("salesorderid").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("orderqty").cast("bigint").alias("units"),
                 _amount_sum()))


def top_products_by_revenue(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The ten best-selling products by revenue per product category and order year."""
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    product = s["product"].select("productid", "productcategoryname")
    per_product = (lines.join(product, "productid", "inner")
                   .groupBy("productcategoryname", "order_year", "productid")
                   .agg(F.sum("amount").alias("revenue_exact"))
                   .where(F.col("revenue_exact").isNotNull()))
    w = Window.partitionBy("productcategoryname", "order_year").orderBy(
        F.col("revenue_exact").desc(), F.col("productid").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("productcategoryname", F.col("order_year").cast("int"),
                         F.col("rank").cast("int"), "productid",
                         F.col("revenue_exact").cast("double").alias("revenue"))


def promotion_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units, gross sales and discount given per special offer."""
    s = _src(spark, base_dir)
    lines = current_lines(s["salesorderheader"], s["salesorderdetail"])
    agg = (lines.withColumns({"gross": line_gross_exact(), "disc": line_discount_exact()})
           .groupBy("specialofferid")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("orderqty").cast("bigint").alias("units"),
                F.sum("gross").alias("g"), F.sum("disc").alias("d")))
    offers = s["specialoffer"].select("specialofferid", "description")
    return agg.join(offers, "specialofferid", "left").select(
        "specialofferid", "description", "lines", "units",
        F.col("g").cast("double").alias("gross"), F.col("d").cast("double").alias("discount"),
        (F.col("g") - F.col("d")).cast("double").alias("net"))


def freight_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread each order's freight over its current lines in proportion to line amount.

    Order totals are a grouped aggregate joined back on salesorderid rather than a window,
    so an order with a huge number of lines is summed map-side and its lines are split
    over several tasks by the skew-join handling; both steps reuse the partitioning on
    salesorderid that the line–order join already produced.
    """
    s = _src(spark, base_dir)
    lines = current_lines(s["salesorderheader"], s["salesorderdetail"],
                          header_columns=["freight"])
    totals = lines.groupBy("salesorderid").agg(
        F.sum("amount").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("n"))
    joined = lines.join(totals, "salesorderid", "inner")
    freight = F.col("freight").cast("double")
    proportional = freight * F.col("amount").cast("double") / F.col("total").cast("double")
    even = freight / F.col("n")
    allocated = F.when((F.col("nulls") > 0) | F.col("total").isNull() | (F.col("total") <= 0),
                       even).otherwise(proportional)
    return joined.select("salesorderid", "salesorderdetailid",
                         F.col("amount").cast("double").alias("amount"),
                         allocated.alias("allocated_freight"))


def product_hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and revenue rolled up product → subcategory → category → grand total."""
    s = _src(spark, base_dir)
    lines = current_lines(s["salesorderheader"], s["salesorderdetail"])
    product = s["product"].select("productid", "productcategoryname", "productsubcategoryname")
    joined = lines.join(product, "productid", "inner")
    rolled = (joined.rollup("productcategoryname", "productsubcategoryname", "productid")
              .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("lines"),
                   _amount_sum()))
    level = (F.when(F.col("gid") == 0, "product").when(F.col("gid") == 1, "subcategory")
             .when(F.col("gid") == 3, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "productcategoryname", "productsubcategoryname",
                         "productid", "lines", "revenue")


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and revenue for every combination of territory group, channel and year."""
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    groups = s["salesterritory"].select("territoryid", F.col("group").alias("territory_group"))
    joined = (lines.join(groups, "territoryid", "left").withColumn("channel", channel()))
    return (joined.cube("territory_group", "channel", "order_year")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).alias("lines"), _amount_sum())
            .select("territory_group", "channel", F.col("order_year").cast("int"),
                    "grouping_id", "lines", "revenue"))


CATEGORY_COLUMNS = {"Cycles": "cycles", "Parts": "parts", "Apparel": "apparel", "Gear": "gear"}


def monthly_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with one column per product category (other for the rest)."""
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    product = s["product"].select("productid", "productcategoryname")
    joined = lines.join(product, "productid", "left")
    bucket = F.coalesce(
        *[F.when(F.col("productcategoryname") == k, F.lit(v)) for k, v in
          CATEGORY_COLUMNS.items()], F.lit("other"))
    values = list(CATEGORY_COLUMNS.values()) + ["other"]
    pivoted = (joined.withColumn("bucket", bucket).groupBy("order_month")
               .pivot("bucket", values).agg(F.sum("amount")))
    return pivoted.select("order_month", *[
        F.coalesce(F.col(v), F.lit(0)).cast("double").alias(v) for v in values])


def territory_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per territory with running total and share of the calendar year.

    The windows run on the monthly aggregate (territories × months), not on lines.
    """
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    monthly = (lines.groupBy("territoryid", "order_month")
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("rev")))
    running_w = (Window.partitionBy("territoryid").orderBy("order_month")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    year_w = Window.partitionBy("territoryid", F.year("order_month"))
    year_total = F.sum("rev").over(year_w)
    share = F.when(year_total == 0, None).otherwise(
        F.col("rev").cast("double") / year_total.cast("double"))
    return monthly.select("territoryid", "order_month", F.col("rev").cast("double").alias("revenue"),
                          F.sum("rev").over(running_w).cast("double").alias("running_revenue"),
                          share.alias("share_of_year"))


def product_rank_in_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank products by all-time revenue within their subcategory, with their share."""
    s = _src(spark, base_dir)
    lines = current_lines(s["salesorderheader"], s["salesorderdetail"])
    product = s["product"].select("productid", "productsubcategoryid")
    per_product = (lines.join(product, "productid", "inner")
                   .groupBy("productsubcategoryid", "productid")
                   .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("rev")))
    w = Window.partitionBy("productsubcategoryid").orderBy(F.col("rev").desc())
    sub_total = F.sum("rev").over(Window.partitionBy("productsubcategoryid"))
    share = F.when(sub_total == 0, None).otherwise(
        F.col("rev").cast("double") / sub_total.cast("double"))
    return per_product.select("productsubcategoryid", "productid",
                              F.col("rev").cast("double").alias("revenue"),
                              F.dense_rank().over(w).cast("int").alias("revenue_rank"),
                              share.alias("share"))


def category_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue per product category and its growth over the previous year."""
    s = _src(spark, base_dir)
    lines = with_order_periods(current_lines(s["salesorderheader"], s["salesorderdetail"]))
    product = s["product"].select("productid", "productcategoryname")
    yearly = (lines.join(product, "productid", "left")
              .groupBy("productcategoryname", "order_year")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("rev")))
    prev = yearly.select(F.col("productcategoryname").alias("prev_category"),
                         (F.col("order_year") + 1).alias("prev_year"),
                         F.col("rev").alias("prev_rev"))
    # The null category is a category of its own, so the match is null-safe.
    cond = (F.col("productcategoryname").eqNullSafe(F.col("prev_category"))
            & (F.col("order_year") == F.col("prev_year")))
    joined = yearly.join(prev, cond, "left")
    growth = F.when(F.col("prev_rev").isNull() | (F.col("prev_rev") == 0), None).otherwise(
        F.col("rev").cast("double") / F.col("prev_rev").cast("double") - 1)
    return joined.select("productcategoryname", F.col("order_year").cast("int"),
                         F.col("rev").cast("double").alias("revenue"),
                         F.col("prev_rev").cast("double").alias("previous_revenue"),
                         growth.alias("growth"))


# ------------------------------------------------------------------ order reports


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every ordering customer."""
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "customerid", "orderdate", "totaldue"))
    agg = orders.groupBy("customerid").agg(
        F.max("orderdate").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.sum("totaldue").cast("decimal(38,4)").alias("monetary"))
    return agg.select("customerid", "last_order",
                      F.datediff(F.lit(AS_OF), F.to_date("last_order")).alias("recency_days"),
                      "frequency", "monetary")


def customer_order_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's position in its customer's history and days since the previous one.

    Uses the skew-safe sequence operator: a customer with a large share of all orders is
    spread over several tasks instead of one window partition.
    """
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "customerid", "orderdate")).drop("revisionnumber")
    seq = sequence_in_groups(orders, ["customerid"],
                             [F.col("orderdate").asc(), F.col("salesorderid").asc()],
                             ["salesorderid", "orderdate"], number_name="order_number")
    return seq.select("customerid", "salesorderid", "orderdate",
                      F.col("order_number").cast("int"),
                      F.col("previous_salesorderid").alias("previous_orderid"),
                      days_between("previous_orderdate", "orderdate").alias("days_since_previous"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention of cohorts defined by each customer's first order month."""
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "customerid", "orderdate"))
    active = orders.select("customerid", month_start("orderdate").alias("month")).distinct()
    cohorts = active.groupBy("customerid").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "customerid", "inner")
                .groupBy("cohort_month", "month")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    out = activity.join(sizes, "cohort_month", "inner")
    return out.select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                      "active_customers", "cohort_size",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ranked by revenue with cumulative share and the top-80% group.

    The global ranking and running sum use the distributed running-total operator, never
    a single-partition window.
    """
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "customerid", "totaldue"))
    per_customer = orders.groupBy("customerid").agg(
        F.sum("totaldue").cast("decimal(38,4)").alias("revenue"))
    ranked, total = running_totals(per_customer, [F.col("revenue").desc(),
                                                  F.col("customerid").asc()],
                                   "revenue", "rank", "cum_revenue")
    total_lit = F.lit(float(total)) if total else F.lit(None).cast("double")
    share = F.col("cum_revenue").cast("double") / total_lit
    above = (F.col("cum_revenue") - F.col("revenue")).cast("double") / total_lit
    return ranked.select("customerid", "revenue", "rank", share.alias("cumulative_share"),
                         (above < 0.8).alias("top80"))


def shipping_lead_time_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-to-ship lead time and late shipments per territory and order year."""
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "territoryid", "orderdate", "duedate", "shipdate"))
    shipped = orders.where(F.col("shipdate").isNotNull()).withColumn(
        "lead", days_between("orderdate", "shipdate"))
    return (shipped.groupBy("territoryid", F.year("orderdate").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("lead").alias("avg_lead_days"),
                 F.max("lead").cast("int").alias("max_lead_days"),
                 F.sum((F.col("shipdate") > F.col("duedate")).cast("int")).cast("bigint")
                 .alias("late_orders"))
            .select("territoryid", F.col("order_year").cast("int"), "orders", "avg_lead_days",
                    "max_lead_days", "late_orders"))


# Order status codes and their names (1-3 are open orders).
ORDER_STATUS_NAMES = {1: "in process", 2: "approved", 3: "backordered", 4: "rejected",
                      5: "shipped", 6: "cancelled"}


def order_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amounts per order month and current status.

    Orders are taken at their newest revision; status_name spells out the status code
    (codes without a name keep a null name).
    """
    orders = latest_orders(_src(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "orderdate", "status", "totaldue"))
    names = F.create_map(*[x for code, name in ORDER_STATUS_NAMES.items()
                           for x in (F.lit(code), F.lit(name))])
    return (orders.groupBy(month_start("orderdate").alias("order_month"), "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("totaldue").cast("decimal(38,4)").alias("totaldue"))
            .select("order_month", "status", names[F.col("status")].alias("status_name"),
                    "orders", "totaldue"))
