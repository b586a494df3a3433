"""Loading the warehouse: full refresh, facts-only refresh, counts and monthly exports.

A full refresh builds the seven dimensions, writes them, then keys both facts against
the dimensions *as written* (read back from storage), so stored facts and stored
dimensions always agree. Counts are taken from the written tables, not from a second
build. The jobs publish the nine tables together as a version: refreshes, counts and earlier
results never disturb each other, and a failed refresh leaves the version before it in use.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.money import line_amount_exact
from starforge.operators.keys import append_with_keys
from starforge.operators.quality import foreign_keys_report, union_all
from starforge.plans.sales import dimensions as dims
from starforge.plans.sales.current import latest_orders
from starforge.plans.sales.star import DIMENSION_NAMES, FACT_NAMES, StarSchema
from starforge.sources.schemas import RAW_TABLES
from starforge.sources.sinks import JdbcStore, ParquetStore, dataset_root
from starforge.sources.tables import Sources
from starforge.sources.versions import Version, VersionedStore


def _count_rows(store, names, kinds: dict[str, str]) -> DataFrame:
    """Row counts of the tables as stored, one row per table."""
    return union_all([
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(kinds[name]).alias("kind"), "row_count")
        for name in names])


def _store(sources: Sources, target) -> ParquetStore | JdbcStore:
    return ParquetStore(sources.spark, target) if isinstance(target, str) else target


def write_warehouse(sources: Sources, target) -> dict[str, str]:
    """Build and write the seven dimensions, then both facts keyed against them.

    `target` is a folder (Parquet tables) or a store such as `JdbcStore`. Returns table
    name → location. Dimensions are written first; facts are built from the dimension
    tables read back from the target.
    """
    store = _store(sources, target)
    built = StarSchema(sources)
    locations = _write_concurrently(built, DIMENSION_NAMES, store)
    stored = {name: store.read(name) for name in DIMENSION_NAMES}
    keyed = StarSchema(sources, dimensions=stored, share_current=True)
    locations.update(_write_concurrently(keyed, FACT_NAMES, store))
    return locations


def _write_concurrently(star: StarSchema, names, store) -> dict[str, str]:
    """Build and write independent tables from separate threads so their jobs overlap."""
    def build_and_write(name: str) -> tuple[str, str]:
        return name, store.write(name, star.table(name))

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(pool.map(build_and_write, names))


def refresh_facts(sources: Sources, target) -> dict[str, str]:
    """Rebuild both facts against the dimension tables stored in `target`.

    The dimensions are only read; they are left untouched.
    """
    store = _store(sources, target)
    stored = {name: store.read(name) for name in DIMENSION_NAMES}
    return _write_concurrently(StarSchema(sources, dimensions=stored, share_current=True),
                               FACT_NAMES, store)


KINDS = {**{n: "dimension" for n in DIMENSION_NAMES}, **{n: "fact" for n in FACT_NAMES}}


def publish_warehouse(sources: Sources, store: VersionedStore) -> Version:
    """Build all nine tables and publish them as the next version."""
    draft = store.draft()
    write_warehouse(sources, draft)
    return draft.publish()


def publish_facts(sources: Sources, store: VersionedStore) -> Version:
    """Publish new facts beside the dimensions of the latest version, which stay as they are."""
    draft = store.draft(store.latest())
    refresh_facts(sources, draft)
    return draft.publish()


def stored_warehouse(spark: SparkSession, base_dir: str) -> Version:
    """The latest published warehouse of this input; the first call publishes one."""
    store = VersionedStore(spark, dataset_root(spark, base_dir, "warehouse"))
    return store.latest() or publish_warehouse(Sources(spark, base_dir), store)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the star schema from the raw tables and report the row counts written."""
    sources = Sources(spark, base_dir)
    sources.register_views()
    store = VersionedStore(spark, dataset_root(spark, base_dir, "warehouse"))
    return _count_rows(publish_warehouse(sources, store), list(KINDS), KINDS)


def facts_only_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild both facts against the stored dimensions and report fact row counts.

    When this input has no stored warehouse yet, a full refresh stores one first.
    """
    stored_warehouse(spark, base_dir)
    store = VersionedStore(spark, dataset_root(spark, base_dir, "warehouse"))
    version = publish_facts(Sources(spark, base_dir), store)
    return _count_rows(version, FACT_NAMES, KINDS).select("table_name", "row_count")


def warehouse_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the nine warehouse tables as written, with subtotals per kind and a total."""
    counts = _count_rows(stored_warehouse(spark, base_dir), list(KINDS), KINDS)
    return (counts.rollup("kind", "table_name").agg(F.sum("row_count").alias("row_count"))
            .select("kind", "table_name", F.col("row_count").cast("bigint")))


def export_facts(facts: dict[str, DataFrame], root: str, whole: bool = False) -> DataFrame:
    """Write facts partitioned by order year and month; report rows per partition.

    Only the months that `facts` hold are replaced, or with `whole` the entire table. The
    report is read back from the written files.
    """
    spark = next(iter(facts.values())).sparkSession
    reports = []
    for name, fact in facts.items():
        path = os.path.join(root, name)
        partitioned = fact.withColumns({
            "order_year": F.floor(F.col("orderdatekey") / 10000).cast("int"),
            "order_month": (F.floor(F.col("orderdatekey") / 100) % 100).cast("int")})
        # Range-partition on (month, line) so each task writes one or two month folders,
        # while a month larger than one task is still split over several tasks.
        clustered = partitioned.repartitionByRange("order_year", "order_month",
                                                   "salesorderdetailid")
        (clustered.write.mode("overwrite").partitionBy("order_year", "order_month")
         .option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(path))
        written = spark.read.parquet(path)
        reports.append(written.groupBy("order_year", "order_month")
                       .agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"),
                               F.col("order_year").cast("int"),
                               F.col("order_month").cast("int"), "row_count"))
    return union_all(reports)


def export_facts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both facts as month-partitioned folders and count rows per partition."""
    star = StarSchema(Sources(spark, base_dir), share_current=True)
    root = dataset_root(spark, base_dir, "export_facts_by_month")
    return export_facts({n: star.table(n) for n in FACT_NAMES}, root, whole=True)


def dim_customer_append(spark: SparkSession, base_dir: str,
                        earlier_load_before: str = "2024-01-01") -> DataFrame:
    """Append new customer rows to an earlier customer dimension, keeping its keys.

    The earlier dimension is the customer dimension over customers modified before
    `earlier_load_before`; the candidates are the dimension rows over all customers.
    """
    s = Sources(spark, base_dir)
    customer = s["salescustomer"]
    earlier = customer.where(F.col("modifieddate") < F.to_timestamp_ntz(F.lit(earlier_load_before)))
    existing = dims.dim_customer(earlier, s["person"], s["address"])
    candidates = dims.customer_rows(customer, s["person"], s["address"])
    return append_with_keys(existing, candidates, "customer_key")


# Fact key column → (dimension, its key column), for each fact.
STAR_REFERENCES = {
    "fact_internet_sales": [
        ("product_key", "dim_product", "product_key"),
        ("customer_key", "dim_customer", "customer_key"),
        ("territory_key", "dim_sales_territory", "territory_key"),
        ("promotion_key", "dim_promotion", "promotion_key"),
        ("orderdatekey", "dim_date", "datekey"),
        ("duedatekey", "dim_date", "datekey"),
        ("shipdatekey", "dim_date", "datekey"),
    ],
    "fact_reseller_sales": [
        ("product_key", "dim_product", "product_key"),
        ("reseller_key", "dim_reseller", "reseller_key"),
        ("employee_key", "dim_employee", "employee_key"),
        ("territory_key", "dim_sales_territory", "territory_key"),
        ("promotion_key", "dim_promotion", "promotion_key"),
        ("orderdatekey", "dim_date", "datekey"),
        ("duedatekey", "dim_date", "datekey"),
        ("shipdatekey", "dim_date", "datekey"),
    ],
}


def check_star_references(tables) -> DataFrame:
    """Per fact key column: fact rows, null keys (lookup misses) and orphan keys.

    `tables` reads tables by name, as a published version does. Each fact is read once.
    """
    return union_all([
        foreign_keys_report(tables.read(fact), [
            (column, tables.read(dim), dim_column, f"{fact}.{column}->{dim}.{dim_column}")
            for column, dim, dim_column in references])
        for fact, references in STAR_REFERENCES.items()])


def star_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the stored star schema's references: fact keys that are null or point nowhere."""
    return check_star_references(stored_warehouse(spark, base_dir))


# Fact key column → the id it stands for, its dimension and that dimension's key column.
FACT_IDS = {
    "product_key": ("productid", "dim_product"),
    "territory_key": ("territoryid", "dim_sales_territory"),
    "promotion_key": ("specialofferid", "dim_promotion"),
    "customer_key": ("customerid", "dim_customer"),
    "reseller_key": ("storeid", "dim_reseller"),
    "employee_key": ("employeekey", "dim_employee"),
}


def fact_with_ids(tables, name: str, fact: DataFrame | None = None) -> DataFrame:
    """A stored fact with the ids its surrogate keys stand for; a null key gives a null id."""
    fact = tables.read(name) if fact is None else fact
    for key, (column, dim) in FACT_IDS.items():
        if key in fact.columns:
            fact = fact.join(tables.read(dim).select(key, column), key, "left").drop(key)
    return fact


def _without_keys(tables: Version, name: str) -> DataFrame:
    """A stored table as it reads without surrogate keys."""
    if name in FACT_NAMES:
        return fact_with_ids(tables, name)
    own = [key for key, (_, dim) in FACT_IDS.items() if dim == name]
    return tables.read(name).drop(*own)


def compare_versions(before: Version, after: Version, names=tuple(KINDS)) -> DataFrame:
    """Per table the rows of both versions, and those that only one of them has.

    Rows are compared without surrogate keys, null equal to null; equal rows are counted.
    """
    reports = []
    for name in names:
        new = _without_keys(after, name).withColumn("__side", F.lit(1))
        old = _without_keys(before, name).withColumn("__side", F.lit(-1))
        columns = [f"`{c}`" for c in new.columns if c != "__side"]
        rows = old.unionByName(new).groupBy(*columns).agg(
            F.count_if(F.col("__side") < 0).alias("old"), F.count_if(F.col("__side") > 0).alias("new"))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(alias) for c, alias in (
            (F.col("old"), "rows_before"), (F.col("new"), "rows_after"),
            (F.greatest(F.col("new") - F.col("old"), F.lit(0)), "added"),
            (F.greatest(F.col("old") - F.col("new"), F.lit(0)), "removed"))]
        reports.append(rows.agg(*total).select(F.lit(name).alias("table_name"), "rows_before",
                                               "rows_after", "added", "removed"))
    return union_all(reports)


def rows_between(sources: Sources, since: str | None, until: str) -> Sources:
    """The raw rows written from `since` to before `until`; tables without modifieddate whole."""
    written = F.col("modifieddate") < F.to_timestamp_ntz(F.lit(until))
    if since is not None:
        written &= F.col("modifieddate") >= F.to_timestamp_ntz(F.lit(since))
    return Sources(sources.spark, sources.base_dir, {
        name: sources[name].where(written) if "modifieddate" in sources[name].columns
        else sources[name] for name in RAW_TABLES})


def warehouse_version_changes(spark: SparkSession, base_dir: str,
                              earlier: str = "2024-07-01") -> DataFrame:
    """What the latest version of the warehouse changed against the one before.

    The first version holds the rows written before `earlier`, the second all rows.
    """
    store = VersionedStore(spark, dataset_root(spark, base_dir, "warehouse_version_changes"))
    sources = Sources(spark, base_dir)
    before = publish_warehouse(rows_between(sources, None, earlier), store)
    after = publish_warehouse(sources, store)
    return compare_versions(before, after)


OUTCOMES = ("repeat", "superseded", "no_order", "no_channel", "internet", "no_store", "reseller")


def line_outcomes(header: DataFrame, detail: DataFrame, customer: DataFrame) -> DataFrame:
    """Every raw order line row with its outcome: the fact it belongs to, or why none has it.

    Equal rows are one row with their number in `copies`.
    """
    # Dealt by line id once, equal rows and versions of a line are already together.
    lines = (detail.repartition("salesorderdetailid").groupBy(*detail.columns)
             .agg(F.count(F.lit(1)).alias("copies")))
    newest = F.max("modifieddate").over(Window.partitionBy("salesorderdetailid"))
    lines = lines.withColumn("superseded", F.col("salesorderdetailid").isNotNull()
                             & (F.col("modifieddate") < newest))
    orders = latest_orders(header.select("salesorderid", "revisionnumber", "customerid",
                                         "onlineorderflag")).withColumn("known", F.lit(True))
    stores = (customer.where("storeid is not null").select("customerid").distinct()
              .withColumn("has_store", F.lit(True)))
    online = F.col("onlineorderflag")
    outcome = (F.when(F.col("superseded"), "superseded")
               .when(F.col("known").isNull(), "no_order").when(online.isNull(), "no_channel")
               .when(online, "internet").when(F.col("has_store").isNull(), "no_store")
               .otherwise("reseller"))
    marked = (lines.join(orders.join(stores, "customerid", "left"), "salesorderid", "left")
              .withColumn("outcome", outcome))
    return marked.withColumn("parts", F.array(
        F.struct(F.col("outcome"), F.lit(1).cast("long").alias("copies")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("copies")))
    ).select(*detail.columns, F.inline("parts")).where("copies > 0")


def _totals(rows: DataFrame, names: tuple[str, str, str]) -> DataFrame:
    """Rows, units and amount per outcome, for rows that stand for `copies` equal ones."""
    copies = F.col("copies")
    return rows.groupBy("outcome").agg(
        F.sum(copies).alias(names[0]), F.sum(copies * F.col("orderqty")).alias(names[1]),
        F.sum(copies.cast("decimal(10)") * line_amount_exact().cast("decimal(27,8)"))
        .cast("double").alias(names[2]))


def fact_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each raw order line went, and whether the stored facts hold the same money."""
    s = Sources(spark, base_dir)
    raw = _totals(line_outcomes(s["salesorderheader"], s["salesorderdetail"], s["salescustomer"]),
                  ("line_rows", "units", "amount"))
    stored = stored_warehouse(spark, base_dir)
    facts = _totals(union_all([
        stored.read(name).select(F.lit(outcome).alias("outcome"), F.lit(1).cast("long").alias("copies"),
                                 "orderqty", "unitprice", "unitpricediscount")
        for name, outcome in (("fact_internet_sales", "internet"), ("fact_reseller_sales", "reseller"))]),
        ("fact_rows", "fact_units", "fact_amount"))
    listed = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (listed.join(raw, "outcome", "left").join(facts, "outcome", "left")
            .na.fill(0).select("outcome", "line_rows", "units", "amount", "fact_rows", "fact_units",
                               "fact_amount"))
