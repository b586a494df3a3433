"""Readers and writers: JDBC round trips through an in-process, in-memory Derby
database (no server, no port) and schema-checked Parquet reads."""

from __future__ import annotations

import uuid

from starforge.sources.sinks import write_jdbc, write_tables
from starforge.sources.tables import load_sources, read_jdbc

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _url() -> str:
    return f"jdbc:derby:memory:sales{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_overwrite_append_and_partitioned_read(spark):
    url = _url()
    df = spark.createDataFrame([(i, f"n{i}", None if i % 3 == 0 else f"s{i}")
                                for i in range(100)], "id long, name string, note string")
    write_jdbc(df, url, "lines", "overwrite", DERBY)
    write_jdbc(df.limit(5), url, "lines", "append", DERBY)
    back = read_jdbc(spark, url, table="lines", properties=DERBY, partition_column="id",
                     lower_bound=0, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 105
    assert back.where("note IS NULL").count() == 34 + 2  # nulls survive the round trip
    write_jdbc(df.limit(7), url, "lines", "overwrite", DERBY)
    assert read_jdbc(spark, url, table="lines", properties=DERBY).count() == 7


def test_jdbc_query_read(spark):
    url = _url()
    df = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id long, name string")
    write_jdbc(df, url, "people", "overwrite", DERBY)
    q = read_jdbc(spark, url, query='SELECT "id", "name" FROM people WHERE "id" < 10',
                  properties=DERBY)
    assert sorted(r.id for r in q.collect()) == list(range(10))


def test_parquet_tables_written_under_lower_case_names(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    paths = write_tables({"DimThing": df}, str(tmp_path))
    assert paths["DimThing"].endswith("dimthing")
    assert spark.read.parquet(paths["DimThing"]).count() == 1


def test_load_sources_reports_every_raw_table(spark, small_dir):
    out = {r.table_name: (r.row_count, r.column_count)
           for r in load_sources(spark, small_dir).collect()}
    assert len(out) == 12
    assert out["salesorderdetail"][1] == 9 and out["salesorderheader"][1] == 20
    assert spark.table("salesorderheader").count() == out["salesorderheader"][0]


def test_star_schema_from_a_database_equals_the_parquet_build(spark, small_dir):
    from starforge.plans.sales.star import StarSchema
    from starforge.sources.schemas import RAW_TABLES
    from starforge.sources.tables import JdbcSources, Sources
    from tests.conftest import rows_of

    url = _url()
    parquet = Sources(spark, small_dir)
    for name in RAW_TABLES:
        write_jdbc(parquet[name], url, name, "overwrite", DERBY)
    # String filters are not pushed to this database; Spark applies them after the read.
    props = {**DERBY, "pushDownPredicate": "false"}
    db = JdbcSources(spark, url, props,
                     partitioning={"salesorderdetail": ("salesorderdetailid", 0, 10**7, 4)})
    assert db["salesorderdetail"].rdd.getNumPartitions() == 4
    for table in ("fact_internet_sales", "fact_reseller_sales", "dim_customer"):
        assert rows_of(StarSchema(db).table(table)) == rows_of(StarSchema(parquet).table(table))


def test_full_refresh_into_a_database_and_facts_only_refresh(spark, small_dir):
    from starforge.plans.sales import warehouse
    from starforge.plans.sales.star import DIMENSION_NAMES, FACT_NAMES
    from starforge.sources.sinks import JdbcStore, ParquetStore
    from starforge.sources.tables import Sources
    from tests.conftest import rows_of

    db = JdbcStore(spark, _url(), DERBY)
    written = warehouse.write_warehouse(Sources(spark, small_dir), db)
    assert set(written) == set(DIMENSION_NAMES) | set(FACT_NAMES)
    files = ParquetStore(spark, str(__import__("tempfile").mkdtemp(prefix="wh-")))
    warehouse.write_warehouse(Sources(spark, small_dir), files)
    for name in ("dim_product", "fact_reseller_sales"):
        assert rows_of(db.read(name)) == rows_of(files.read(name))
    dims_before = rows_of(db.read("dim_customer"))
    warehouse.refresh_facts(Sources(spark, small_dir), db)
    assert rows_of(db.read("dim_customer")) == dims_before
    assert rows_of(db.read("fact_internet_sales")) == rows_of(files.read("fact_internet_sales"))
