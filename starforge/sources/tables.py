"""Reading the raw tables: Parquet folders or JDBC, always against the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import apply_defaults
from starforge.sources.schemas import RATE_SCHEMAS, RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it under another type."""


def conform_exact(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, refusing any guess or cast.

    Extra columns are dropped. A missing column or a type that differs from the declared
    one raises `SchemaMismatch`.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        got = actual.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{actual[f.name.lower()].name}`").alias(f.name)
                       for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table below a data folder (`<base>/<name>.parquet`)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    schema = RAW_SCHEMAS.get(name) or RATE_SCHEMAS[name]
    return conform_exact(spark.read.parquet(table_path(base_dir, name)), schema, name)


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None,
              query: str | None = None, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a table or a query over JDBC.

    With `partition_column` and bounds, the read is split into `num_partitions` range
    queries that run in parallel on the executors; otherwise one task reads it all.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


class Sources:
    """The raw tables of one data folder, read lazily under their logical names.

    Each table is read once with its declared schema; repeated lookups return the same
    DataFrame so that one job plans every use of a table against one scan definition.
    """

    def __init__(self, spark: SparkSession, base_dir: str,
                 tables: dict[str, DataFrame] | None = None):
        # Jobs are defined under ANSI semantics, a UTC zone and adaptive execution.
        apply_defaults(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.base_dir, name)
        return self._tables[name]

    def register_views(self, names: tuple[str, ...] = RAW_TABLES) -> None:
        """Register each table as a temporary view under its logical name."""
        for name in names:
            self[name].createOrReplaceTempView(name)


class JdbcSources(Sources):
    """The raw tables read over JDBC from a database, under their logical names.

    `partitioning` maps a table to (column, lower bound, upper bound, partitions) so big
    tables are read by parallel range queries; other tables are read by one task. Every
    table is checked against its declared schema exactly as Parquet tables are.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partitioning: dict[str, tuple[str, int, int, int]] | None = None,
                 table_prefix: str = ""):
        super().__init__(spark, url)
        self.url = url
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})
        self.table_prefix = table_prefix

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            part = self.partitioning.get(name)
            df = read_jdbc(self.spark, self.url, table=f"{self.table_prefix}{name}",
                           properties=self.properties,
                           partition_column=part[0] if part else None,
                           lower_bound=part[1] if part else None,
                           upper_bound=part[2] if part else None,
                           num_partitions=part[3] if part else None)
            self._tables[name] = conform_exact(df, RAW_SCHEMAS[name], name)
        return self._tables[name]


def load_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the twelve raw tables with declared schemas and report what was read.

    Every table is validated against its declared schema (failing on a missing column or
    a type mismatch) and registered as a view under its logical name. Returns one row per
    table: table_name, row_count (all rows) and column_count (declared columns).
    """
    sources = Sources(spark, base_dir)
    sources.register_views()
    parts = [
        sources[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(RAW_SCHEMAS[name].fields)).cast("int").alias("column_count"))
        for name in RAW_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
