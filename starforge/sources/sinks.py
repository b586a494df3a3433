"""Writing warehouse tables: Parquet folders (optionally partitioned) and JDBC tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (`spark.sql.warehouse.dir`), as a path."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root[len("file:"):] if root.startswith("file:") else root


def dataset_root(spark: SparkSession, base_dir: str, job: str) -> str:
    """A per-input folder for a job's stored tables below the warehouse folder.

    Jobs that keep state between runs (stored dimensions, merged orders) keep it apart
    per input data folder, so runs over different inputs never mix.
    """
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(warehouse_root(spark), "starforge", job, tag)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write `df` as a Parquet table; mode is overwrite, append, error or ignore.

    With `partition_by` and the session's dynamic partition-overwrite mode, an overwrite
    replaces only the partitions present in `df`.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str, mode: str = "overwrite") -> dict:
    """Write each table to `<root>/<name lower-cased>`; returns name → path."""
    return {name: write_table(df, os.path.join(root, name.lower()), mode)
            for name, df in tables.items()}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write `df` to a JDBC table (overwrite replaces it, append adds rows).

    `num_partitions` bounds the number of parallel connections opened by executors.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (local, HDFS, object store, ...)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below `path`; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class ParquetStore:
    """Warehouse tables as Parquet folders `<root>/<name>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def location(self, name: str) -> str:
        return os.path.join(self.root, name.lower())

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> str:
        return write_table(df, self.location(name), mode)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, os.path.join(self.location(name), "_SUCCESS"))


class JdbcStore:
    """Warehouse tables in a database reached over JDBC, replaced on overwrite."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000, num_partitions: int | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions

    def location(self, name: str) -> str:
        return f"{self.url}#{name.lower()}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> str:
        write_jdbc(df, self.url, name.lower(), mode, self.properties, self.batch_size,
                   self.num_partitions)
        return self.location(name)

    def read(self, name: str) -> DataFrame:
        from starforge.sources.tables import read_jdbc

        return read_jdbc(self.spark, self.url, table=name.lower(), properties=self.properties)

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except Exception:
            return False
