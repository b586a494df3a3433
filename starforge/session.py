"""Spark session settings the warehouse jobs rely on, and reliable lineage cuts.

Every job runs with ANSI SQL semantics, a UTC session zone and `TIMESTAMP_NTZ` as the
default timestamp type, so raw timestamps never shift with the machine's zone. Adaptive
query execution is on so that shuffle partitions coalesce and skewed joins split at run
time.
"""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A broadcast table passes through the driver and stays whole in every executor. Spark
    # measures it compressed, and sorted keys grow some twenty times when they are unpacked.
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Python workers hold one batch of rows at a time; rows may carry long texts.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "starforge", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the warehouse defaults; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the SQL defaults on an existing session (runtime-settable ones only)."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


_CHECKPOINT_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this application.

    On a cluster it must be a shared file system path, named by `spark.checkpoint.dir`.
    In local mode, when nothing is configured, a fresh temporary folder is used.
    """
    with _CHECKPOINT_LOCK:
        return _checkpoint_dir(spark)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so lineage cuts survive lost executors")
        configured = tempfile.mkdtemp(prefix="starforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` into the reliable checkpoint folder and return the stored copy.

    Used where a later step must see exactly the same rows in the same partitions as an
    earlier one (for example gap-free key numbering). A reliable checkpoint is re-read,
    not recomputed, when an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run pandas UDFs.

    An installed package is already importable everywhere. When the package runs from a
    source checkout, it is zipped once per application and added with `addPyFile`, which
    Spark copies to every executor.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import os
    import sysconfig
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    site = os.path.abspath(sysconfig.get_paths()["purelib"])
    if not here.startswith(site):
        root = os.path.dirname(here)
        archive = os.path.join(tempfile.mkdtemp(prefix="starforge-py-"), "starforge.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(here):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
