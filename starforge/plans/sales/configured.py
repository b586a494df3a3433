"""Running the whole warehouse load from a settings file.

    [source]                 # Parquet folders <location>/<schema>/<table>, or a database:
    location = "/data/orders"          # url = "jdbc:...", user = "...",
                                       # password_variable = "NAME_OF_ENVIRONMENT_VARIABLE"
    [target]                 # a folder for published versions, or a database as above
    location = "/data/warehouse"

    [load]
    dimensions = true        # false: keep the stored dimensions and load the facts alone
    strict_dates = false     # true: stop when a fact lacks its order, due or ship date
"""

from __future__ import annotations

import os
import tomllib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import union_all
from starforge.plans.sales.star import DIMENSION_NAMES, FACT_NAMES
from starforge.plans.sales.warehouse import KINDS, refresh_facts, write_warehouse
from starforge.session import apply_defaults
from starforge.sources.normalized import jdbc_reader, normalized_sources, parquet_reader
from starforge.sources.sinks import JdbcStore
from starforge.sources.versions import VersionedStore

DATE_KEYS = ("orderdatekey", "duedatekey", "shipdatekey")


class SettingsError(ValueError):
    """The settings file lacks something or has the wrong kind of value."""


class MissingFactDate(ValueError):
    """A strict load found facts without a date."""


def read_settings(path: str) -> dict:
    """The settings of a load; stops on a missing one."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    for part in ("source", "target"):
        given = settings.get(part, {})
        if ("location" in given) == ("url" in given):
            raise SettingsError(f"{path}: [{part}] needs either location or url")
    for switch in ("dimensions", "strict_dates"):
        if not isinstance(settings.get("load", {}).get(switch), bool):
            raise SettingsError(f"{path}: [load] needs {switch} = true or false")
    return settings


def connection(settings: dict) -> dict[str, str]:
    """JDBC properties; the password comes from the environment, never from the file."""
    found = {"user": settings["user"]} if "user" in settings else {}
    if "driver" in settings:
        found["driver"] = settings["driver"]
    variable = settings.get("password_variable")
    if variable is not None:
        if variable not in os.environ:
            raise SettingsError(f"environment variable {variable} is not set")
        found["password"] = os.environ[variable]
    return found


def check_dates(tables) -> None:
    """Stop when a stored fact has a row without one of its dates."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in DATE_KEYS])
    for name in FACT_NAMES:
        count = tables.read(name).where(missing).count()
        if count:
            raise MissingFactDate(f"{name}: {count} rows lack a date")


def run_load(spark: SparkSession, settings_path: str) -> DataFrame:
    """Load the warehouse as the settings say; one row per written table with its rows.

    A folder receives all tables as one version, and none when the load stops. Database tables are
    replaced one by one, dimensions first; there the dates are checked after writing.
    """
    apply_defaults(spark)
    settings = read_settings(settings_path)
    source, target, load = settings["source"], settings["target"], settings["load"]
    read = (parquet_reader(spark, source["location"]) if "location" in source
            else jdbc_reader(spark, source["url"], connection(source)))
    sources = normalized_sources(spark, read)
    if "location" in target:
        store = VersionedStore(spark, target["location"])
        latest = store.latest()
        tables = store.draft(None if load["dimensions"] else latest)
        if latest is None and not load["dimensions"]:
            raise SettingsError("no stored dimensions: load them once with dimensions = true")
    else:
        tables = JdbcStore(spark, target["url"], connection(target))
    write = write_warehouse if load["dimensions"] else refresh_facts
    write(sources, tables)
    if load["strict_dates"]:
        check_dates(tables)
    if "location" in target:
        tables = tables.publish()
    names = (*DIMENSION_NAMES, *FACT_NAMES) if load["dimensions"] else FACT_NAMES
    return union_all([tables.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(KINDS[name]).alias("kind"), "row_count")
        for name in names])
