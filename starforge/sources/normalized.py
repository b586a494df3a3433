"""The order database's own tables, and the twelve flat tables that the jobs read.

The database keeps 21 normalised tables in four schemas. States, countries, product categories,
departments and salespeople have tables of their own; here they are found again by id.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import flatten_hierarchy
from starforge.sources.schemas import RAW_SCHEMAS
from starforge.sources.tables import Sources, read_jdbc

# Tables of the order database, by schema.
SOURCE_TABLES = {
    "sales": ("salesorderheader", "salesorderdetail", "customer", "personcreditcard",
              "salesperson", "store", "specialoffer", "specialofferproduct", "salesterritory"),
    "person": ("person", "address", "businessentity", "businessentityaddress", "stateprovince",
               "countryregion"),
    "production": ("product", "productsubcategory", "productcategory"),
    "humanresources": ("employee", "employeedepartmenthistory", "department"),
}


class MissingTable(LookupError):
    """The source lacks a table that the load needs."""


def parquet_reader(spark: SparkSession, location: str) -> Callable[[str, str], DataFrame]:
    """Reads `<location>/<schema>/<table>`."""
    def read(schema: str, table: str) -> DataFrame:
        try:
            return spark.read.parquet(os.path.join(location, schema, table))
        except AnalysisException as problem:
            raise MissingTable(f"{schema}.{table} is not in {location}") from problem

    return read


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str]
                ) -> Callable[[str, str], DataFrame]:
    """Reads `schema.table` of a database, large order tables by ranges of the order id."""
    def read(schema: str, table: str) -> DataFrame:
        name, split = f"{schema}.{table}", {}
        if table in ("salesorderheader", "salesorderdetail"):
            low, high = read_jdbc(spark, url, properties=properties, query=(
                f"select min(salesorderid) as low, max(salesorderid) as high from {name}")).first()
            if low is not None:
                split = {"partition_column": "salesorderid", "lower_bound": int(low),
                         "upper_bound": int(high) + 1,
                         "num_partitions": spark.sparkContext.defaultParallelism}
        return read_jdbc(spark, url, table=name, properties=properties, **split)

    return read


def flat_tables(read: Callable[[str, str], DataFrame]) -> dict[str, DataFrame]:
    """The twelve tables of the jobs from the 21 that `read(schema, table)` gives.

    Columns the source does not have are null; others are cast to their declared types.
    """
    source = {table: read(schema, table).transform(_lower_names)
              for schema, tables in SOURCE_TABLES.items() for table in tables}

    def named(table: str, **columns: str) -> DataFrame:
        return source[table].select(*[F.col(old).alias(new) for new, old in columns.items()])

    states = named("stateprovince", stateprovinceid="stateprovinceid",
                   stateprovincecode="stateprovincecode", countryregioncode="countryregioncode",
                   territoryid="territoryid")
    owners = named("businessentityaddress", addressid="addressid",
                   businessentityid="businessentityid", addresstype="addresstype")
    countries = named("countryregion", countryregioncode="countryregioncode", countryname="name")
    subcategories = named("productsubcategory", productsubcategoryid="productsubcategoryid",
                          productsubcategoryname="name", productcategoryid="productcategoryid")
    categories = named("productcategory", productcategoryid="productcategoryid",
                       productcategoryname="name")
    departments = named("department", departmentid="departmentid", departmentname="name",
                        groupname="groupname")
    salespeople = named("salesperson", businessentityid="businessentityid",
                        territoryid="territoryid", salesquota="salesquota",
                        commissionpct="commissionpct")
    flat = {
        "salescustomer": source["customer"],
        "address": flatten_hierarchy(source["address"], [
            (owners, ["addressid"]), (states, ["stateprovinceid"])]),
        "salesterritory": flatten_hierarchy(source["salesterritory"], [
            (countries, ["countryregioncode"])]),
        "employee": flatten_hierarchy(source["employee"], [(salespeople, ["businessentityid"])]),
        "employeedepartmenthistory": flatten_hierarchy(source["employeedepartmenthistory"], [
            (departments, ["departmentid"])]),
        "product": flatten_hierarchy(source["product"], [
            (subcategories, ["productsubcategoryid"]), (categories, ["productcategoryid"])]),
    }
    return {name: conform(flat.get(name, source.get(name)), schema)
            for name, schema in RAW_SCHEMAS.items()}


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the columns of `schema`, cast to their types; columns that are missing are null."""
    have = set(df.columns)
    return df.select(*[(F.col(f"`{f.name}`") if f.name in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def normalized_sources(spark: SparkSession, read: Callable[[str, str], DataFrame]) -> Sources:
    """The jobs' tables over the order database's own."""
    return Sources(spark, "", flat_tables(read))
