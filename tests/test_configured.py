"""Loads driven by a settings file, over small invented tables of the order database."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from starforge.plans.sales import configured
from starforge.sources.normalized import SOURCE_TABLES, MissingTable

DAY = dt.datetime(2024, 3, 1)
# One online order with one line; its customer lives in Ulm.
ROWS = {
    "salesorderheader": ("salesorderid int, revisionnumber int, orderdate timestamp_ntz, "
                         "duedate timestamp_ntz, shipdate timestamp_ntz, onlineorderflag boolean, "
                         "customerid int, territoryid int, totaldue decimal(19,4)",
                         [(1, 1, DAY, DAY, None, True, 5, 9, Decimal(3))]),
    "salesorderdetail": ("salesorderid int, salesorderdetailid int, productid int, orderqty int, "
                         "specialofferid int, unitprice decimal(19,4), modifieddate timestamp_ntz",
                         [(1, 10, 7, 2, 1, Decimal(1), DAY)]),
    "customer": ("customerid int, personid int, storeid int", [(5, 50, None)]),
    "person": ("businessentityid int, firstname string", [(50, "Ada")]),
    "address": ("addressid int, city string, stateprovinceid int", [(60, "Ulm", 3)]),
    "businessentityaddress": ("businessentityid int, addressid int, addresstype string",
                              [(50, 60, "Home")]),
    "stateprovince": ("stateprovinceid int, stateprovincecode string, countryregioncode string, "
                      "territoryid int", [(3, "BW", "DE", 9)]),
    "countryregion": ("countryregioncode string, name string", [("DE", "Germany")]),
    "salesterritory": ("TerritoryID int, name string, countryregioncode string", [(9, "South", "DE")]),
    "product": ("productid int, name string, productsubcategoryid int", [(7, "Bell", 70), (8, "Cap", None)]),
    "productsubcategory": ("productsubcategoryid int, name string, productcategoryid int",
                           [(70, "Parts", 700)]),
    "productcategory": ("productcategoryid int, name string", [(700, "Bikes")]),
    "employee": ("businessentityid int, jobtitle string", [(90, "Seller")]),
    "salesperson": ("businessentityid int, territoryid int, salesquota decimal(19,4), "
                    "commissionpct decimal(19,4)", [(90, 9, None, Decimal(1))]),
    "employeedepartmenthistory": ("businessentityid int, departmentid int", [(90, 4)]),
    "department": ("departmentid int, name string, groupname string", [(4, "Sales", "Trade")]),
    "specialoffer": ("specialofferid int, description string", [(1, "None")]),
    "specialofferproduct": ("specialofferid int, productid int", [(1, 7)]),
    "store": ("businessentityid int, name string", []),
}


@pytest.fixture(scope="module")
def source(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    for schema, tables in SOURCE_TABLES.items():
        for table in tables:
            columns, rows = ROWS.get(table, ("businessentityid int", []))
            spark.createDataFrame(rows, columns).write.parquet(os.path.join(root, schema, table))
    return root


def settings(source, target, dimensions="true", strict="false", extra=""):
    path = os.path.join(tempfile.mkdtemp(prefix="settings-"), "load.toml")
    with open(path, "w") as file:
        file.write(f'[source]\nlocation = "{source}"\n[target]\nlocation = "{target}"\n'
                   f"[load]\ndimensions = {dimensions}\nstrict_dates = {strict}\n{extra}")
    return path


def test_missing_settings_and_tables_stop_the_load(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(MissingTable, match="sales.salesorderheader"):
        configured.run_load(spark, settings(empty, empty))
    with pytest.raises(configured.SettingsError, match="dimensions"):
        configured.read_settings(settings(empty, empty, dimensions='"yes"'))
    path = os.path.join(empty, "none.toml")
    with open(path, "w") as file:
        file.write("[source]\nlocation = 'x'\n")
    with pytest.raises(configured.SettingsError, match="target"):
        configured.read_settings(path)
