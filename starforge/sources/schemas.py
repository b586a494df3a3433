"""Declared schemas of the twelve raw tables of the order system.

Ids are 64-bit, money is DECIMAL(19,4) and timestamps carry no time zone. A table that
lacks a declared column, or stores one under another type, is rejected on read.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

ID = LongType()
INT = IntegerType()
STR = StringType()
TS = TimestampNTZType()
MONEY = DecimalType(19, 4)
BOOL = BooleanType()
DOUBLE = DoubleType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "salesorderheader": _schema(
        ("salesorderid", ID), ("revisionnumber", INT), ("orderdate", TS), ("duedate", TS),
        ("shipdate", TS), ("status", INT), ("onlineorderflag", BOOL),
        ("purchaseordernumber", STR), ("accountnumber", STR), ("customerid", ID),
        ("salespersonid", ID), ("territoryid", ID), ("shiptoaddressid", ID),
        ("currencycode", STR), ("subtotal", MONEY), ("taxamt", MONEY), ("freight", MONEY),
        ("totaldue", MONEY), ("comment", STR), ("modifieddate", TS)),
    "salesorderdetail": _schema(
        ("salesorderid", ID), ("salesorderdetailid", ID), ("carriertrackingnumber", STR),
        ("orderqty", INT), ("productid", ID), ("specialofferid", ID), ("unitprice", MONEY),
        ("unitpricediscount", MONEY), ("modifieddate", TS)),
    "salescustomer": _schema(
        ("customerid", ID), ("personid", ID), ("storeid", ID), ("territoryid", ID),
        ("accountnumber", STR), ("modifieddate", TS)),
    "person": _schema(
        ("businessentityid", ID), ("persontype", STR), ("title", STR), ("firstname", STR),
        ("middlename", STR), ("lastname", STR), ("emailpromotion", INT),
        ("modifieddate", TS)),
    "address": _schema(
        ("addressid", ID), ("businessentityid", ID), ("addresstype", STR),
        ("addressline1", STR), ("addressline2", STR), ("city", STR),
        ("stateprovinceid", ID), ("stateprovincecode", STR), ("countryregioncode", STR),
        ("territoryid", ID), ("postalcode", STR), ("modifieddate", TS)),
    "store": _schema(
        ("businessentityid", ID), ("name", STR), ("salespersonid", ID),
        ("demographics", STR), ("modifieddate", TS)),
    "salesterritory": _schema(
        ("territoryid", ID), ("name", STR), ("countryregioncode", STR),
        ("countryname", STR), ("group", STR), ("modifieddate", TS)),
    "employee": _schema(
        ("businessentityid", ID), ("loginid", STR), ("jobtitle", STR), ("birthdate", STR),
        ("gender", STR), ("hiredate", TS), ("salariedflag", BOOL), ("currentflag", BOOL),
        ("territoryid", ID), ("salesquota", MONEY), ("commissionpct", MONEY),
        ("modifieddate", TS)),
    "employeedepartmenthistory": _schema(
        ("businessentityid", ID), ("departmentid", ID), ("departmentname", STR),
        ("groupname", STR), ("shift", STR), ("startdate", TS), ("enddate", TS)),
    "product": _schema(
        ("productid", ID), ("name", STR), ("productnumber", STR), ("makeflag", BOOL),
        ("color", STR), ("size", STR), ("weight", DOUBLE), ("standardcost", MONEY),
        ("listprice", MONEY), ("productsubcategoryid", ID), ("productsubcategoryname", STR),
        ("productcategoryid", ID), ("productcategoryname", STR), ("sellstartdate", TS),
        ("sellenddate", TS), ("modifieddate", TS)),
    "specialoffer": _schema(
        ("specialofferid", ID), ("description", STR), ("discountpct", MONEY), ("type", STR),
        ("category", STR), ("startdate", TS), ("enddate", TS), ("minqty", INT),
        ("maxqty", INT), ("modifieddate", TS)),
    "specialofferproduct": _schema(
        ("specialofferid", ID), ("productid", ID), ("modifieddate", TS)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables beside the order system's own.
RATE_SCHEMAS: dict[str, StructType] = {
    "currencyrate": _schema(
        ("currencyrateid", ID), ("currencyratedate", TS), ("fromcurrencycode", STR),
        ("tocurrencycode", STR), ("averagerate", MONEY), ("endofdayrate", MONEY)),
}

# Declared primary keys of the raw tables, in key-column order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "salesorderheader": ("salesorderid",),
    "salesorderdetail": ("salesorderdetailid",),
    "salescustomer": ("customerid",),
    "person": ("businessentityid",),
    "address": ("addressid",),
    "store": ("businessentityid",),
    "salesterritory": ("territoryid",),
    "employee": ("businessentityid",),
    "employeedepartmenthistory": ("businessentityid", "departmentid", "startdate"),
    "product": ("productid",),
    "specialoffer": ("specialofferid",),
    "specialofferproduct": ("specialofferid", "productid"),
}

# Declared references between raw tables: (child, column, parent, column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("salesorderdetail", "salesorderid", "salesorderheader", "salesorderid"),
    ("salesorderdetail", "productid", "product", "productid"),
    ("salesorderdetail", "specialofferid", "specialoffer", "specialofferid"),
    ("salesorderheader", "customerid", "salescustomer", "customerid"),
    ("salesorderheader", "territoryid", "salesterritory", "territoryid"),
    ("salesorderheader", "salespersonid", "employee", "businessentityid"),
    ("salesorderheader", "shiptoaddressid", "address", "addressid"),
    ("salescustomer", "personid", "person", "businessentityid"),
    ("salescustomer", "storeid", "store", "businessentityid"),
    ("salescustomer", "territoryid", "salesterritory", "territoryid"),
    ("store", "salespersonid", "employee", "businessentityid"),
    ("employee", "businessentityid", "person", "businessentityid"),
    ("employeedepartmenthistory", "businessentityid", "employee", "businessentityid"),
    ("specialofferproduct", "productid", "product", "productid"),
    ("specialofferproduct", "specialofferid", "specialoffer", "specialofferid"),
)

# Columns each raw table declares NOT NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "salesorderheader": ("salesorderid", "revisionnumber", "orderdate", "duedate", "status",
                         "accountnumber", "customerid", "currencycode", "subtotal", "taxamt",
                         "freight", "totaldue", "modifieddate"),
    "salesorderdetail": ("salesorderid", "salesorderdetailid", "orderqty", "productid",
                         "specialofferid", "unitpricediscount", "modifieddate"),
    "salescustomer": ("customerid", "accountnumber", "modifieddate"),
    "person": ("businessentityid", "persontype", "firstname", "lastname", "emailpromotion",
               "modifieddate"),
    "address": ("addressid", "businessentityid", "addresstype", "addressline1", "city",
                "stateprovinceid", "stateprovincecode", "countryregioncode", "territoryid",
                "modifieddate"),
    "store": ("businessentityid", "name", "modifieddate"),
    "salesterritory": ("territoryid", "name", "countryregioncode", "countryname", "group",
                       "modifieddate"),
    "employee": ("businessentityid", "loginid", "jobtitle", "gender", "hiredate",
                 "salariedflag", "currentflag", "modifieddate"),
    "employeedepartmenthistory": ("businessentityid", "departmentid", "departmentname",
                                  "groupname", "shift", "startdate"),
    "product": ("productid", "name", "productnumber", "makeflag", "standardcost", "listprice",
                "sellstartdate", "modifieddate"),
    "specialoffer": ("specialofferid", "description", "discountpct", "type", "category",
                     "startdate", "enddate", "minqty", "modifieddate"),
    "specialofferproduct": ("specialofferid", "productid", "modifieddate"),
}
