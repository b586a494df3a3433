"""Dimensions of the sales star schema.

Each builder takes raw DataFrames and returns a DataFrame. Keyed dimensions number their
distinct rows 1..N in ascending order of their columns, left to right, nulls last, so a
rebuild on the same input gives the same keys. Text is kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, date_parts, weekend_flag
from starforge.operators.keys import add_surrogate_key

DIM_DATE_COLUMNS = ["date", "datekey", "year", "month", "day", "quarter", "is_weekend"]


def _date_attributes(c: str = "date") -> dict:
    parts = date_parts(c)
    return {
        "datekey": date_key(c),
        "year": parts["year"],
        "month": parts["month"],
        "day": parts["day"],
        "quarter": parts["quarter"],
        "is_weekend": weekend_flag(c),
    }


def dim_date(header: DataFrame) -> DataFrame:
    """Every distinct non-null order, due and ship timestamp, keyed yyyyMMdd.

    The three columns are unpivoted in one scan (no union of three scans). Two
    timestamps on one day give two rows with the same datekey.
    """
    stacked = header.select(F.explode(F.array("orderdate", "duedate", "shipdate")).alias("date"))
    dates = stacked.where(F.col("date").isNotNull()).distinct()
    # Sorted by key as the table is stored; the distinct dates are bounded by the time span.
    return (dates.withColumns(_date_attributes()).select(*DIM_DATE_COLUMNS)
            .orderBy("datekey", "date"))


def dim_date_by_role(header: DataFrame) -> DataFrame:
    """A date dimension per role (order, due, ship), each over its own timestamps."""
    roles = F.array(
        F.struct(F.lit("order").alias("role"), F.col("orderdate").alias("date")),
        F.struct(F.lit("due").alias("role"), F.col("duedate").alias("date")),
        F.struct(F.lit("ship").alias("role"), F.col("shipdate").alias("date")))
    stacked = header.select(F.inline(roles)).where(F.col("date").isNotNull()).distinct()
    return stacked.withColumns(_date_attributes()).select("role", *DIM_DATE_COLUMNS)


def customer_rows(customer: DataFrame, person: DataFrame, address: DataFrame,
                  address_ids: bool = False) -> DataFrame:
    """Store-less customers with person name and each address of that person.

    With `address_ids` each row also names its address.
    """
    cust = customer.where(F.col("storeid").isNull()).select("customerid", "personid")
    pers = person.select(F.col("businessentityid").alias("personid"), "firstname", "lastname")
    ids = ["addressid"] if address_ids else []
    addr = address.select(F.col("businessentityid").alias("personid"), "addressline1", "city",
                          "stateprovinceid", "countryregioncode", "territoryid", *ids)
    joined = cust.join(pers, "personid", "left").join(addr, "personid", "left")
    return joined.select("customerid", *ids, "firstname", "lastname", "addressline1", "city",
                         "stateprovinceid", "countryregioncode", "territoryid")


def dim_customer(customer: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """Customer dimension for online sales, keyed 1..N (`customer_key`)."""
    return add_surrogate_key(customer_rows(customer, person, address), "customer_key")


def reseller_rows(customer: DataFrame, store: DataFrame) -> DataFrame:
    """Customers that belong to a store, with the store's name and the contact person."""
    cust = customer.where(F.col("storeid").isNotNull()).select("customerid", "storeid",
                                                               "personid")
    st = store.select(F.col("businessentityid").alias("storeid"), "name")
    return cust.join(st, "storeid", "left").select(
        "customerid", "storeid", "name", F.col("personid").alias("businessentityid"))


def dim_reseller(customer: DataFrame, store: DataFrame) -> DataFrame:
    """Reseller dimension, keyed 1..N (`reseller_key`)."""
    return add_surrogate_key(reseller_rows(customer, store), "reseller_key")


def employee_rows(employee: DataFrame, history: DataFrame, person: DataFrame) -> DataFrame:
    """Employees with every department-history entry, territory and name."""
    emp = employee.select(F.col("businessentityid").alias("employeekey"), "jobtitle",
                          "loginid", "territoryid")
    hist = history.select(F.col("businessentityid").alias("employeekey"), "departmentid",
                          "departmentname", "groupname")
    pers = person.select(F.col("businessentityid").alias("employeekey"), "firstname",
                         "lastname")
    joined = emp.join(hist, "employeekey", "left").join(pers, "employeekey", "left")
    return joined.select("employeekey", "jobtitle", "loginid", "departmentid",
                         "departmentname", "groupname", "territoryid", "firstname",
                         "lastname")


def dim_employee(employee: DataFrame, history: DataFrame, person: DataFrame) -> DataFrame:
    """Employee dimension, one row per employee and department, keyed 1..N."""
    return add_surrogate_key(employee_rows(employee, history, person), "employee_key")


PRODUCT_COLUMNS = ["productid", "name", "color", "size", "productsubcategoryid",
                   "productsubcategoryname", "productcategoryid", "productcategoryname",
                   "listprice"]


def dim_product(product: DataFrame) -> DataFrame:
    """Product dimension with subcategory and category, keyed 1..N (`product_key`)."""
    return add_surrogate_key(product.select(*PRODUCT_COLUMNS), "product_key")


def promotion_rows(offer: DataFrame, offer_product: DataFrame) -> DataFrame:
    """Each special offer with each product it applies to (null for none)."""
    link = offer_product.select("specialofferid", "productid")
    return offer.join(link, "specialofferid", "left").select(
        "specialofferid", "description", "discountpct", "startdate", "enddate", "productid",
        "category", "type", "minqty", "maxqty")


def dim_promotion(offer: DataFrame, offer_product: DataFrame) -> DataFrame:
    """Promotion dimension, one row per offer and product, keyed 1..N."""
    return add_surrogate_key(promotion_rows(offer, offer_product), "promotion_key")


def dim_sales_territory(territory: DataFrame) -> DataFrame:
    """Sales territory dimension keyed 1..N (`territory_key`)."""
    return add_surrogate_key(
        territory.select("territoryid", "name", "countryregioncode", "group"),
        "territory_key")


def customer_geography(customer: DataFrame, address: DataFrame,
                       territory: DataFrame) -> DataFrame:
    """Every customer with its person's addresses, city, country code and country name.

    Rows are not deduplicated. Country names come from the distinct (code, name) pairs of
    the territory table.
    """
    cust = customer.select("customerid", "personid")
    # Joining person adds no column and, as person ids are unique, no row, so the
    # addresses are matched on the customer's personid directly.
    addr = address.select(F.col("businessentityid").alias("personid"), "city",
                          "countryregioncode", "territoryid")
    countries = territory.select("countryregioncode", "countryname").distinct()
    joined = (cust.join(addr, "personid", "left")
              .join(countries, "countryregioncode", "left"))
    return joined.select("customerid", F.col("personid").alias("businessentityid"), "city",
                         "countryregioncode", "countryname", "territoryid")
