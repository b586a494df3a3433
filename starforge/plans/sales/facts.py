"""Fact tables of the sales star schema.

Order-level lookups (customer, reseller, salesperson, territory) are resolved on the
order table before it meets the lines, so each runs once per order instead of once per
line. Line-level lookups (product, promotion) use key maps with one row per natural key,
which never multiply rows and are small enough for adaptive execution to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key
from starforge.operators.joins import join_null_safe, join_pick_first
from starforge.operators.keys import key_map, lookup_key
from starforge.plans.sales.current import latest_lines, latest_orders

INTERNET_COLUMNS = ["salesorderid", "salesorderdetailid", "product_key", "customer_key",
                    "territory_key", "promotion_key", "orderqty", "unitprice",
                    "unitpricediscount", "freight", "taxamt", "totaldue", "orderdatekey",
                    "duedatekey", "shipdatekey"]
RESELLER_COLUMNS = ["salesorderid", "salesorderdetailid", "product_key", "reseller_key",
                    "employee_key", "territory_key", "promotion_key", "orderqty",
                    "unitprice", "unitpricediscount", "freight", "taxamt", "totaldue",
                    "orderdatekey", "duedatekey", "shipdatekey"]

ORDER_COLUMNS = ["salesorderid", "revisionnumber", "onlineorderflag", "customerid",
                 "territoryid", "orderdate", "duedate", "shipdate", "freight", "taxamt",
                 "totaldue"]
LINE_COLUMNS = ["salesorderid", "salesorderdetailid", "productid", "specialofferid",
                "orderqty", "unitprice", "unitpricediscount", "modifieddate"]


def _date_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "orderdatekey": date_key("orderdate"),
        "duedatekey": date_key("duedate"),
        "shipdatekey": date_key("shipdate"),
    })


def current_orders_and_lines(header: DataFrame, detail: DataFrame) -> tuple[DataFrame,
                                                                             DataFrame]:
    """Latest order revisions and latest line versions, pruned to what facts need."""
    return (latest_orders(header.select(*ORDER_COLUMNS)),
            latest_lines(detail.select(*LINE_COLUMNS)))


def channel_lines(header: DataFrame, detail: DataFrame, online: bool,
                  current: tuple[DataFrame, DataFrame] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Latest orders of one channel and latest line versions, columns pruned.

    `current` passes precomputed (orders, lines) so that both facts of one load share a
    single pass over the largest tables.
    """
    orders, lines = current or current_orders_and_lines(header, detail)
    return orders.where(F.col("onlineorderflag") == F.lit(online)), lines


def _lookup(df: DataFrame, dim: DataFrame | None, fact_columns: list[str],
            natural_keys: list[str], key_name: str) -> DataFrame:
    """Resolve one surrogate key; with no dimension given the key is left null.

    Reports that read only some keys of a fact pass None for the dimensions they do not
    need, so those dimensions are neither built nor joined.
    """
    if dim is None:
        return df.withColumn(key_name, F.lit(None).cast("long"))
    return lookup_key(df, key_map(dim, natural_keys, key_name), fact_columns, natural_keys,
                      key_name)


def _line_lookups(joined: DataFrame, dim_product: DataFrame | None,
                  dim_promotion: DataFrame | None) -> DataFrame:
    out = _lookup(joined, dim_product, ["productid"], ["productid"], "product_key")
    return _lookup(out, dim_promotion, ["specialofferid", "productid"],
                   ["specialofferid", "productid"], "promotion_key")


def fact_internet_sales(header: DataFrame, detail: DataFrame, dim_customer: DataFrame,
                        dim_product: DataFrame, dim_sales_territory: DataFrame,
                        dim_promotion: DataFrame,
                        current: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per current line of an online order, with surrogate keys and date keys."""
    orders, lines = channel_lines(header, detail, online=True, current=current)
    orders = _lookup(orders, dim_customer, ["customerid"], ["customerid"], "customer_key")
    orders = _lookup(orders, dim_sales_territory, ["territoryid"], ["territoryid"],
                     "territory_key")
    orders = _date_keys(orders).drop("revisionnumber", "onlineorderflag", "customerid",
                                     "territoryid", "orderdate", "duedate", "shipdate")
    joined = lines.join(orders, "salesorderid", "inner")
    return _line_lookups(joined, dim_product, dim_promotion).select(*INTERNET_COLUMNS)


def salespeople(employee: DataFrame) -> DataFrame:
    """Employees with a commission, as (territoryid, salespersonkey)."""
    return employee.where(F.col("commissionpct").isNotNull()).select(
        "territoryid", F.col("businessentityid").alias("salespersonkey"))


def fact_reseller_sales(header: DataFrame, detail: DataFrame, customer: DataFrame,
                        employee: DataFrame, dim_reseller: DataFrame,
                        dim_employee: DataFrame, dim_product: DataFrame,
                        dim_sales_territory: DataFrame, dim_promotion: DataFrame,
                        current: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per current line of an offline order placed by a store customer."""
    orders, lines = channel_lines(header, detail, online=False, current=current)
    stores = customer.where(F.col("storeid").isNotNull()).select("customerid", "storeid")
    orders = orders.join(stores, "customerid", "inner")
    # The order's salesperson: lowest id in its territory, a null territory matching null.
    orders = join_pick_first(orders, salespeople(employee), ["territoryid"], "salespersonkey",
                             null_safe=True)
    orders = _lookup(orders, dim_reseller, ["storeid"], ["storeid"], "reseller_key")
    orders = _lookup(orders, dim_employee, ["salespersonkey"], ["employeekey"], "employee_key")
    orders = _lookup(orders, dim_sales_territory, ["territoryid"], ["territoryid"],
                     "territory_key")
    orders = _date_keys(orders).drop("revisionnumber", "onlineorderflag", "customerid",
                                     "storeid", "salespersonkey", "territoryid", "orderdate",
                                     "duedate", "shipdate")
    joined = lines.join(orders, "salesorderid", "inner")
    return _line_lookups(joined, dim_product, dim_promotion).select(*RESELLER_COLUMNS)


NATURAL_INTERNET_COLUMNS = ["salesorderid", "productid", "customerid", "territoryid",
                            "orderqty", "unitprice", "unitpricediscount", "freight",
                            "taxamt", "totaldue", "orderdatekey", "duedatekey",
                            "shipdatekey"]


def fact_internet_natural(header: DataFrame, detail: DataFrame, customer_dim_rows: DataFrame,
                          promotion_dim_rows: DataFrame) -> DataFrame:
    """Online lines joined to whole natural-key dimensions, keeping their fan-out.

    Each line meets every customer-dimension row of its order's customer and every
    promotion row of its product (whatever the offer). The fan-out is the result; the
    customer side is reduced to one counted row per distinct customer first, and the
    promotion side to a count per product, so the join shuffles counts rather than
    repeated rows before the final expansion.
    """
    orders, lines = channel_lines(header, detail, online=True)
    orders = _date_keys(orders).drop("revisionnumber", "onlineorderflag", "orderdate",
                                     "duedate", "shipdate")
    joined = lines.join(orders, "salesorderid", "inner")
    cust_n = (customer_dim_rows.groupBy("customerid").count()
              .withColumnRenamed("count", "__cust_rows"))
    promo_n = (promotion_dim_rows.where(F.col("productid").isNotNull())
               .groupBy("productid").count().withColumnRenamed("count", "__promo_rows"))
    out = joined.join(cust_n, "customerid", "left").join(promo_n, "productid", "left")
    copies = (F.coalesce(F.col("__cust_rows"), F.lit(1))
              * F.coalesce(F.col("__promo_rows"), F.lit(1)))
    out = out.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return out.select(*NATURAL_INTERNET_COLUMNS)


NATURAL_RESELLER_COLUMNS = ["salesorderid", "productid", "storeid", "businessentityid",
                            "territoryid", "orderqty", "unitprice", "unitpricediscount",
                            "freight", "taxamt", "totaldue", "orderdatekey", "duedatekey",
                            "shipdatekey"]


def fact_reseller_natural(header: DataFrame, detail: DataFrame, customer: DataFrame,
                          employee: DataFrame, employee_dim_rows: DataFrame,
                          reseller_dim_rows: DataFrame, promotion_dim_rows: DataFrame
                          ) -> DataFrame:
    """Reseller lines joined to whole natural-key dimensions, keeping their fan-out.

    Each current line of an offline store-customer order meets every salesperson of the
    order's territory (null-safe), every employee-dimension row of that salesperson (one per
    department stint), every customer of the order's store and every promotion row of its product. `businessentityid` is the salesperson. The
    multiplicities are computed as counts and expanded once at the end.
    """
    orders, lines = channel_lines(header, detail, online=False)
    stores = customer.where(F.col("storeid").isNotNull()).select("customerid", "storeid")
    store_n = (reseller_dim_rows.groupBy("storeid").count()
               .withColumnRenamed("count", "__store_rows"))
    orders = orders.join(stores, "customerid", "inner").join(store_n, "storeid", "left")
    sellers = employee.where(F.col("commissionpct").isNotNull()).select(
        "territoryid", "businessentityid")
    emp_n = (employee_dim_rows.groupBy("employeekey").count()
             .withColumnRenamed("count", "__emp_rows"))
    sellers = sellers.join(emp_n, sellers["businessentityid"] == emp_n["employeekey"], "left"
                           ).drop("employeekey")
    orders = join_null_safe(orders, sellers, ["territoryid"], "left")
    orders = _date_keys(orders).drop("revisionnumber", "onlineorderflag", "orderdate",
                                     "duedate", "shipdate", "customerid")
    joined = lines.join(orders, "salesorderid", "inner")
    promo_n = (promotion_dim_rows.where(F.col("productid").isNotNull())
               .groupBy("productid").count().withColumnRenamed("count", "__promo_rows"))
    out = joined.join(promo_n, "productid", "left")
    copies = (F.coalesce(F.col("__emp_rows"), F.lit(1))
              * F.coalesce(F.col("__store_rows"), F.lit(1))
              * F.coalesce(F.col("__promo_rows"), F.lit(1)))
    out = out.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return out.select(*NATURAL_RESELLER_COLUMNS)
