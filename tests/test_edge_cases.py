"""Hand-made edge cases for the star schema and the date, money and text functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions.dates import (date_key, elapsed, full_years, parse_text_date,
                                       weekend_flag)
from starforge.plans.sales import dimensions as dims
from starforge.plans.sales import facts
from starforge.sources.schemas import RAW_SCHEMAS

TS = dt.datetime


def _empty(spark, table):
    return spark.createDataFrame([], RAW_SCHEMAS[table])


def _rows(spark, table, rows):
    """Rows given as dicts; missing columns are null."""
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 RAW_SCHEMAS[table])


def test_weekend_flag_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (5, 6, 7, 8)], "d date")
    got = [(r.k, r.w) for r in df.select(date_key("d").alias("k"), weekend_flag("d").alias("w"))
           .orderBy("k").collect()]
    assert got == [(20240105, 0), (20240106, 1), (20240107, 1), (20240108, 0)]


def test_same_day_two_times_give_two_date_rows(spark):
    header = _rows(spark, "salesorderheader", [
        {"salesorderid": 1, "orderdate": TS(2024, 1, 6), "duedate": TS(2024, 1, 6, 10),
         "shipdate": None}])
    out = dims.dim_date(header).collect()
    assert len(out) == 2 and {r.datekey for r in out} == {20240106}


def test_wait_over_midnight_counts_whole_elapsed_units(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1, 23, 30), TS(2024, 1, 2, 1, 0, 10))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(*[elapsed(u, "a", "b").alias(u) for u in ("DAY", "HOUR", "MINUTE", "SECOND")]
                  ).first()
    assert (r.DAY, r.HOUR, r.MINUTE, r.SECOND) == (0, 1, 90, 5410)
    back = df.select(elapsed("HOUR", "b", "a").alias("h")).first().h
    assert back == -1


def test_text_birth_dates(spark):
    df = spark.createDataFrame([(" 1990-01-01 ",), ("31/12/1980",), ("31/02/1990",),
                                (None,), ("garbage",)], "t string")
    got = [r.age for r in df.select(full_years(parse_text_date("t"), dt.date(2025, 1, 1))
                                    .alias("age")).collect()]
    assert got == [35, 44, None, None, None]


def test_offer_without_product_keeps_one_promotion_row(spark):
    offer = _rows(spark, "specialoffer", [{"specialofferid": 1, "description": "a"},
                                          {"specialofferid": 2, "description": "b"}])
    link = _rows(spark, "specialofferproduct", [{"specialofferid": 1, "productid": 7}])
    out = dims.dim_promotion(offer, link).orderBy("promotion_key").collect()
    assert [(r.specialofferid, r.productid) for r in out] == [(1, 7), (2, None)]


def _reseller_inputs(spark, territory_of_order):
    header = _rows(spark, "salesorderheader", [
        {"salesorderid": 1, "revisionnumber": 1, "onlineorderflag": False, "customerid": 5,
         "territoryid": territory_of_order, "orderdate": TS(2024, 1, 1),
         "duedate": TS(2024, 1, 5), "freight": Decimal("10"), "taxamt": Decimal("1"),
         "totaldue": Decimal("100")}])
    detail = _rows(spark, "salesorderdetail", [
        {"salesorderid": 1, "salesorderdetailid": i, "orderqty": 1, "productid": 9,
         "specialofferid": 1, "unitprice": Decimal("2"), "unitpricediscount": Decimal("0"),
         "modifieddate": TS(2024, 1, 1)} for i in (11, 12, 13)])
    customer = _rows(spark, "salescustomer", [{"customerid": 5, "storeid": 50}])
    employee = _rows(spark, "employee", [
        {"businessentityid": 300, "territoryid": territory_of_order,
         "commissionpct": Decimal("0.01")},
        {"businessentityid": 200, "territoryid": territory_of_order,
         "commissionpct": Decimal("0.02")},
        {"businessentityid": 100, "territoryid": territory_of_order, "commissionpct": None}])
    return header, detail, customer, employee


def _reseller_fact(spark, territory):
    header, detail, customer, employee = _reseller_inputs(spark, territory)
    store = _rows(spark, "store", [{"businessentityid": 50, "name": "S"}])
    hist = _empty(spark, "employeedepartmenthistory")
    person = _empty(spark, "person")
    return facts.fact_reseller_sales(
        header, detail, customer, employee, dims.dim_reseller(customer, store),
        dims.dim_employee(employee, hist, person),
        dims.dim_product(_empty(spark, "product")),
        dims.dim_sales_territory(_empty(spark, "salesterritory")),
        dims.dim_promotion(_empty(spark, "specialoffer"), _empty(spark, "specialofferproduct")))


def test_salesperson_is_lowest_commissioned_and_null_territory_matches_null(spark):
    for territory in (7, None):
        out = _reseller_fact(spark, territory).collect()
        assert len(out) == 3  # one row per line, never one per salesperson
        # Employee 200 is the lowest commissioned one; its dimension key is 2 of 3.
        assert {r.employee_key for r in out} == {2}
        assert sum(r.freight for r in out) == Decimal("30")  # freight repeats per line


def test_lost_orders_are_absent(spark):
    header = _rows(spark, "salesorderheader", [
        {"salesorderid": 1, "revisionnumber": 1, "onlineorderflag": None, "customerid": 5,
         "orderdate": TS(2024, 1, 1), "duedate": TS(2024, 1, 2)},
        {"salesorderid": 2, "revisionnumber": 1, "onlineorderflag": False, "customerid": 6,
         "orderdate": TS(2024, 1, 1), "duedate": TS(2024, 1, 2)},
        {"salesorderid": 3, "revisionnumber": 1, "onlineorderflag": True, "customerid": 5,
         "orderdate": TS(2024, 1, 1), "duedate": TS(2024, 1, 2)}])
    detail = _rows(spark, "salesorderdetail", [
        {"salesorderid": o, "salesorderdetailid": o * 10, "orderqty": 1, "productid": 1,
         "specialofferid": 1, "modifieddate": TS(2024, 1, 1)} for o in (1, 2, 4)])
    customer = _rows(spark, "salescustomer", [{"customerid": 5}, {"customerid": 6}])
    empty_dims = dict(
        dim_product=dims.dim_product(_empty(spark, "product")),
        dim_sales_territory=dims.dim_sales_territory(_empty(spark, "salesterritory")),
        dim_promotion=dims.dim_promotion(_empty(spark, "specialoffer"),
                                         _empty(spark, "specialofferproduct")))
    internet = facts.fact_internet_sales(
        header, detail, dims.dim_customer(customer, _empty(spark, "person"),
                                          _empty(spark, "address")), **empty_dims)
    assert internet.count() == 0  # order 3 has no line, order 1 has no flag
    reseller = facts.fact_reseller_sales(
        header, detail, customer, _empty(spark, "employee"),
        dims.dim_reseller(customer, _empty(spark, "store")),
        dims.dim_employee(_empty(spark, "employee"), _empty(spark, "employeedepartmenthistory"),
                          _empty(spark, "person")), **empty_dims)
    assert reseller.count() == 0  # order 2's customer has no store


def test_latest_versions_win(spark):
    header = _rows(spark, "salesorderheader", [
        {"salesorderid": 1, "revisionnumber": 1, "onlineorderflag": False,
         "orderdate": TS(2024, 1, 1), "duedate": TS(2024, 1, 2), "customerid": 5},
        {"salesorderid": 1, "revisionnumber": 2, "onlineorderflag": True,
         "orderdate": TS(2024, 1, 1), "duedate": TS(2024, 1, 2), "customerid": 5}])
    detail = _rows(spark, "salesorderdetail", [
        {"salesorderid": 1, "salesorderdetailid": 10, "orderqty": q, "productid": 1,
         "specialofferid": 1, "modifieddate": TS(2024, 1, d)} for q, d in ((1, 1), (7, 3), (1, 1))])
    customer = _rows(spark, "salescustomer", [{"customerid": 5}])
    out = facts.fact_internet_sales(
        header, detail, dims.dim_customer(customer, _empty(spark, "person"),
                                          _empty(spark, "address")),
        dims.dim_product(_empty(spark, "product")),
        dims.dim_sales_territory(_empty(spark, "salesterritory")),
        dims.dim_promotion(_empty(spark, "specialoffer"), _empty(spark, "specialofferproduct"))
    ).collect()
    assert [(r.orderqty, r.customer_key) for r in out] == [(7, 1)]


def test_money_amount_is_exact(spark):
    from starforge.functions.money import line_amount_exact
    df = spark.createDataFrame([(3, Decimal("19.9999"), Decimal("0.3333"))],
                               "orderqty int, unitprice decimal(19,4), "
                               "unitpricediscount decimal(19,4)")
    assert df.select(line_amount_exact().alias("a")).first().a == Decimal("40.00179999")
    assert df.select(F.lit(1)).count() == 1


def test_rates_hold_until_the_next_quote(spark):
    import datetime as dt
    from decimal import Decimal

    from starforge.plans.sales.currency import orders_in_usd

    T = dt.datetime
    rates = spark.createDataFrame(
        [("USD", "EUR", T(2024, 1, 5, 9), Decimal(2)), ("USD", "EUR", T(2024, 1, 5, 17), Decimal(4)),
         ("USD", "EUR", T(2024, 1, 8), Decimal(5)), ("GBP", "EUR", T(2024, 1, 6), Decimal(9))],
        "fromcurrencycode string, tocurrencycode string, currencyratedate timestamp_ntz, "
        "averagerate decimal(19,4)")
    orders = [(n, 1, T(2024, 1, day, 12), code, Decimal(30)) for n, (day, code) in enumerate(
        [(4, "EUR"), (5, "EUR"), (7, "EUR"), (9, "EUR"), (9, "USD"), (9, "XXX")])]
    header = spark.createDataFrame(orders, "salesorderid long, revisionnumber int, "
                                   "orderdate timestamp_ntz, currencycode string, totaldue decimal(19,4)")
    found = {r.salesorderid: (r.rate, r.rate_date and r.rate_date.day, r.totaldue_usd)
             for r in orders_in_usd(header, rates).collect()}
    assert found == {0: (None, None, None), 1: (3, 5, 10), 2: (3, 5, 10), 3: (5, 8, 6), 4: (1, 9, 30),
                     5: (None, None, None)}


def test_small_differences_of_order_totals_are_exact(spark, small_dir):
    from decimal import Decimal

    from starforge.plans.sales.quality import reconcile_order_totals

    rows = reconcile_order_totals(spark, small_dir).where("line_total is not null").collect()
    assert rows and all(r.difference == r.subtotal - r.line_total for r in rows)
    assert all(isinstance(r.difference, Decimal) for r in rows)
