"""Calendar and elapsed-time jobs: a gap-free calendar, holidays, waits, ages, tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import (date_key, days_between, elapsed, full_years,
                                       parse_text_date)
from starforge.plans.sales.current import latest_orders
from starforge.sources.tables import Sources

AS_OF = dt.date(2025, 1, 1)

# Yearly fixed-date holidays used by default: (month, day, name), in list order.
DEFAULT_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (5, 1, "Labour Day"),
    (12, 25, "Christmas Day"),
    (12, 26, "Second Christmas Day"),
]


def calendar(first: F.Column, last: F.Column, spark: SparkSession) -> DataFrame:
    """Every day from `first` to `last` inclusive with date parts and English names.

    The range is one row of two dates; its days are generated by `sequence`, so the
    output size depends on the span of dates, not on the data volume.
    """
    bounds = spark.range(1).select(first.alias("first"), last.alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY")))
                         .alias("date"))
    return days.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"),
        F.weekday("date").alias("weekday"), F.dayofyear("date").alias("day_of_year"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "yyyy-MM-dd").alias("date_str"),
        (F.weekday("date") >= 5).alias("is_weekend"))


def order_date_range(header: DataFrame) -> tuple:
    """Earliest and latest calendar day over all order, due and ship dates."""
    dates = header.select(F.explode(F.array(F.to_date("orderdate"), F.to_date("duedate"),
                                            F.to_date("shipdate"))).alias("d"))
    row = dates.agg(F.min("d").alias("first"), F.max("d").alias("last")).first()
    return row["first"], row["last"]


def dim_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free calendar between the earliest and latest order-header date."""
    first, last = order_date_range(Sources(spark, base_dir)["salesorderheader"])
    if first is None:
        return calendar(F.lit(None).cast("date"), F.lit(None).cast("date"), spark).limit(0)
    return calendar(F.lit(first), F.lit(last), spark)


def flag_holidays(days: DataFrame, holidays: list[tuple[int, int, str]]) -> DataFrame:
    """date_key, date, is_holiday and holiday (names joined by ' / ' in list order).

    The holiday list is a parameter of fixed small size, joined by broadcast.
    """
    spark = days.sparkSession
    table = spark.createDataFrame(
        [(m, d, name, i) for i, (m, d, name) in enumerate(holidays)],
        "h_month int, h_day int, holiday_name string, position int")
    joined = days.join(F.broadcast(table), (F.month("date") == F.col("h_month"))
                       & (F.dayofmonth("date") == F.col("h_day")), "left")
    names = (joined.groupBy("date_key", "date")
             .agg(F.array_sort(F.collect_list(F.when(F.col("holiday_name").isNotNull(),
                                                     F.struct("position", "holiday_name"))))
                  .alias("hits")))
    return names.select(
        "date_key", "date", (F.size("hits") > 0).alias("is_holiday"),
        F.when(F.size("hits") > 0, F.concat_ws(" / ", F.col("hits.holiday_name")))
        .alias("holiday"))


def calendar_holidays(spark: SparkSession, base_dir: str,
                      holidays: list[tuple[int, int, str]] | None = None) -> DataFrame:
    """The order calendar with fixed-date yearly holidays flagged."""
    return flag_holidays(dim_calendar(spark, base_dir),
                         DEFAULT_HOLIDAYS if holidays is None else holidays)


def order_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shipped order, whole days, hours, minutes and seconds from order to shipment."""
    orders = latest_orders(Sources(spark, base_dir)["salesorderheader"].select(
        "salesorderid", "revisionnumber", "orderdate", "shipdate"))
    shipped = orders.where(F.col("shipdate").isNotNull())
    return shipped.select(
        "salesorderid", "orderdate", "shipdate",
        *[elapsed(unit, "orderdate", "shipdate").cast("bigint").alias(f"wait_{name}")
          for unit, name in (("DAY", "days"), ("HOUR", "hours"), ("MINUTE", "minutes"),
                             ("SECOND", "seconds"))])


def employee_age(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age in whole years on 2025-01-01 from the text birth date."""
    emp = Sources(spark, base_dir)["employee"]
    birth = parse_text_date("birthdate")
    return emp.select("businessentityid", birth.alias("birthdate")).select(
        "businessentityid", "birthdate", full_years("birthdate", as_of).alias("age_years"))


def employee_department_tenure(spark: SparkSession, base_dir: str,
                               as_of: dt.date = AS_OF) -> DataFrame:
    """Days in each department stint; current stints are counted to 2025-01-01."""
    hist = Sources(spark, base_dir)["employeedepartmenthistory"]
    end = F.coalesce(F.to_date("enddate"), F.lit(as_of))
    return hist.select("businessentityid", "departmentid", "departmentname", "startdate",
                       "enddate", F.col("enddate").isNull().alias("is_current"),
                       days_between("startdate", end).alias("tenure_days"))
