"""Exchange rates: currencies with their quotes, daily averages and orders in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.sales.current import latest_orders
from starforge.sources.tables import Sources

AMOUNTS = ("subtotal", "taxamt", "freight", "totaldue")
RATE_COLUMNS = ("currencycode", "currencyrateid", "currencyratedate", "fromcurrencycode",
                "averagerate", "endofdayrate")


def currency_dimension(header: DataFrame, rates: DataFrame) -> DataFrame:
    """Each currency that orders use with every quote into it, or one row without any."""
    return header.select("currencycode").distinct().join(
        rates.withColumnRenamed("tocurrencycode", "currencycode"), "currencycode", "left"
    ).select(*RATE_COLUMNS)


def dim_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency dimension over the currencies of the orders."""
    s = Sources(spark, base_dir)
    return currency_dimension(s["salesorderheader"], s["currencyrate"])


def daily_rates(rates: DataFrame) -> DataFrame:
    """Average rate of each currency against the US dollar on every day with a quote."""
    quoted = rates.where((F.col("fromcurrencycode") == "USD") & (F.col("averagerate") > 0))
    return quoted.groupBy(F.col("tocurrencycode").alias("currencycode"),
                          F.to_date("currencyratedate").alias("rate_date")).agg(
        (F.sum("averagerate").cast("double") / F.count("averagerate")).alias("average_rate"),
        F.count(F.lit(1)).alias("quotes"))


def currency_rates_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily average exchange rate per currency."""
    return daily_rates(Sources(spark, base_dir)["currencyrate"])


def rate_of_each_day(rates: DataFrame, last_day) -> DataFrame:
    """currencycode, day, rate and rate_date: a day without a quote has the latest before it.

    Each rate holds until the next; its days up to `last_day` become rows. Their number depends
    on the span of time and the currencies, not on the orders.
    """
    following = F.lead("rate_date").over(Window.partitionBy("currencycode").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date"))
    return (rates.withColumn("until", until).where("rate_date <= until")
            .select("currencycode", F.explode(F.sequence("rate_date", "until")).alias("day"),
                    F.col("average_rate").alias("rate"), "rate_date"))


def orders_in_usd(header: DataFrame, rates: DataFrame) -> DataFrame:
    """Latest orders with their amounts in US dollars; all columns of `header` stay.

    Orders before their currency's first quote have null rates and amounts.
    """
    last_day = header.agg(F.max(F.to_date("orderdate"))).first()[0]
    days = rate_of_each_day(daily_rates(rates), last_day)
    orders = latest_orders(header).withColumn("day", F.to_date("orderdate"))
    usd = F.col("currencycode") == "USD"
    priced = orders.join(days, ["currencycode", "day"], "left").withColumns({
        "rate": F.when(usd, F.lit(1.0)).otherwise(F.col("rate")),
        "rate_date": F.when(usd, F.col("day")).otherwise(F.col("rate_date"))})
    return priced.withColumns({f"{c}_usd": F.col(c).cast("double") / F.col("rate")
                               for c in AMOUNTS if c in header.columns}).drop("day")


def order_amounts_in_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals converted to US dollars with the rate of the order's day."""
    s = Sources(spark, base_dir)
    header = s["salesorderheader"].select("salesorderid", "revisionnumber", "orderdate",
                                          "currencycode", *AMOUNTS)
    return orders_in_usd(header, s["currencyrate"]).select(
        "salesorderid", "orderdate", "currencycode", "rate", "rate_date",
        *[f"{c}_usd" for c in AMOUNTS])


def backlog(header: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders waiting to be shipped on each day and in each territory.

    Orders that wait over the same days are summed first; only these sums are repeated for
    each day, so the work after the first step depends on the span of time alone.
    """
    last_day = header.agg(F.max(F.to_date("orderdate"))).first()[0]
    kept = orders_in_usd(header, rates).where(
        (F.col("status") != 6) & ((F.col("status") != 5) | F.col("shipdate").isNotNull()))
    last = F.lit(last_day).cast("date")
    spans = kept.select(
        "territoryid", F.to_date("orderdate").alias("ordered"), F.to_date("duedate").alias("due"),
        F.least(F.date_sub(F.to_date("shipdate"), 1), last).alias("until"), "totaldue_usd",
    ).where("ordered <= until").groupBy("territoryid", "ordered", "due", "until").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totaldue_usd").alias("usd"))
    days = spans.withColumn("snapshot_date", F.explode(F.sequence("ordered", "until")))
    return days.groupBy("snapshot_date", "territoryid").agg(
        F.sum("orders").alias("waiting_orders"),
        F.coalesce(F.sum(F.when(F.col("due") < F.col("snapshot_date"), F.col("orders"))), F.lit(0))
        .alias("overdue_orders"),
        F.datediff("snapshot_date", F.min("ordered")).alias("oldest_wait_days"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("waiting_usd"))


def order_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily snapshot of the orders waiting to be shipped, with their age and value."""
    s = Sources(spark, base_dir)
    return backlog(s["salesorderheader"].select(
        "salesorderid", "revisionnumber", "orderdate", "duedate", "shipdate", "status",
        "territoryid", "currencycode", "totaldue"), s["currencyrate"])
