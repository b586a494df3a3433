"""What late and changed rows did to the revenue of months already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.money import line_amount_exact
from starforge.sources.tables import Sources


def month_close(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders and revenue per order month, as known when the month closed and as known now.

    Every version of a row holds from when it was written until a better one was. An order
    version can only count at the close of its own month, so one join of orders and lines
    answers for all months at once.
    """
    better = (Window.partitionBy("salesorderid").orderBy(F.desc("revisionnumber"))
              .rowsBetween(Window.unboundedPreceding, -1))
    close = F.to_timestamp_ntz(F.add_months(month_start("orderdate"), 1))
    orders = (header.select("salesorderid", "revisionnumber", "orderdate", "modifieddate")
              .dropDuplicates(["salesorderid", "revisionnumber"])
              .withColumn("until", F.min("modifieddate").over(better)).withColumn("close", close)
              .select("salesorderid", "close", month_start("orderdate").alias("order_month"),
                      F.col("until").isNull().alias("order_now"),
                      ((F.col("modifieddate") < F.col("close"))
                       & (F.col("until").isNull() | (F.col("until") >= F.col("close"))))
                      .alias("order_at_close")).where("order_now or order_at_close"))
    later = Window.partitionBy("salesorderdetailid").orderBy("modifieddate")
    lines = (detail.select("salesorderid", "salesorderdetailid", "modifieddate", "orderqty",
                           "unitprice", "unitpricediscount")
             .dropDuplicates(["salesorderdetailid", "modifieddate"])
             .withColumn("until", F.lead("modifieddate").over(later))
             .withColumn("amount", line_amount_exact())
             .select("salesorderid", "modifieddate", "until", "amount"))
    known = F.col("until").isNull() | (F.col("until") >= F.col("close"))
    matched = lines.join(orders, "salesorderid").select(
        "order_month", "salesorderid", "amount",
        (F.col("order_at_close") & (F.col("modifieddate") < F.col("close")) & known).alias("at_close"),
        (F.col("order_now") & F.col("until").isNull()).alias("now")).where("at_close or now")
    per_order = matched.groupBy("order_month", "salesorderid").agg(*[
        part for when in ("at_close", "now") for part in (
            F.max(when).alias(f"order_{when}"), F.sum(F.when(F.col(when), F.col("amount"))).alias(when))])
    return per_order.groupBy("order_month").agg(*[
        part for when in ("at_close", "now") for part in (
            F.count_if(f"order_{when}").alias(f"orders_{when}"),
            F.coalesce(F.sum(when).cast("double"), F.lit(0.0)).alias(f"revenue_{when}"))])


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each order month as known at its end, and as known now."""
    s = Sources(spark, base_dir)
    return month_close(s["salesorderheader"], s["salesorderdetail"])
