"""Market-basket analysis of orders.

A basket is the set of distinct products on an order's current lines. Sets of any size are
mined with Spark ML's parallel FP-growth, from per-item conditional trees spread over the
cluster. Pairs alone are counted directly, over the products frequent enough to form one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.sales.current import latest_lines
from starforge.session import cut_lineage
from starforge.sources.tables import Sources


def baskets(header: DataFrame, detail: DataFrame) -> DataFrame:
    """(salesorderid, items): distinct products of the current lines of known orders."""
    lines = latest_lines(detail.select("salesorderid", "salesorderdetailid", "modifieddate",
                                       "productid"))
    orders = header.select("salesorderid").distinct()
    known = lines.join(orders, "salesorderid", "left_semi")
    return known.groupBy("salesorderid").agg(F.collect_set("productid").alias("items"))


def _min_support(min_count: int, n: int) -> float:
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a basket below the
    # wanted count makes that ceiling exact despite floating-point rounding.
    return (min_count - 0.5) / n if n else 1.0


def frequent_itemsets(basket_df: DataFrame, min_count: int, n: int) -> DataFrame:
    """(items, freq) for every itemset held by at least `min_count` baskets."""
    # Mining is spread over one partition per core; the input's own partitioning may
    # have been coalesced to a few partitions by adaptive execution.
    parts = max(basket_df.sparkSession.sparkContext.defaultParallelism,
                basket_df.rdd.getNumPartitions())
    model = FPGrowth(itemsCol="items", minSupport=_min_support(min_count, n),
                     minConfidence=1.0, numPartitions=parts).fit(basket_df)
    return model.freqItemsets


def frequent_product_sets(spark: SparkSession, base_dir: str,
                          min_share: float = 0.01) -> DataFrame:
    """All product sets found together in at least 1% of orders."""
    s = Sources(spark, base_dir)
    b = baskets(s["salesorderheader"], s["salesorderdetail"]).cache()
    n = b.count()
    min_count = max(1, -(-int(round(min_share * 1_000_000)) * n // 1_000_000))
    sets = frequent_itemsets(b, min_count, n)
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("support"),
                       (F.col("freq") / F.lit(n)).alias("support_share"))


def frequent_pairs(basket_df: DataFrame, min_count: int) -> DataFrame:
    """Product pairs held by at least `min_count` baskets, with the counts of both products.

    A pair is at most as frequent as its rarer product, so rare products are dropped first.
    Pairs leave a basket one product at a time and are summed before the shuffle.
    """
    products = basket_df.select("salesorderid", F.explode("items").alias("product"))
    counts = cut_lineage(products.groupBy("product").count().where(F.col("count") >= min_count))
    common = (products.join(counts, "product", "left_semi").groupBy("salesorderid")
              .agg(F.array_sort(F.collect_list("product")).alias("items")).where(F.size("items") > 1))
    pairs = (common.select("items", F.posexplode("items").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(items, place + 2, size(items))"))
                     .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_count))
    for end in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{end}"),
                                         F.col("count").alias(f"count_{end}")), f"product_{end}")
    return pairs


def product_affinity_pairs(spark: SparkSession, base_dir: str, min_baskets: int = 2,
                           min_share: float = 0.001) -> DataFrame:
    """Product pairs bought together in at least 2 baskets and 0.1% of baskets."""
    s = Sources(spark, base_dir)
    b = cut_lineage(baskets(s["salesorderheader"], s["salesorderdetail"]))
    n = b.count()
    share_count = -(-int(round(min_share * 1_000_000)) * n // 1_000_000)
    return frequent_pairs(b, max(min_baskets, share_count)).select(
        "product_a", "product_b", "together", "count_a", "count_b",
        (F.col("together") / F.col("count_a")).alias("confidence_ab"),
        (F.col("together") * F.lit(n) / (F.col("count_a") * F.col("count_b"))).alias("lift"))
