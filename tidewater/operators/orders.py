"""Reports over typed orders joined to the customer and product masters.

Every report pre-aggregates orders on the join key before joining the master
table, so the shuffle carries one row per key (a hot customer or product
costs one row) and the join input shrinks to the number of distinct keys.
Joins are left to the optimizer: adaptive execution broadcasts a side whose
measured size is under the broadcast threshold and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch size of HyperLogLog distinct counts: 2**12 buckets, about 1.6%
# standard error; small cardinalities are counted exactly from the coupon list.
HLL_LG_K = 12
# KLL quantile sketch size: about 0.3% normalised rank error; groups of up to
# k values are kept whole, so their quantiles are exact.
KLL_K = 1_000


def daily_revenue_by_category(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Per order day and product category (as stored; null when unknown): lines, quantity, revenue."""
    per_product = typed.groupBy(F.to_date("order_date").alias("order_day"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"))
    joined = per_product.join(products.select("product_id", "category"), on="product_id", how="left")
    return joined.groupBy("order_day", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").alias("revenue"))


def customer_order_summary(typed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer row: lines, revenue, first and last order time; customers without orders included."""
    per_customer = typed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return customers.select("customer_id", "name").join(per_customer, on="customer_id", how="left").select(
        "customer_id", "name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "first_order", "last_order")


def top_products_by_revenue(typed: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (ties by smaller id), with their names."""
    per_product = typed.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    # Numbering the k kept rows: a window over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("revenue"), F.asc("product_id"))).cast("int"))
    return ranked.join(products.select("product_id", "name"), on="product_id", how="left").select(
        "rank", "product_id", "name", "revenue", F.col("lines").cast("bigint").alias("lines"))


def approx_distinct_customers_per_day(typed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per order day: exact lines and a HyperLogLog estimate of distinct customers."""
    return typed.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))


def approx_total_quantiles(typed: DataFrame, products: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per category (as in the daily revenue): lines, approximate p50 and p90 of total_price.

    One mergeable quantile sketch per product is built before the join, so
    the join carries one sketch per product instead of every order line;
    the sketches are merged per category.
    """
    per_product = typed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("total_price", k).alias("_s"))
    joined = per_product.join(products.select("product_id", "category"), on="product_id", how="left")
    merged = joined.groupBy("category").agg(F.sum("lines").cast("bigint").alias("lines"),
                                            F.kll_merge_agg_double("_s", k).alias("_m"))
    return merged.select("category", "lines", F.kll_sketch_get_quantile_double("_m", F.lit(0.5)).alias("p50"),
                         F.kll_sketch_get_quantile_double("_m", F.lit(0.9)).alias("p90"))


def email_duplicates(customers: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower-case) held by two or more customers."""
    norm = customers.where(F.col("email").isNotNull()).select(
        "customer_id", "email", F.lower(F.trim("email")).alias("email_norm"))
    return norm.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.countDistinct("email").alias("variants"),
    ).where(F.col("customers") >= 2)


def dangling_references(typed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order rows whose customer or product is not in the master tables.

    The missing ids are found from the distinct ids of the orders (an
    anti-join of two key sets) and checkpointed, so that Spark knows the size
    of that usually tiny set when it plans the join with the order lines.
    """
    def missing(key: str, master: DataFrame, flag: str) -> DataFrame:
        return (typed.select(key).distinct().join(master.select(key), on=key, how="left_anti")
                .withColumn(flag, F.lit(True)).checkpoint())

    flagged = (typed.select("order_id", "customer_id", "product_id")
               .join(missing("customer_id", customers, "_mc"), on="customer_id", how="left")
               .join(missing("product_id", products, "_mp"), on="product_id", how="left"))
    kind = (F.when(F.col("_mc").isNotNull() & F.col("_mp").isNotNull(), F.lit("both"))
            .when(F.col("_mc").isNotNull(), F.lit("customer"))
            .when(F.col("_mp").isNotNull(), F.lit("product")))
    return flagged.select("order_id", "customer_id", "product_id", kind.alias("missing")).where(
        F.col("missing").isNotNull())
