"""Offers for customers, from what customers with similar purchases buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.session import run_folder

#: Groups of customers, and the size of the vectors that they are formed by.
GROUPS = 8
FEATURES = 1024
#: Buyers outside a group that count as much as the group's own when its products are ranked.
PRIOR_BUYERS = 200


def offer_products(purchases: DataFrame, customer: str, product: str, count: int, seed: int = 7) -> DataFrame:
    """``customer, rank, product``: ``count`` products for each customer that they did not buy, best first.

    Customers are grouped by what they bought (k-means over hashed products). A
    product's rank in a group follows its share of buyers there, drawn towards its share among
    all customers where a group is small; equal ones rank by name. A customer gets the first
    products of the group's ranking that are not their own, fewer only if fewer exist.
    """
    spark = purchases.sparkSession
    folder = run_folder(spark, "offers")
    purchases.groupBy(customer).agg(F.collect_set(product).alias("own")).write.parquet(f"{folder}/customers")
    customers = spark.read.parquet(f"{folder}/customers")
    if customers.isEmpty():
        return customers.select(customer, F.lit(1).alias("rank"), F.lit("").alias(product))

    counted = HashingTF(inputCol="own", outputCol="counts", numFeatures=FEATURES, binary=True).transform(customers)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(counted)
    grouped = KMeans(k=GROUPS, seed=seed, maxIter=10, predictionCol="group_").fit(vectors).transform(vectors)
    grouped.select(customer, "own", "group_").write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")

    buyers = grouped.select("group_", F.explode("own").alias(product)).groupBy("group_", product).agg(F.count("*").alias("buyers"))
    sizes = grouped.groupBy("group_").agg(F.count("*").alias("members"))
    overall = buyers.groupBy(product).agg((F.sum("buyers") / F.lit(customers.count())).alias("share"))
    # Every group ranks every product, also those that none of its members bought.
    everywhere = overall.withColumn("group_", F.explode(F.array(*[F.lit(g) for g in range(GROUPS)])))
    score = (F.coalesce("buyers", F.lit(0)) + PRIOR_BUYERS * F.col("share")) / (F.col("members") + PRIOR_BUYERS)
    scored = everywhere.join(F.broadcast(sizes), "group_").join(buyers, ["group_", product], "left").select("group_", product, score.alias("score"))
    # Among as many products as the largest purchase history holds and `count` more, each customer has `count` new ones.
    needed = customers.agg(F.max(F.size("own"))).first()[0] + count
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("group_").orderBy(F.desc("score"), product))).where(F.col("place") <= needed)
    rankings = best.groupBy("group_").agg(F.array_sort(F.collect_list(F.struct("place", product))).alias("ranking")) \
        .select("group_", F.transform("ranking", lambda r: r[product]).alias("ranking"))
    first = F.slice("ranking", F.lit(1), F.size("own") + count)
    offers = grouped.join(rankings, "group_").select(customer, F.slice(F.array_except(first, "own"), 1, count).alias("offers"))
    return offers.select(customer, F.posexplode("offers").alias("at", product)).select(customer, (F.col("at") + 1).alias("rank"), product)
