"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans import sqlparts
from stratum.session import materialize

BASKET_INPUT = ["SalesOrderID", "ProductID"]
BLOCK_PRODUCTS = 200
PAIRS_PER_TASK = 2_000_000


def orders_and_tasks(bought: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> tuple[int, int]:
    """The number of orders, and how many tasks their pairs of products take with about ``pairs_per_task`` each."""
    sizes = bought.groupBy("SalesOrderID").agg(F.count("ProductID").alias("n"))
    orders, pairs = sizes.agg(F.count("*"), F.sum(F.expr("n * (n - 1) div 2"))).first()
    return orders, max(1, -(-(pairs or 0) // pairs_per_task))


def products_bought_together(sales: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of products in a common order: how many orders hold both, each, and the lift over chance.

    An order's products stand in blocks of about ``block_products``. Most orders have one; for a very large order
    every two of its blocks meet in a row of their own, so that no task has to pair a whole order. Orders are dealt to
    tasks by their number of pairs: few rows can make very many, which a task counts in memory.
    """
    stored = materialize(sales.select(*BASKET_INPUT).distinct())
    total, tasks = orders_and_tasks(stored)
    bought = stored.where(F.col("ProductID").isNotNull()).repartition(tasks, "SalesOrderID")
    sizes = bought.groupBy("SalesOrderID").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    blocks = (bought.join(sizes, "SalesOrderID").withColumn("block", F.pmod(F.xxhash64("ProductID"), F.col("blocks")))
              .groupBy("SalesOrderID", "block", "blocks").agg(F.collect_list("ProductID").alias("left")))
    alone = blocks.where("blocks = 1").select("left", F.col("left").alias("right"), F.lit(True).alias("same"))
    many = blocks.where("blocks > 1").select("SalesOrderID", "block", "left")
    others = many.select("SalesOrderID", F.col("block").alias("other"), F.col("left").alias("right"))
    met = many.join(others, "SalesOrderID").where("block <= other").select("left", "right", (F.col("block") == F.col("other")).alias("same"))
    a, b = F.col("a"), F.col("b")
    pairs = (alone.unionByName(met).select(F.explode("left").alias("a"), "right", "same").select("a", F.explode("right").alias("b"), "same")
             .where(~F.col("same") | (a < b)).groupBy(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b"))
             .agg(F.count("*").alias("orders_together")))
    orders = stored.where(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(F.count("*").alias("orders"))
    side = lambda s: orders.select(F.col("ProductID").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"))
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT SalesOrderID, ProductID FROM ({sqlparts.silver_salesorder_sql(BASKET_INPUT)})),
n AS (SELECT ProductID, count(*) AS orders FROM b GROUP BY ProductID),
p AS (SELECT x.ProductID AS product_a, y.ProductID AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.SalesOrderID = y.SalesOrderID AND x.ProductID < y.ProductID GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT SalesOrderID) FROM b) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM p JOIN n x ON product_a = x.ProductID JOIN n y ON product_b = y.ProductID"""
