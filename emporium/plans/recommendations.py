"""Products that customers buy together.

Orders are baskets of distinct products. Products are numbered in the order of
their ids, so that pairs are short and ties still go to the smaller id. Every pair of products in a basket is
counted, combined map-side, so a best seller's pairs never meet as single rows.
A basket of many products would yield its pairs in one task; it is cut into
blocks, and each pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.spread import spread_join
from emporium.session import stored

PARTNERS = 5
#: Products of one order whose pairs are made in one place.
BLOCK = 200


def baskets(products: DataFrame, order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``order_id, product_id, orders``: each known product of an order once, with its number of orders.

    Products are given by number; the second result has the id, ``name``, of each.
    """
    lines = order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    bought = stored(lines.select("order_id", "product_id").distinct())
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    known = products.select(F.col("id").alias("product_id")).distinct().join(counts, "product_id")
    # Sorted partitions get growing numbers; storing them keeps each product's number the same from here on.
    numbered = stored(known.orderBy("product_id").withColumn("number", F.monotonically_increasing_id()))
    met = spread_join(bought, numbered, "product_id", by=["order_id"], how="inner")
    number = F.col("number").alias("product_id")
    return met.select("order_id", number, "orders"), numbered.select(number, F.col("product_id").alias("name"))


def pairs(bought: DataFrame) -> DataFrame:
    """Each two products of an order once, the smaller id as ``a``, with their numbers of orders."""
    bought = stored(bought)
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Stored, the few large orders are known to be few, and the others need not be shuffled to meet them.
    large = stored(sizes.where("blocks > 1"))
    dealt = bought.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = dealt.select("order_id", F.struct("product_id", "orders").alias("product"), "blocks", block.alias("block"))
    left = dealt.select(
        "order_id", F.col("product").alias("a"), F.col("block").alias("i"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("j")
    )
    right = dealt.select(
        "order_id", F.col("product").alias("b"), F.explode(F.expr("sequence(0, block)")).alias("i"), F.col("block").alias("j")
    )
    met = left.join(right, ["order_id", "i", "j"]).where("i < j or a.product_id < b.product_id")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def products_bought_together(products: DataFrame, order_items: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each product, the ``partners`` products that share the most orders with it.

    ``similarity`` is the share of orders with both among those with either.
    Ties go to the higher similarity, then to the smaller id. Lines without an
    order or with an unknown product don't count.
    """
    bought, names = baskets(products, order_items)
    together = pairs(bought).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    either = F.col("a.orders") + F.col("b.orders") - F.col("orders_together")
    scored = together.withColumn("similarity", F.col("orders_together") / either)
    both = scored.select("a", "b", "orders_together", "similarity").union(
        scored.select("b", "a", "orders_together", "similarity")
    )
    order = Window.partitionBy("a.product_id").orderBy(F.desc("orders_together"), F.desc("similarity"), "b.product_id")
    best = (
        both.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= partners)
        .select("a.product_id", F.col("b.product_id").alias("other"), "rank", "orders_together", "similarity")
    )
    others = names.select(F.col("product_id").alias("other"), F.col("name").alias("other_product_id"))
    return best.join(names, "product_id").join(others, "other").select(
        F.col("name").alias("product_id"), "rank", "other_product_id", "orders_together", "similarity"
    )
