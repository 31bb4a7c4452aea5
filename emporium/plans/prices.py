"""Prices paid compared with the list prices of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import month_start
from emporium.session import stored


def price_paid_against_list_price(order_items: DataFrame, orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Every order line with the list price in force when its order was placed, and the differences.

    ``periods`` are a product's price periods (``product_id, period_no, price,
    valid_from, valid_to``). Lines meet them by product and month, so a best
    seller's lines are split by time, and a line looks only at the periods of
    its month. The list price is null without an order or a known product, and
    before the product's first period.
    """
    placed = orders.groupBy(F.col("id").alias("order_id")).agg(F.max("created_at").alias("ordered_at"))
    lines = stored(order_items.join(placed, "order_id", "left").withColumn("month", month_start("ordered_at")))
    months = lines.select("product_id", "month").where("product_id is not null and month is not null").distinct()
    overlap = (F.col("valid_from") < F.add_months("month", 1)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("month"))
    )
    prices = months.join(periods, "product_id").where(overlap).groupBy("product_id", "month").agg(
        F.collect_list(F.struct("period_no", "valid_from", "price")).alias("prices")
    )
    in_force = F.array_max(F.filter("prices", lambda period: period["valid_from"] <= F.col("ordered_at")))["price"]
    gap = (F.col("price_at_purchase") - F.col("list_price")).cast("decimal(11,2)")
    return (
        lines.join(prices, ["product_id", "month"], "left")
        .withColumn("list_price", in_force)
        .select(
            F.col("id").alias("order_item_id"),
            "product_id",
            "ordered_at",
            "price_at_purchase",
            "list_price",
            gap.alias("price_gap"),
            (gap * F.col("quantity")).cast("decimal(22,2)").alias("amount_gap"),
        )
    )
