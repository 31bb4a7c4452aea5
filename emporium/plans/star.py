"""Star schema: two dimensions and two facts, projected from the raw layer.

The models rename keys to the star schema and copy values unchanged; they
neither filter nor clean, so the quality checks see the data as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per merged customer; ``id`` becomes ``customer_id``."""
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        "email",
        "name",
        "country",
        "city",
        "created_at",
        "updated_at",
    )


def dim_products(raw_products: DataFrame) -> DataFrame:
    """One row per merged product; ``price`` becomes ``current_price``."""
    return raw_products.select(
        F.col("id").alias("product_id"),
        "name",
        "category",
        F.col("price").alias("current_price"),
        "created_at",
        "updated_at",
    )


def fct_orders(raw_orders: DataFrame) -> DataFrame:
    """Order fact at order grain; the stored total is copied, not recomputed."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "status",
        "total_amount",
        "created_at",
        "updated_at",
    )


def fct_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order-line fact with ``total_item_amount`` = quantity x purchase price, exact in decimal."""
    quantity = F.col("quantity").cast("bigint")
    return raw_order_items.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        quantity.alias("quantity"),
        "price_at_purchase",
        (quantity.cast("decimal(20,0)") * F.col("price_at_purchase")).cast("decimal(20,2)").alias("total_item_amount"),
        "updated_at",
    )
