"""Analytics marts: customer lifetime value, product performance, unsold products.

Facts are aggregated to one row per dimension key before they meet the
dimension. The aggregation is combined map-side, so a customer or product
holding a large share of the facts never sends all its rows to one task, and
the following join pairs two relations that are unique on the key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import calendar_days, compact_id, exact_mean


def as_of_column(as_of: datetime | str | Column | None) -> Column:
    """The reference time as ``timestamp_ntz``; the current local time when ``None``."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def customer_order_stats(fct_orders: DataFrame) -> DataFrame:
    """Per customer id: exact order value sum, order count, first and last order time."""
    return (
        fct_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("total_lifetime_value"),
            F.count("order_id").alias("order_count"),
            F.min("created_at").alias("first_order_date"),
            F.max("created_at").alias("last_order_date"),
        )
    )


def customer_lifetime_value(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """One row per customer with spend, order count, mean order value and order dates.

    Orders of every status count. Customers without orders get 0.00, 0 and
    0.0 with null dates and tenure; orders with a null or unknown customer
    contribute to no row. Tenure counts midnights from first to last order.
    """
    stats = customer_order_stats(fct_orders)
    joined = dim_customers.select("customer_id", "email", "name", "country", "city").join(
        stats, "customer_id", "left"
    )
    total = F.coalesce(F.col("total_lifetime_value"), F.lit(0)).cast("decimal(20,2)")
    count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "email",
        "name",
        "country",
        "city",
        total.alias("total_lifetime_value"),
        count.alias("order_count"),
        F.coalesce(exact_mean("total_lifetime_value", "order_count"), F.lit(0.0)).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        calendar_days("first_order_date", "last_order_date").alias("customer_tenure_days"),
    )


def product_sales_stats(fct_order_items: DataFrame) -> DataFrame:
    """Per product id: revenue, units, price sum and count, distinct orders, first and last sale.

    Orders are counted apart from the sums, so that only the two ids of a line
    are shuffled and the sums are combined map-side. ``order_count`` is null
    for a product whose lines have no order.
    """
    lines = fct_order_items.where(F.col("product_id").isNotNull())
    sums = lines.groupBy("product_id").agg(
        F.sum("total_item_amount").alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
        F.sum("price_at_purchase").alias("_price_sum"),
        F.count("price_at_purchase").alias("_price_count"),
        F.min("updated_at").alias("first_sale_date"),
        F.max("updated_at").alias("last_sale_date"),
    )
    pairs = lines.where(F.col("order_id").isNotNull()).select(
        compact_id("product_id").alias("_product"), compact_id("order_id").alias("_order")
    )
    orders = pairs.distinct().groupBy("_product").agg(F.count(F.lit(1)).alias("order_count"))
    return sums.withColumn("_product", compact_id("product_id")).join(orders, "_product", "left").drop("_product")


def product_performance(dim_products: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """One row per product with revenue, units, unweighted mean price, distinct orders and sale dates.

    The mean price is over lines, unweighted by quantity. Products without
    lines get 0.00, 0, 0.0, 0 and null dates.
    """
    stats = product_sales_stats(fct_order_items)
    joined = dim_products.select(
        "product_id", F.col("name").alias("product_name"), "category", "current_price"
    ).join(stats, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "current_price",
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(30,2)").alias("total_revenue"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(exact_mean("_price_sum", "_price_count"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        "first_sale_date",
        "last_sale_date",
    )


def sold_product_ids(fct_order_items: DataFrame) -> DataFrame:
    """Distinct non-null product ids on order lines, de-duplicated map-side."""
    return fct_order_items.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def unsold_products(
    dim_products: DataFrame,
    fct_order_items: DataFrame,
    as_of: datetime | str | Column | None = None,
) -> DataFrame:
    """Products on no order line, with their age in calendar days at ``as_of``.

    Lines are reduced to distinct product ids before the anti join, so a best
    seller's lines collapse to one key instead of crowding one join task.
    """
    unsold = dim_products.join(sold_product_ids(fct_order_items), "product_id", "left_anti")
    return unsold.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "current_price",
        F.col("created_at").alias("product_created_at"),
        calendar_days("created_at", as_of_column(as_of)).alias("days_since_creation"),
    )


def order_totals(fct_order_items: DataFrame) -> DataFrame:
    """One row per non-null order id on lines: exact line amount sum and line count."""
    return (
        fct_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("total_item_amount").cast("decimal(30,2)").alias("calculated_total"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
