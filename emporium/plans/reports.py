"""Analytics reports over the warehouse relations.

Every report aggregates facts on the map side before any join, so a hot
customer, product or status contributes pre-combined rows instead of its
raw rows. Windows run only over aggregated, bounded inputs (one row per
category or status) or over keys spread by a salt.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import calendar_days, exact_mean, month_start, text_key
from emporium.plans.marts import as_of_column

CANCELLED = "cancelled"


def _share(part: str, alias: str) -> Column:
    """``part`` divided by its total over all result rows, as double; null when the total is 0.

    The window has no partition key, so it must only run over aggregated
    rows (one per category or status).
    """
    total = F.sum(F.col(part)).over(Window.partitionBy())
    return (F.col(part).cast("double") / F.nullif(total.cast("double"), F.lit(0.0))).alias(alias)


def inactive_customers(
    dim_customers: DataFrame, fct_orders: DataFrame, as_of: datetime | str | Column | None = None
) -> DataFrame:
    """Customers with no order of any status, with their account age in calendar days."""
    buyers = fct_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return dim_customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id",
        "email",
        "name",
        "country",
        "city",
        "created_at",
        calendar_days("created_at", as_of_column(as_of)).alias("days_since_signup"),
    )


def revenue_by_category(product_performance: DataFrame) -> DataFrame:
    """Products, sold products, revenue, units and revenue share per exact category text."""
    per_category = product_performance.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("order_count") > 0).alias("sold_products"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
    )
    return per_category.select("*", _share("total_revenue", "revenue_share"))


def lifetime_value_by_country(clv: DataFrame) -> DataFrame:
    """Customers, buyers, orders, total and mean value per buyer for each exact country text."""
    return clv.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_count") > 0).alias("buyers"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("total_lifetime_value").cast("decimal(38,2)").alias("total_lifetime_value"),
    ).select("*", exact_mean("total_lifetime_value", "buyers").alias("avg_value_per_buyer"))


def order_status_summary(fct_orders: DataFrame) -> DataFrame:
    """Orders, order value and share of orders per exact status text."""
    per_status = fct_orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
    )
    return per_status.select("*", _share("orders", "order_share"))


def daily_order_revenue(fct_orders: DataFrame) -> DataFrame:
    """Orders and order value per creation date, with cancelled orders counted apart."""
    cancelled = F.col("status") == F.lit(CANCELLED)
    return fct_orders.groupBy(F.col("created_at").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("gross_amount"),
        F.count_if(cancelled).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(cancelled, F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)").alias(
            "cancelled_amount"
        ),
    )


def monthly_customer_cohorts(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Active customers, orders and spend per (first-order month, order month).

    Orders are first rolled up per (customer, month), so the join with the
    per-customer cohort pairs at most one row per customer and month.
    """
    known = dim_customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    monthly = (
        fct_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("created_at").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
        .join(known, "customer_id", "left_semi")
    )
    cohort = monthly.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (
        monthly.join(cohort, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("amount").cast("decimal(38,2)").alias("amount"),
        )
    )


def top_customers_by_value(clv: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value; ties by customer id.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so
    at most ``k`` rows per partition ever move.
    """
    order = [F.col("total_lifetime_value").desc(), F.col("customer_id").asc()]
    top = clv.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "email",
        "name",
        "total_lifetime_value",
        "order_count",
    )


def top_products_by_category(performance: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` products with the highest revenue within each exact category text.

    A category can hold a large share of the catalogue, so products are first
    ranked within (category, salt) and only each salt's top ``k`` survive; the
    final rank per category runs over at most ``k x salt_buckets`` rows.
    """
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    salted = performance.select(
        "category",
        "product_id",
        "product_name",
        "total_revenue",
        "units_sold",
        F.pmod(F.xxhash64("product_id"), F.lit(salt_buckets)).alias("_salt"),
    )
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("category", "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int"), "product_id", "product_name", "total_revenue", "units_sold"
    )


def order_line_stats(fct_order_items: DataFrame) -> DataFrame:
    """Per non-null order id on lines: line count, units and exact line total."""
    return (
        fct_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_item_amount").cast("decimal(30,2)").alias("line_total"),
        )
    )


def whale_orders(fct_orders: DataFrame, fct_order_items: DataFrame, min_lines: int = 20) -> DataFrame:
    """Orders with at least ``min_lines`` lines, with their units and line total."""
    big = order_line_stats(fct_order_items).where(F.col("line_count") >= min_lines)
    return fct_orders.join(big, "order_id").select(
        "order_id", "customer_id", "status", "total_amount", "line_count", "units", "line_total"
    )


def multi_price_products(dim_products: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Products sold at two or more distinct prices, with the quantity-weighted mean price."""
    per_product = (
        fct_order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("price_at_purchase").alias("distinct_prices"),
            F.min("price_at_purchase").alias("min_price"),
            F.max("price_at_purchase").alias("max_price"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_item_amount").alias("_amount"),
            F.sum("quantity").alias("_units"),
        )
        .where(F.col("distinct_prices") >= 2)
    )
    return dim_products.join(per_product, "product_id").select(
        "product_id",
        "current_price",
        F.col("distinct_prices").cast("bigint"),
        "min_price",
        "max_price",
        F.col("lines").cast("bigint"),
        exact_mean("_amount", "_units").alias("weighted_avg_price"),
    )


def repeat_buyer_share(clv: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (two or more orders) and their share per exact country text."""
    return (
        clv.where(F.col("order_count") > 0)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("order_count") >= 2).alias("repeat_buyers"),
        )
        .select("*", exact_mean("repeat_buyers", "buyers").alias("repeat_share"))
    )


def lines_per_order_histogram(raw_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Number of orders by line count, orders without lines included (count 0)."""
    counts = (
        order_lines.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    per_order = raw_orders.select("id").join(counts, "id", "left").select(
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")
    )
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders")).select(
        "line_count", "orders", (F.col("orders") * F.col("line_count")).alias("lines")
    )


def country_category_revenue(
    fct_order_items: DataFrame, fct_orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Revenue, units, distinct orders and distinct buyers per (customer country, product category).

    Lines meet their product's category first, then their order, which is
    resolved to its customer's country once. They are shuffled once for each of
    the two joins; the rows of one order are then already together to be summed.
    """
    lines = fct_order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id", F.col("total_item_amount").alias("revenue"), F.col("quantity").alias("units")
    )
    order_country = (
        fct_orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(dim_customers.select("customer_id", "country"), "customer_id")
    )
    categories = dim_products.select("product_id", "category")
    joined = lines.join(categories, "product_id").drop("product_id").join(order_country, "order_id")
    # An order has one customer, so that counting groups level by level counts distinct orders and buyers.
    sums = [F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units")]
    per_order = joined.groupBy("country", "category", "customer_id", "order_id").agg(*sums)
    per_buyer = per_order.groupBy("country", "category", "customer_id").agg(*sums, F.count(F.lit(1)).alias("orders"))
    return per_buyer.groupBy("country", "category").agg(
        *sums, F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("buyers")
    )


def order_fulfilment_lead_times(raw_orders: DataFrame) -> DataFrame:
    """Hours from creation to final update for delivered and cancelled orders, per status."""
    finished = raw_orders.where(
        F.col("status").isin("delivered", CANCELLED) & (F.col("updated_at") > F.col("created_at"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")).cast("double") / 3.6e9
    return (
        finished.select("status", hours.alias("_hours"))
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("_hours").alias("mean_hours"),
            F.min("_hours").alias("min_hours"),
            F.max("_hours").alias("max_hours"),
        )
    )


def order_total_mismatches(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Orders whose total is over a cent from their line total, with both values and the difference."""
    totals = order_line_stats(fct_order_items)
    joined = fct_orders.join(totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(30,2)").alias("line_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    difference = (F.col("total_amount") - F.col("line_total")).cast("decimal(31,2)")
    return joined.select("*", difference.alias("difference")).where(F.abs(F.col("difference")) > 0.01)


def orphan_order_lines(raw_order_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Lines whose non-null order or product reference matches no merged parent.

    Missing references are found among distinct referenced values first, so
    only those (usually few) values are joined back to the lines.
    """

    def missing(column: str, parents: DataFrame, flag: str) -> DataFrame:
        refs = raw_order_items.where(F.col(column).isNotNull()).select(column).distinct()
        ids = parents.select(F.col("id").alias(column))
        return refs.join(ids, column, "left_anti").withColumn(flag, F.lit(True))

    lines = raw_order_items.select(F.col("id").alias("order_item_id"), "order_id", "product_id")
    flagged = lines.join(missing("order_id", raw_orders, "missing_order"), "order_id", "left").join(
        missing("product_id", raw_products, "missing_product"), "product_id", "left"
    )
    return flagged.where(F.col("missing_order").isNotNull() | F.col("missing_product").isNotNull()).select(
        "order_item_id",
        "order_id",
        "product_id",
        F.coalesce(F.col("missing_order"), F.lit(False)).alias("missing_order"),
        F.coalesce(F.col("missing_product"), F.lit(False)).alias("missing_product"),
    )


def duplicate_email_customers(raw_customers: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more customers, with their sorted ids."""
    keyed = raw_customers.select(text_key(F.translate("email", "İΣ", "iσ")).alias("email_key"), "id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")
    )
    return (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("id")).alias("customer_ids"))
        .where(F.col("customers") >= 2)
    )
