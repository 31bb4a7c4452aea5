"""One master customer for the accounts of a person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.spread import spread_join
from emporium.plans.marts import customer_order_stats


def account_masters(clusters: DataFrame) -> DataFrame:
    """Which account goes into which master customer: ``account_id, customer_id``."""
    return clusters.select(F.col("id").alias("account_id"), F.col("cluster_id").alias("customer_id"))


def master_customers(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """One customer per cluster, with its contact data from the account that changed last.

    Ties go to the smaller account id. Contact data is never mixed from two
    accounts. ``created_at`` is the earliest of the cluster and ``accounts``
    its size.
    """
    since = F.expr("timestampdiff(MICROSECOND, updated_at, TIMESTAMP_NTZ '9999-12-31')")
    latest = F.min(F.struct(since, "id", "email", "name", "country", "city"))
    return (
        customers.join(masters, F.col("id") == F.col("account_id"))
        .groupBy("customer_id")
        .agg(latest.alias("latest"), F.min("created_at").alias("created_at"), F.count_distinct("id").alias("accounts"))
        .select("customer_id", "latest.email", "latest.name", "latest.country", "latest.city", "created_at", "accounts")
    )


def orders_of_masters(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """All orders, with the master's id in place of an account's; guests' and unknown customers' orders stay as they are."""
    moved = masters.where("account_id <> customer_id").withColumnsRenamed(
        {"account_id": "_account", "customer_id": "_master"}
    )
    found = spread_join(orders.withColumn("_account", F.col("customer_id")), moved, "_account", by=["id"])
    return found.withColumn("customer_id", F.coalesce("_master", "customer_id")).select(orders.columns)


def with_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Master customers with the number and the exact value of their orders, of every status."""
    value = customer_order_stats(orders.withColumnRenamed("id", "order_id")).select(
        "customer_id", "order_count", "total_lifetime_value"
    )
    return customers.join(value, "customer_id", "left").withColumns(
        {
            "order_count": F.coalesce("order_count", F.lit(0)).cast("bigint"),
            "total_lifetime_value": F.coalesce("total_lifetime_value", F.lit(0)).cast("decimal(38,2)"),
        }
    )
