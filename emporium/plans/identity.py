"""Customer accounts that probably belong to one person or household.

Two accounts are linked when their normalised emails are equal, or when
their normalised names and normalised cities are both equal (blank values
never link). Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import text_key
from emporium.operators.components import min_label_components


def identity_memberships(raw_customers: DataFrame) -> DataFrame:
    """(node, group) pairs: each customer's email group and name-and-city group."""
    keys = raw_customers.select(
        F.col("id").alias("node"),
        text_key("email").alias("email_key"),
        text_key("name").alias("name_key"),
        text_key("city").alias("city_key"),
    ).where(F.col("node").isNotNull())
    by_email = keys.where(_filled("email_key")).select(
        "node",
        F.struct(
            F.lit("email").alias("kind"), F.col("email_key").alias("text"), F.lit(None).cast("string").alias("city")
        ).alias("group"),
    )
    by_name_city = keys.where(_filled("name_key") & _filled("city_key")).select(
        "node",
        F.struct(
            F.lit("name_city").alias("kind"), F.col("name_key").alias("text"), F.col("city_key").alias("city")
        ).alias("group"),
    )
    return by_email.unionByName(by_name_city)


def _filled(column: str):
    return F.col(column).isNotNull() & (F.col(column) != "")


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Per customer: the smallest id of its cluster and the cluster's size."""
    nodes = raw_customers.where(F.col("id").isNotNull()).select(F.col("id").alias("node"))
    labels = min_label_components(nodes, identity_memberships(raw_customers))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
