"""Connected components of links between nodes, labelled by the smallest node.

Every round rewires the links twice. First each node hands the neighbours
above it to the smallest node it knows; then each node keeps one link, to its
smallest neighbour, and passes its other neighbours on to that one. The links
so turn into stars around the smallest node of each component, in a number of
rounds that grows with the logarithm of the longest chain. No pair is ever
emitted that was not a link before the round, and minima are combined
map-side, so a node with very many neighbours does not land in one task.
Each round is stored in the checkpoint directory, which keeps the lineage one
round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns, in either direction).

    ``component`` is the smallest node reachable. Links to null or from a node
    to itself join nothing; a node without any other link is not returned.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    down = stored(down.distinct())
    before = _signature(down)
    while before[0]:
        down = stored(_keep_smallest(_hand_over_larger(down)).distinct())
        after = _signature(down)
        if after == before:
            break
        before = after
    return down.select("node", F.col("low").alias("component")).union(down.select("low", "low").distinct())


def _signature(links: DataFrame) -> tuple:
    """Count and order-independent hash of the links, equal when a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _hand_over_larger(down: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    smallest = down.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("lowest"))
    return down.join(smallest, "low", "left").select("node", F.coalesce("lowest", "low").alias("low"))


def _keep_smallest(down: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    smallest = down.groupBy("node").agg(F.min("low").alias("lowest"))
    passed = down.join(smallest, "node").where(F.col("low") != F.col("lowest")).select("low", "lowest")
    return smallest.withColumnRenamed("lowest", "low").union(passed)


def min_label_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of nodes that share groups, without pairs inside a group.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and
    ``group`` (any comparable type). Members link to the smallest member of
    their group. Returns ``node, component`` for every distinct node.
    """
    members = stored(memberships.select("node", "group").distinct())
    heads = members.groupBy("group").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size"))
    links = members.join(heads.where("size > 1"), "group").select("node", "head")
    found = connected_components(links)
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
