"""Recommendations, price comparison, account consolidation and purchase propensity
against plain versions. All customers, orders and prices are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from emporium.operators import spread
from emporium.plans import accounts, identity, marts, prices, recommendations
from tests.builders import customers, d, order_items, orders, products, ts

AT = datetime(2025, 12, 9)


def catalogue(spark, ids):
    return products(spark, [(i, i, "Toys", d("1.00"), ts("2024-01-01 00:00"), ts("2024-01-01 00:00")) for i in ids])


def plain_partners(orders_of):
    """Per product: the five best partners, from sets of orders."""
    sold = Counter(p for basket in orders_of.values() for p in basket)
    together = Counter(pair for basket in orders_of.values() for pair in combinations(sorted(basket), 2))
    ranked = {}
    for (a, b), n in together.items():
        for one, other in ((a, b), (b, a)):
            ranked.setdefault(one, []).append((-n, -n / (sold[a] + sold[b] - n), other))
    return sorted((p, i, o, -n, -s) for p, found in ranked.items() for i, (n, s, o) in enumerate(sorted(found)[:5], 1))


@pytest.mark.parametrize("block", [200, 9])
def test_partners_match_brute_force_with_a_very_large_order(spark, monkeypatch, block):
    monkeypatch.setattr(recommendations, "BLOCK", block)
    draw = random.Random(5)
    ids = [f"p{i:04d}" for i in range(900)]
    baskets = {f"o{i}": set(draw.choices(ids[:60], k=draw.randrange(1, 6))) | {"p0000"} for i in range(300)}
    baskets["large"] = set(ids)
    lines = [(f"{o}-{p}-{copy}", o, p, 1, d("1.00"), ts("2025-01-01 00:00"))
             for o, basket in baskets.items() for p in basket for copy in range(1 + (p == "p0001"))]
    lines += [("x1", "o1", "unknown", 1, d("1.00"), ts("2025-01-01 00:00")),
              ("x2", None, "p0001", 1, d("1.00"), ts("2025-01-01 00:00")),
              ("x3", "o1", None, 1, d("1.00"), ts("2025-01-01 00:00"))]
    found = recommendations.products_bought_together(catalogue(spark, ids), order_items(spark, lines)).collect()
    assert sorted(map(tuple, found)) == plain_partners(baskets)


def test_large_orders_are_cut_into_units_of_bounded_size(spark):
    bought = spark.range(1000).selectExpr("'o' AS order_id", "cast(id AS string) AS product_id", "1L AS orders")
    found = recommendations.pairs(bought)
    assert found.count() == 1000 * 999 // 2 == found.distinct().count()


def test_spread_join_keeps_every_row(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 'hot', if(id % 3 = 1, cast(id AS string), null)) AS k")
    lookup = rows.where("k is not null").select("k").distinct().where("k < '5' or k = 'hot'").withColumn("v", F.col("k"))
    for how, size in (("left", 1000), ("inner", rows.join(lookup, "k").count())):
        joined = spread.spread_join(rows, lookup, "k", by=["id"], how=how)
        assert joined.count() == joined.select("id").distinct().count() == size
        known = F.col("k") == F.col("v")
        assert joined.where(known).count() == rows.join(lookup, "k").count()


def test_accounts_become_one_customer_and_totals_stay(spark):
    day = "2024-0{}-01 00:00"
    people = customers(spark, [
        ("c3", "ann@example.com", "Ann", "FR", "Paris", ts(day.format(3)), ts(day.format(4))),
        ("c1", "ANN@example.com ", "A. Lee", None, None, ts(day.format(2)), ts(day.format(5))),
        ("c2", "other@example.com", "ann", "DE", "paris", ts(day.format(1)), ts(day.format(5))),
        ("c9", "bo@example.com", "Bo", "US", "Austin", ts(day.format(1)), ts(day.format(1))),
    ])
    sales = orders(spark, [
        (f"o{i}", c, "cancelled", d("1.10"), ts(day.format(6)), ts(day.format(6)))
        for i, c in enumerate(["c1", "c2", "c2", "c3", None, "gone"])
    ])
    masters = accounts.account_masters(identity.customer_identity_clusters(people))
    moved = accounts.orders_of_masters(sales, masters)
    assert moved.schema == sales.schema or moved.columns == sales.columns
    assert {r["id"]: r["customer_id"] for r in moved.collect()} == {
        "o0": "c1", "o1": "c1", "o2": "c1", "o3": "c1", "o4": None, "o5": "gone"}
    merged = accounts.with_lifetime_value(accounts.master_customers(people, masters), moved)
    assert sorted(map(tuple, merged.collect())) == [
        ("c1", "ANN@example.com ", "A. Lee", None, None, ts(day.format(1)), 3, 4, d("4.40")),
        ("c9", "bo@example.com", "Bo", "US", "Austin", ts(day.format(1)), 1, 0, d("0.00")),
    ]


def test_consolidated_totals_equal_the_lifetime_values(spark, sf001):
    from emporium.plans import jobs

    merged = jobs.consolidate_customer_accounts(spark, sf001)
    r = jobs.relations(spark, sf001)
    value = marts.customer_lifetime_value(r.dim_customers, r.fct_orders)
    total = ["sum(order_count)", "sum(total_lifetime_value)"]
    assert merged.selectExpr("sum(accounts)", *total).first()[:] == value.selectExpr("count(*)", *total).first()[:]
    assert spark.table("consolidated.orders").count() == r.raw_orders.count()


@pytest.fixture(scope="module")
def shop(spark):
    """Customers of whom each tenth orders daily and the rest seldom."""
    draw = random.Random(7)
    people, sales = [], []
    for i in range(400):
        people.append((f"c{i}", "x@example.com", "X", None, None, ts("2024-06-01 00:00"), ts("2024-06-01 00:00")))
        for day in range(0, 380, 5 if i % 10 == 0 else 60 + draw.randrange(200)):
            at = datetime(2025, 1, 1) + timedelta(days=day + draw.random())
            sales.append((f"o{i}-{day}", f"c{i}", "pending", d("1.00"), at, at))
    people.append(("new", "x@example.com", "X", None, None, ts("2025-12-10 00:00"), ts("2025-12-10 00:00")))
    return customers(spark, people), orders(spark, sales)
