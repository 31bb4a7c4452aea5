"""Queries without a fixed SQL answer, checked against brute force, bounds and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.functions import text_key
from emporium.operators.sampling import exact_sample_size, sample_exact
from emporium.plans import forecast, identity, jobs, segments
from emporium.sources.tables import Sources
from tests.builders import customers, d, ts


@pytest.fixture(params=["sf0.01", "odd"])
def snapshot(request, data_root):
    return f"{data_root}/{request.param}"


def test_exact_sample_size_and_reproducibility(spark, snapshot):
    people = Sources(spark, snapshot).customers
    n = people.count()
    first = sample_exact(people, 0.8, seed=7)
    ids = [r.id for r in first.collect()]
    assert len(ids) == math.floor(n * 0.8) == len(set(ids))
    shuffled = people.repartition(5, "email").orderBy(F.rand(3))
    assert sorted(r.id for r in sample_exact(shuffled, 0.8, seed=7).collect()) == sorted(ids)
    other = {r.id for r in sample_exact(people, 0.8, seed=8).collect()}
    assert other != set(ids)
    assert {r.id for r in first.join(people, "id", "left_anti").collect()} == set()


def test_sample_is_roughly_uniform_across_seeds(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("id"))
    hits = np.zeros(200)
    for seed in range(40):
        for r in sample_exact(df, 0.25, seed=seed).collect():
            hits[int(r.id)] += 1
    assert hits.sum() == 40 * 50
    assert hits.min() > 0 and hits.max() < 30


def test_exact_sample_size_uses_decimal_fraction():
    assert exact_sample_size(100, 0.29) == 29
    assert exact_sample_size(7, 0.5) == 3


def _components_brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for cid, email, name, city in rows:
        keys = []
        e = (email or "").strip().lower()
        n, c = (name or "").strip().lower(), (city or "").strip().lower()
        if e:
            keys.append(("e", e))
        if n and c:
            keys.append(("n", n, c))
        for k in keys:
            groups.setdefault(k, []).append(cid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    clusters = {}
    for cid in parent:
        clusters.setdefault(find(cid), []).append(cid)
    return {cid: (min(m), len(m)) for m in clusters.values() for cid in m}


def test_identity_clusters_match_union_find(spark, snapshot):
    raw = jobs.relations(spark, snapshot).raw_customers
    # Made-up accounts chained by a shared email and a shared name and city.
    extra = customers(
        spark,
        [
            ("zz-1", " Chain@Example.com", "Pat Roe", "Oslo", "Oslo", ts("2024-01-01 00:00"), ts("2024-01-01 00:00")),
            ("zz-2", "chain@example.com\n", "Kim Lee", "Oslo", "Bergen",
             ts("2024-01-01 00:00"), ts("2024-01-01 00:00")),
            ("zz-3", "kim@example.com", " kim lee ", "Oslo", "BERGEN", ts("2024-01-01 00:00"), ts("2024-01-01 00:00")),
            ("zz-4", "solo@example.com", "Kim Lee", "Oslo", None, ts("2024-01-01 00:00"), ts("2024-01-01 00:00")),
        ],
    )
    people = raw.unionByName(extra)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(people).collect()}
    rows = [(r.id, r.email, r.name, r.city) for r in people.collect()]
    assert got == _components_brute_force(rows)
    assert got["zz-1"] == got["zz-3"] == ("zz-1", 3)
    assert got["zz-4"] == ("zz-4", 1)


def test_text_key_ignores_case_and_surrounding_space(spark):
    df = spark.createDataFrame([("  A.B@X.com\n",), ("a.b@x.com",), ("a. b@x.com",)], "e string")
    keys = [r[0] for r in df.select(text_key("e")).collect()]
    assert keys[0] == keys[1] != keys[2]


def test_forecast_matches_least_squares(spark):
    # Made-up sales history: product a grows linearly, product b sells on two days only.
    days = 10
    as_of = "2025-03-01 00:00:00"
    orders_rows, item_rows = [], []
    start = np.datetime64("2025-02-19")
    for t in range(days):
        day = (start + np.timedelta64(t, "D")).astype(str)
        orders_rows.append((f"o{t}", "c", "delivered", d("1.00"), ts(day + " 10:00"), ts(day + " 10:00")))
        item_rows.append((f"ia{t}", f"o{t}", "a", 2 + t, d("1.00"), ts(day + " 10:00")))
        if t in (3, 7):
            item_rows.append((f"ib{t}", f"o{t}", "b", 4, d("1.00"), ts(day + " 10:00")))
    fo = spark.createDataFrame(orders_rows, "order_id string, customer_id string, status string, "
                               "total_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz")
    fi = spark.createDataFrame(item_rows, "order_item_id string, order_id string, product_id string, quantity bigint, "
                               "price_at_purchase decimal(10,2), updated_at timestamp_ntz").withColumn(
        "total_item_amount", F.col("price_at_purchase") * F.col("quantity"))
    dims = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    got = {r.product_id: r for r in forecast.product_demand_forecast(
        dims, fo, fi, as_of, horizon_days=5).collect()}
    for pid, series in (("a", [2 + t for t in range(days)]), ("b", [4 if t in (3, 7) else 0 for t in range(days)])):
        slope, intercept = np.polyfit(np.arange(days), np.array(series, dtype=float), 1)
        expected = max(0.0, sum(intercept + slope * t for t in range(days, days + 5)))
        assert math.isclose(got[pid].forecast_units, expected, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[pid].trend_per_day, slope, rel_tol=1e-9, abs_tol=1e-12)
    assert got["c"].forecast_units == 0.0 and got["c"].sale_days == 0


def test_segments_cover_every_customer_once(spark, sf001):
    clv = jobs.relations(spark, sf001).customer_lifetime_value
    out = segments.customer_value_segments(clv, "2026-01-08 00:00:00")
    rows = out.collect()
    assert len(rows) == clv.count() == len({r.customer_id for r in rows})
    names = {n for n, _ in segments.SEGMENT_RULES} | {"no_orders"}
    for r in rows:
        assert r.segment in names
        if r.frequency == 0:
            assert r.segment == "no_orders" and r.r_score is None
        else:
            assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
    buyers = sorted((r for r in rows if r.frequency > 0), key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(buyers, buyers[1:]))


def test_identity_clusters_converge_on_long_chains(spark):
    # Made-up accounts: account i shares an email with i+1 when i is even, and a name and
    # city with i+1 when i is odd, so 300 accounts form one chain.
    rows = []
    for i in range(300):
        email = f"pair{i // 2}@example.com"
        name = f"Person {(i + 1) // 2}"
        rows.append((f"acct-{i:04d}", email, name, None, "Springfield", ts("2024-01-01 00:00"), ts("2024-01-01 00:00")))
    people = customers(spark, rows)
    got = {(r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(people).collect()}
    assert got == {("acct-0000", 300)}
