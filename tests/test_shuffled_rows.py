"""What the jobs move between tasks and leave on disk stays small beside their input (made-up rows)."""

from __future__ import annotations

import os
import re

import pytest

from emporium.functions import compact_id
from emporium.operators.checks import run_column_checks
from emporium.operators.merge import reduce_mostly_unique
from emporium.plans import dictionary, marts, quality, recommendations, reports
from emporium.session import checkpoint_dir, stored_meanwhile


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def lines(spark, rows: int = 100):
    return spark.range(rows).selectExpr(
        "concat('l', id) AS order_item_id", "concat('o', id div 3) AS order_id", "concat('p', id % 7) AS product_id",
        "1L AS quantity", "cast(2 AS decimal(10,2)) AS price_at_purchase", "cast(2 AS decimal(20,2)) AS total_item_amount",
        "timestamp_ntz'2025-01-01 00:00:00' AS updated_at",
    )


def test_rows_with_unique_keys_are_not_shuffled(spark):
    rows = spark.range(2_000_000).selectExpr("if(id = 5, '4', cast(id AS string)) AS id", "id AS version", "id AS updated_at")
    reduced = reduce_mostly_unique(rows)
    assert "SortMergeJoin" not in plan(reduced)
    assert reduced.count() == 1_999_999
    assert reduced.where("id = '4'").first()["version"] == 5


def test_rows_without_a_key_all_stay(spark):
    rows = spark.sql("SELECT * FROM VALUES (null, 1), (null, 1), ('a', 1), ('a', 2) AS t(id, updated_at)")
    assert sorted(map(str, map(tuple, reduce_mostly_unique(rows).collect()))) == ["('a', 2)", "(None, 1)", "(None, 1)"]


def test_amounts_are_not_shuffled_by_order(spark):
    """Counting a product's orders moves ids alone."""
    exchanged = [line for line in plan(marts.product_sales_stats(lines(spark))).splitlines() if "order_id" in line and "partial_sum" in line]
    assert not exchanged


def test_pairs_of_products_are_pairs_of_numbers(spark):
    catalogue = spark.sql("SELECT * FROM VALUES ('b'), ('a'), ('c') AS t(id)")
    bought = spark.sql("SELECT * FROM VALUES ('o', 'c'), ('o', 'a'), ('o', 'b') AS t(order_id, product_id)")
    numbered, names = recommendations.baskets(catalogue, bought)
    assert dict(numbered.dtypes)["product_id"] == "bigint"
    assert [r["name"] for r in names.orderBy("product_id").collect()] == ["a", "b", "c"]


def test_lines_are_shuffled_by_product_and_by_order_alone(spark, no_broadcast):
    orders = spark.range(30).selectExpr("concat('o', id) AS order_id", "'c' AS customer_id")
    customers = spark.sql("SELECT 'c' AS customer_id, 'X' AS country")
    products = spark.range(7).selectExpr("concat('p', id) AS product_id", "'Toys' AS category")
    found = reports.country_category_revenue(lines(spark, 90), orders, customers, products)
    assert not [line for line in plan(found).splitlines() if "hashpartitioning(order_id" in line and "product_id" in line]
    assert [tuple(map(str, r)) for r in found.collect()] == [("X", "Toys", "180.00", "90", "30", "1")]


def test_rows_stored_meanwhile_are_removed(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with stored_meanwhile(spark) as store:
        assert store(spark.range(5)).count() == 5
        assert set(os.listdir(folder)) > before
    assert set(os.listdir(folder)) == before


def test_ids_are_counted_by_their_bytes(spark):
    """Every text keeps a value of its own, whatever it looks like (made-up ids)."""
    uuid = "0b5c1f0e-7d1a-4c55-9a44-0123456789ab"
    texts = [uuid, uuid.upper(), uuid.replace("-", ""), uuid + "\n", uuid[:-1] + "g", " " + uuid, "ff", "", "é", uuid, None]
    packed = spark.createDataFrame([(t,) for t in texts], "id string").select("id", compact_id("id").alias("packed"))
    assert packed.distinct().count() == packed.select("packed").distinct().count() == 10
    assert packed.where(packed.id == uuid).selectExpr("length(packed)").distinct().collect() == [(17,)]
    assert packed.where("id is null and packed is null").count() == 1


def test_ids_are_shuffled_by_their_bytes(spark, no_broadcast):
    spec = next(s for s in quality.DECLARED_CHECKS if s.table_name == "fct_order_items")
    (entry,) = dictionary.column_entries(lines(spark).select("order_id"), "lines")
    for df in (run_column_checks(lines(spark), spec), marts.product_sales_stats(lines(spark)), entry):
        assert "hashpartitioning(" in plan(df)
        assert not re.search(r"hashpartitioning\((product_id#\d+, )?(order_item_id|order_id)#", plan(df))
