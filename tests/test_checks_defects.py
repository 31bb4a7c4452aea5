"""Every check counts its planted defect and ignores the near miss next to it.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators import checks
from emporium.plans import marts, quality, star
from emporium.schemas import CATEGORIES, EMAIL_PATTERN, STATUSES
from tests.builders import d, golden, ts


def _violations(df, check):
    spec = checks.TableChecks("t", "k", (check,))
    return checks.run_column_checks(df, spec).first().violations


def test_not_null_counts_null_but_not_empty(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "x")], "k string, email string")
    assert _violations(df, checks.not_null("email")) == 1


def test_unique_counts_surplus_repeats_but_not_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert _violations(df, checks.unique("k")) == 2


def test_positive_counts_zero_and_negative_only(spark):
    df = spark.createDataFrame(
        [("a", d("0")), ("b", d("-1")), ("c", d("0.01")), ("e", None)], "k string, v decimal(10,2)"
    )
    assert _violations(df, checks.positive("v")) == 2


def test_accepted_values_is_case_sensitive_and_ignores_null(spark):
    df = spark.createDataFrame([("a", "returned"), ("b", "Shipped"), ("c", None), ("e", "shipped")],
                               "k string, status string")
    assert _violations(df, checks.accepted_values("status", STATUSES)) == 2


def test_pattern_is_a_whole_match(spark):
    # Made-up addresses: one lacks '@', one carries a trailing newline, one is valid.
    df = spark.createDataFrame(
        [("a", "no-at-sign.example.com"), ("b", "ok@example.com\n"), ("c", "a.b+c@example.co"), ("e", None)],
        "k string, email string",
    )
    assert _violations(df, checks.pattern("email", EMAIL_PATTERN)) == 2


def test_primary_key_counts_nulls_and_surplus(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "id string")
    row = checks.primary_key_check(df, "t").first()
    assert (row.null_keys, row.surplus_keys, row.violations, row.passed) == (1, 1, 2, False)


def test_foreign_key_ignores_null_references(spark):
    parents = spark.createDataFrame([("p1",)], "id string")
    children = spark.createDataFrame([("c1", "p1"), ("c2", "zz"), ("c3", None), ("c4", "zz")], "id string, pid string")
    row = checks.foreign_key_check(children, "pid", parents, "id", "c", "p").first()
    assert (row.violations, row.passed) == (2, False)


def _star(spark):
    cust, prod, ords, items = golden(spark)
    return (star.dim_customers(cust), star.dim_products(prod), star.fct_orders(ords), star.fct_order_items(items))


def test_created_before_updated_counts_strictly_later(spark):
    dim = spark.createDataFrame(
        [("a", ts("2024-01-01 00:00:01"), ts("2024-01-01 00:00:00")),
         ("b", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))],
        "customer_id string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    assert quality.created_before_updated(dim).first().violations == 1


def test_line_amount_check_allows_exactly_one_cent(spark):
    items = spark.createDataFrame(
        [("a", 2, d("1.00"), d("2.02")), ("b", 2, d("1.00"), d("2.01")), ("c", 1, d("3.00"), d("3.00"))],
        "order_item_id string, quantity bigint, price_at_purchase decimal(10,2), total_item_amount decimal(20,2)",
    )
    assert quality.total_amount_calculation_correct(items).first().violations == 1


def test_order_total_check(spark):
    _, _, orders, items = _star(spark)
    off = orders.withColumn(
        "total_amount",
        F.when(F.col("order_id") == "o1", F.col("total_amount") + Decimal("0.02"))
        .when(F.col("order_id") == "o2", F.col("total_amount") + Decimal("0.01"))
        .otherwise(F.col("total_amount")),
    )
    assert quality.order_total_matches_line_items(off, items).first().violations == 1
    # An order whose lines were removed is counted; a line without an order is not.
    no_lines = items.where(F.col("order_id") != "o3")
    stray = items.unionByName(items.where("order_item_id = 'i1'").withColumn("order_id", F.lit("o9")))
    assert quality.order_total_matches_line_items(orders, no_lines).first().violations == 1
    assert quality.order_total_matches_line_items(orders, stray).first().violations == 0


def test_avg_order_value_check_skips_customers_without_orders(spark):
    dim, _, orders, _ = _star(spark)
    clv = marts.customer_lifetime_value(dim, orders)
    off = clv.withColumn(
        "avg_order_value", F.when(F.col("customer_id") == "c1", F.col("avg_order_value") + 1).otherwise(
            F.col("avg_order_value"))
    )
    assert quality.avg_order_value_matches_calculation(off).first().violations == 1
    assert quality.avg_order_value_matches_calculation(clv).first().violations == 0


def test_all_customers_have_clv_record(spark):
    dim, _, orders, _ = _star(spark)
    clv = marts.customer_lifetime_value(dim, orders)
    missing = clv.where("customer_id <> 'c2'")
    extra = clv.unionByName(clv.where("customer_id = 'c1'").withColumn("customer_id", F.lit("c9")))
    assert quality.all_customers_have_clv_record(dim, missing).first().violations == 1
    assert quality.all_customers_have_clv_record(dim, extra).first().violations == 0


def test_revenue_check_skips_unsold(spark):
    _, prod, _, items = _star(spark)
    perf = marts.product_performance(prod, items).where("product_id <> 'p1'")
    off = perf.withColumn(
        "total_revenue", F.when(F.col("product_id") == "p2", F.col("total_revenue") + 1).otherwise(
            F.col("total_revenue"))
    )
    assert quality.revenue_matches_calculation(perf).first().violations == 0
    assert quality.revenue_matches_calculation(off).first().violations == 1


def test_unsold_check_counts_once_per_line(spark):
    _, prod, _, items = _star(spark)
    unsold = marts.unsold_products(prod, items, "2024-02-01 00:00:00")
    assert quality.unsold_products_have_no_sales(unsold, items).first().violations == 0
    wrong = unsold.unionByName(
        marts.unsold_products(prod, items.where("product_id <> 'p2'"), "2024-02-01 00:00:00").where(
            "product_id = 'p2'")
    )
    assert quality.unsold_products_have_no_sales(wrong, items).first().violations == 3


@pytest.mark.parametrize("value,bad", [("Electronics", False), ("electronics", True), ("Toys ", True)])
def test_category_list(spark, value, bad):
    df = spark.createDataFrame([("a", value)], "k string, category string")
    assert _violations(df, checks.accepted_values("category", CATEGORIES)) == int(bad)
