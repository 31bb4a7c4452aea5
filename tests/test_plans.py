"""Physical plans stay JVM-side: no Python UDF, no cartesian product or nested-loop
join, and scans read only the columns a query needs."""

from __future__ import annotations

import pytest

from emporium.operators.checks import primary_key_check
from emporium.plans import  reports
from emporium.plans.jobs import relations
from emporium.sources.tables import Sources

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "FlatMapGroupsInPandas",
)


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    "customer_lifetime_value", "product_performance", "unsold_products", "quality_report", "quality_violations",
    "country_category_revenue", "monthly_customer_cohorts", "top_products_by_category", "orphan_order_lines",
    "merge_outcome_summary", "approx_buyers_per_product", "order_totals"]


def test_key_check_reads_only_the_key(spark, data_root):
    df = primary_key_check(Sources(spark, f"{data_root}/sf0.001").order_items, "order_items")
    plan = _physical(df)
    assert "ReadSchema: struct<id:string>" in plan
