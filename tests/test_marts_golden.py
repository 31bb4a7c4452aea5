"""Marts and checks on a hand-computed dataset, pinning the subtle semantics:
cancelled orders count, members without activity get zeros and null dates,
tenure counts midnights, the mean price is unweighted and an order's repeated
product counts once."""

from __future__ import annotations

from emporium.plans import marts, quality, star
from emporium.plans.warehouse import Relations
from tests.builders import d, golden, ts


def _relations(spark, as_of="2024-02-01 00:00:00"):
    cust, prod, ords, items = golden(spark)
    return Relations(
        raw_customers=cust,
        raw_products=prod,
        raw_orders=ords,
        raw_order_items=items,
        dim_customers=lambda r: star.dim_customers(r.raw_customers),
        dim_products=lambda r: star.dim_products(r.raw_products),
        fct_orders=lambda r: star.fct_orders(r.raw_orders),
        fct_order_items=lambda r: star.fct_order_items(r.raw_order_items),
        customer_lifetime_value=lambda r: marts.customer_lifetime_value(r.dim_customers, r.fct_orders),
        product_performance=lambda r: marts.product_performance(r.dim_products, r.fct_order_items),
        unsold_products=lambda r: marts.unsold_products(r.dim_products, r.fct_order_items, as_of),
    )


def test_customer_lifetime_value(spark):
    rows = {r.customer_id: r for r in _relations(spark).customer_lifetime_value.collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    c1, c2, c3 = rows["c1"], rows["c2"], rows["c3"]
    assert (c1.total_lifetime_value, c1.order_count, c1.avg_order_value) == (d("61.00"), 2, 30.5)
    assert (c1.first_order_date, c1.last_order_date) == (ts("2024-01-01 23:59"), ts("2024-01-02 00:01"))
    assert c1.customer_tenure_days == 1
    assert (c2.total_lifetime_value, c2.order_count, c2.avg_order_value, c2.customer_tenure_days) == (
        d("11.00"), 1, 11.0, 0)
    assert (c3.total_lifetime_value, c3.order_count, c3.avg_order_value) == (d("0.00"), 0, 0.0)
    assert c3.first_order_date is None and c3.last_order_date is None and c3.customer_tenure_days is None


def test_product_performance(spark):
    rows = {r.product_id: r for r in _relations(spark).product_performance.collect()}
    p1, p2, p3 = rows["p1"], rows["p2"], rows["p3"]
    assert (p1.total_revenue, p1.units_sold, p1.avg_price, p1.order_count) == (d("50.00"), 4, 15.0, 2)
    assert (p1.first_sale_date, p1.last_sale_date) == (ts("2024-01-02 00:01"), ts("2024-01-05 10:00"))
    assert (p2.total_revenue, p2.units_sold, p2.avg_price, p2.order_count) == (d("22.00"), 4, 5.5, 2)
    assert (p3.total_revenue, p3.units_sold, p3.avg_price, p3.order_count) == (d("0.00"), 0, 0.0, 0)
    assert p3.first_sale_date is None


def test_unsold_products_age_in_calendar_days(spark):
    rows = _relations(spark).unsold_products.collect()
    assert [(r.product_id, r.days_since_creation) for r in rows] == [("p3", 32)]


def test_quality_report_flags_only_the_unweighted_mean(spark):
    report = quality.quality_report(_relations(spark)).collect()
    assert len(report) == 49
    failed = [(r.table_name, r.check_name) for r in report if not r.passed]
    assert failed == [("product_performance", "revenue_matches_calculation")]
    by_name = {(r.table_name, r.column_name, r.check_name): r.violations for r in report}
    assert by_name[("product_performance", None, "revenue_matches_calculation")] == 1
