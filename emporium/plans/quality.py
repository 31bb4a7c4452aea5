"""The warehouse's declared checks: 42 column checks and 7 custom checks.

``quality_report`` evaluates all 49 in one Spark job: each relation's column
checks are one fused aggregation, custom checks are small aggregations over
pre-aggregated facts, and the results are unioned into report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import compact_id, more_than_a_cent_apart
from emporium.operators.checks import (
    REPORT_SCHEMA,
    TableChecks,
    accepted_values,
    column_check_violations,
    check_expected_value,
    not_null,
    pattern,
    positive,
    run_column_checks,
    union_all,
    unique,
)
from emporium.plans.marts import order_totals
from emporium.plans.warehouse import Relations
from emporium.schemas import CATEGORIES, EMAIL_PATTERN, STATUSES

DECLARED_CHECKS: tuple[TableChecks, ...] = (
    TableChecks(
        "dim_customers",
        "customer_id",
        (not_null("customer_id"), unique("customer_id"), not_null("email"), pattern("email", EMAIL_PATTERN),
         not_null("name")),
    ),
    TableChecks(
        "dim_products",
        "product_id",
        (not_null("product_id"), unique("product_id"), not_null("current_price"), positive("current_price"),
         not_null("category"), accepted_values("category", CATEGORIES)),
    ),
    TableChecks(
        "fct_orders",
        "order_id",
        (not_null("order_id"), unique("order_id"), not_null("customer_id"), not_null("status"),
         accepted_values("status", STATUSES), not_null("total_amount"), positive("total_amount")),
    ),
    TableChecks(
        "fct_order_items",
        "order_item_id",
        (not_null("order_item_id"), unique("order_item_id"), not_null("order_id"), not_null("product_id"),
         not_null("quantity"), positive("quantity"), not_null("price_at_purchase"), positive("price_at_purchase"),
         not_null("total_item_amount"), positive("total_item_amount")),
    ),
    TableChecks(
        "customer_lifetime_value",
        "customer_id",
        (not_null("customer_id"), unique("customer_id"), not_null("email"), pattern("email", EMAIL_PATTERN),
         not_null("total_lifetime_value"), not_null("order_count")),
    ),
    TableChecks(
        "product_performance",
        "product_id",
        (not_null("product_id"), unique("product_id"), not_null("category"), accepted_values("category", CATEGORIES),
         not_null("total_revenue"), not_null("units_sold")),
    ),
    TableChecks("unsold_products", "product_id", (not_null("product_id"), unique("product_id"))),
)


# Offending-row predicates of the custom checks -------------------------------------------


def customers_created_after_update(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.where(F.col("created_at") > F.col("updated_at"))


def lines_with_wrong_amount(fct_order_items: DataFrame) -> DataFrame:
    expected = F.col("quantity").cast("decimal(20,0)") * F.col("price_at_purchase")
    return fct_order_items.where(more_than_a_cent_apart("total_item_amount", expected))


def orders_off_their_lines(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Orders whose total is over a cent from their line sum (0 without lines; null total as 0)."""
    totals = order_totals(fct_order_items.withColumn("order_id", compact_id("order_id")))
    orders = fct_orders.withColumn("_order", compact_id("order_id"))
    joined = orders.join(totals.withColumnRenamed("order_id", "_order"), "_order", "left").drop("_order")
    stored = F.coalesce(F.col("total_amount"), F.lit(0))
    lines = F.coalesce(F.col("calculated_total"), F.lit(0))
    return joined.where(more_than_a_cent_apart(stored, lines))


def buyers_with_wrong_mean(clv: DataFrame) -> DataFrame:
    implied = F.col("total_lifetime_value") / F.nullif(F.col("order_count"), F.lit(0))
    return clv.where((F.col("order_count") > 0) & (F.abs(F.col("avg_order_value") - implied) > 0.01))


def customers_missing_from_clv(dim_customers: DataFrame, clv: DataFrame) -> DataFrame:
    return dim_customers.join(clv.select("customer_id").distinct(), "customer_id", "left_anti")


def products_with_wrong_revenue(performance: DataFrame) -> DataFrame:
    implied = F.col("units_sold") * F.col("avg_price")
    return performance.where((F.col("units_sold") > 0) & (F.abs(F.col("total_revenue") - implied) > 0.01))


def unsold_lines_per_product(unsold: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Per unsold product that has lines: its line count (lines pre-counted per product)."""
    lines = fct_order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return unsold.join(lines, "product_id", "inner")


# Custom checks as report rows ---------------------------------------------------------------


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def created_before_updated(dim_customers: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(customers_created_after_update(dim_customers)), "dim_customers", "created_before_updated"
    )


def total_amount_calculation_correct(fct_order_items: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(lines_with_wrong_amount(fct_order_items)), "fct_order_items", "total_amount_calculation_correct"
    )


def order_total_matches_line_items(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(orders_off_their_lines(fct_orders, fct_order_items)), "fct_orders", "order_total_matches_line_items"
    )


def avg_order_value_matches_calculation(clv: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(buyers_with_wrong_mean(clv)), "customer_lifetime_value", "avg_order_value_matches_calculation"
    )


def all_customers_have_clv_record(dim_customers: DataFrame, clv: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(customers_missing_from_clv(dim_customers, clv)),
        "customer_lifetime_value",
        "all_customers_have_clv_record",
    )


def revenue_matches_calculation(performance: DataFrame) -> DataFrame:
    return check_expected_value(
        _count(products_with_wrong_revenue(performance)), "product_performance", "revenue_matches_calculation"
    )


def unsold_products_have_no_sales(unsold: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    pairs = unsold_lines_per_product(unsold, fct_order_items).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("violations")
    )
    return check_expected_value(pairs, "unsold_products", "unsold_products_have_no_sales")


# Custom check name -> its report row over the warehouse relations.
CUSTOM_CHECKS = {
    "created_before_updated": lambda r: created_before_updated(r.dim_customers),
    "total_amount_calculation_correct": lambda r: total_amount_calculation_correct(r.fct_order_items),
    "order_total_matches_line_items": lambda r: order_total_matches_line_items(r.fct_orders, r.fct_order_items),
    "avg_order_value_matches_calculation": lambda r: avg_order_value_matches_calculation(r.customer_lifetime_value),
    "all_customers_have_clv_record": lambda r: all_customers_have_clv_record(
        r.dim_customers, r.customer_lifetime_value
    ),
    "revenue_matches_calculation": lambda r: revenue_matches_calculation(r.product_performance),
    "unsold_products_have_no_sales": lambda r: unsold_products_have_no_sales(r.unsold_products, r.fct_order_items),
}

# Custom check name -> the relations it reads.
CUSTOM_CHECK_INPUTS = {
    "created_before_updated": ["dim_customers"],
    "total_amount_calculation_correct": ["fct_order_items"],
    "order_total_matches_line_items": ["fct_orders", "fct_order_items"],
    "avg_order_value_matches_calculation": ["customer_lifetime_value"],
    "all_customers_have_clv_record": ["dim_customers", "customer_lifetime_value"],
    "revenue_matches_calculation": ["product_performance"],
    "unsold_products_have_no_sales": ["unsold_products", "fct_order_items"],
}


def custom_checks(r: Relations) -> list[DataFrame]:
    return [build(r) for build in CUSTOM_CHECKS.values()]


def quality_report(r: Relations) -> DataFrame:
    """All 49 declared checks: one row per (table, column, check) with violations and pass flag."""
    parts = [run_column_checks(getattr(r, spec.table_name), spec) for spec in DECLARED_CHECKS]
    return union_all(parts + custom_checks(r))


def _listed(df: DataFrame, table: str, check: str, key: str, weight: str | None = None) -> DataFrame:
    n = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    return (
        df.groupBy(F.col(key).cast("string").alias("row_key"))
        .agg(n.cast("bigint").alias("offending_rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(check).alias("check_name"),
            "row_key",
            "offending_rows",
        )
    )


def quality_violations(r: Relations) -> DataFrame:
    """Offending rows behind every failing check, one row per (check, row key)."""
    parts = [column_check_violations(getattr(r, spec.table_name), spec) for spec in DECLARED_CHECKS]
    parts += [
        _listed(customers_created_after_update(r.dim_customers), "dim_customers", "created_before_updated",
                "customer_id"),
        _listed(lines_with_wrong_amount(r.fct_order_items), "fct_order_items", "total_amount_calculation_correct",
                "order_item_id"),
        _listed(orders_off_their_lines(r.fct_orders, r.fct_order_items), "fct_orders",
                "order_total_matches_line_items", "order_id"),
        _listed(buyers_with_wrong_mean(r.customer_lifetime_value), "customer_lifetime_value",
                "avg_order_value_matches_calculation", "customer_id"),
        _listed(customers_missing_from_clv(r.dim_customers, r.customer_lifetime_value), "customer_lifetime_value",
                "all_customers_have_clv_record", "customer_id"),
        _listed(products_with_wrong_revenue(r.product_performance), "product_performance",
                "revenue_matches_calculation", "product_id"),
        # One row per product with a value of 1, however many lines it has.
        _listed(unsold_lines_per_product(r.unsold_products, r.fct_order_items), "unsold_products",
                "unsold_products_have_no_sales", "product_id"),
    ]
    return union_all(parts)


def quality_report_for(r: Relations, tables: set[str]) -> DataFrame:
    """Report rows of the column checks on ``tables`` and of the custom checks that read any of them."""
    parts = [run_column_checks(getattr(r, spec.table_name), spec) for spec in DECLARED_CHECKS
             if spec.table_name in tables]
    parts += [CUSTOM_CHECKS[name](r) for name, inputs in CUSTOM_CHECK_INPUTS.items() if set(inputs) & tables]
    return union_all(parts) if parts else r.dim_customers.sparkSession.createDataFrame([], REPORT_SCHEMA)


STAR = ("dim_customers", "dim_products", "fct_orders", "fct_order_items")


def star_report(r: Relations) -> DataFrame:
    """Report rows of all checks on the dimensions and facts; reads no mart."""
    return _part_of_report(r, on_star=True)


def mart_report(r: Relations) -> DataFrame:
    """Report rows of all checks that ``star_report`` leaves out."""
    return _part_of_report(r, on_star=False)


def _part_of_report(r: Relations, on_star: bool) -> DataFrame:
    parts = [run_column_checks(getattr(r, spec.table_name), spec) for spec in DECLARED_CHECKS
             if (spec.table_name in STAR) == on_star]
    parts += [CUSTOM_CHECKS[name](r) for name, inputs in CUSTOM_CHECK_INPUTS.items() if (set(inputs) <= set(STAR)) == on_star]
    return union_all(parts)


def row_counts(relations: Relations) -> DataFrame:
    """``table_name, row_count`` of each relation."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in relations.items()
        ]
    )


def table_report(relations: Relations, report: DataFrame) -> DataFrame:
    """Rows and failed checks per published relation (eleven rows), in one job."""
    failed = report.where(~F.col("passed")).groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_checks"))
    return row_counts(relations).join(failed, "table_name", "left").select(
        "table_name",
        F.col("row_count").cast("bigint"),
        F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint").alias("failed_checks"),
    )
