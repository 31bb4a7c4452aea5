"""Warehouse jobs: each reads a snapshot folder of source extracts, stores what
the job publishes in the session catalog and returns the result DataFrame.

Ages and other clock-dependent values are evaluated at ``PINNED_AS_OF`` so
that scheduled runs over the same snapshot are reproducible.
"""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import history, sampling
from emporium.operators.merge import merge_upsert
from emporium.plans import (
    accounts,
    approximate,
    audits,
    dictionary,
    forecast,
    identity,
    incremental,
    marts,
    nightly,
    prices,
    propensity,
    quality,
    recommendations,
    report_history,
    reports,
    run_changes,
    segments,
)
from emporium.plans.warehouse import (
    PINNED_AS_OF,
    Relations,
    TableNames,
    build_relations,
    load_raw_order_items,
    publish_modeled,
    unsold_products_view_sql,
)
from emporium.schemas import SOURCE_SCHEMAS
from emporium.sources.catalog import materialize_table, materialize_tables, materialize_view
from emporium.session import state_root, stored
from emporium.sources import reload, runs
from emporium.sources.tables import Sources
from emporium.streaming import changes

NAMES = TableNames()


def relations(spark: SparkSession, source_dir: str) -> Relations:
    """All warehouse relations declared over one snapshot, at the pinned time."""
    return build_relations(Sources(spark, source_dir), as_of=PINNED_AS_OF)


# Raw layer -------------------------------------------------------------------------------


def merge_raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the customer change batch into ``raw.customers``; the batch wins."""
    s = Sources(spark, source_dir)
    return materialize_table(merge_upsert(s.customers, s.customer_updates), NAMES.raw("customers"))


def merge_raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the product change batch into ``raw.products``; the batch wins."""
    s = Sources(spark, source_dir)
    return materialize_table(merge_upsert(s.products, s.product_updates), NAMES.raw("products"))


def merge_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the order change batch, late-placed orders included, into ``raw.orders``."""
    s = Sources(spark, source_dir)
    return materialize_table(merge_upsert(s.orders, s.order_updates), NAMES.raw("orders"))


def merge_raw_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load order lines into ``raw.order_items`` by merge on id (first run: empty target)."""
    s = Sources(spark, source_dir)
    return materialize_table(load_raw_order_items(s.order_items), NAMES.raw("order_items"))


# Star schema -----------------------------------------------------------------------------


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return materialize_table(r.dim_customers, NAMES.modeled(spark, "dim_customers"))


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return materialize_table(r.dim_products, NAMES.modeled(spark, "dim_products"))


def build_fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return materialize_table(r.fct_orders, NAMES.modeled(spark, "fct_orders"))


def build_fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return materialize_table(r.fct_order_items, NAMES.modeled(spark, "fct_order_items"))


# Marts -----------------------------------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifetime value mart, stored as ``analytics.customer_lifetime_value``."""
    r = relations(spark, source_dir)
    return materialize_table(r.customer_lifetime_value, NAMES.analytics("customer_lifetime_value"))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance mart, stored as ``analytics.product_performance``."""
    r = relations(spark, source_dir)
    return materialize_table(r.product_performance, NAMES.analytics("product_performance"))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unsold products, published as the view ``analytics.unsold_products`` over stored models."""
    r = relations(spark, source_dir)
    publish_modeled(spark, {"dim_products": r.dim_products, "fct_order_items": r.fct_order_items}, NAMES)
    sql = unsold_products_view_sql(
        NAMES.modeled(spark, "dim_products"), NAMES.modeled(spark, "fct_order_items"), PINNED_AS_OF
    )
    return materialize_view(spark, NAMES.analytics("unsold_products"), sql)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line amounts rolled up to one calculated total per order id."""
    return marts.order_totals(relations(spark, source_dir).fct_order_items)


# Checks ----------------------------------------------------------------------------------


def _check_row(df: DataFrame) -> DataFrame:
    return df.select("table_name", "check_name", "violations", "passed")


def created_before_updated(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_row(quality.created_before_updated(relations(spark, source_dir).dim_customers))


def total_amount_calculation_correct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_row(quality.total_amount_calculation_correct(relations(spark, source_dir).fct_order_items))


def order_total_matches_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return _check_row(quality.order_total_matches_line_items(r.fct_orders, r.fct_order_items))


def avg_order_value_matches_calculation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_row(quality.avg_order_value_matches_calculation(relations(spark, source_dir).customer_lifetime_value))


def all_customers_have_clv_record(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return _check_row(quality.all_customers_have_clv_record(r.dim_customers, r.customer_lifetime_value))


def revenue_matches_calculation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_row(quality.revenue_matches_calculation(relations(spark, source_dir).product_performance))


def unsold_products_have_no_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return _check_row(quality.unsold_products_have_no_sales(r.unsold_products, r.fct_order_items))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 49 checks over the stored warehouse, stored as ``analytics.quality_report``."""
    stored, versions = incremental.bring_up_to_date(spark, source_dir, NAMES, PINNED_AS_OF)
    return incremental.refresh_report(spark, stored, versions, NAMES)


def quality_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending rows behind each failing check, stored as ``analytics.quality_violations`` for tracing."""
    stored, _ = incremental.bring_up_to_date(spark, source_dir, NAMES, PINNED_AS_OF)
    listing = quality.quality_violations(stored)
    return materialize_table(listing, NAMES.analytics("quality_violations"))


# Whole job -------------------------------------------------------------------------------


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    names: TableNames = NAMES,
    as_of: str | None = PINNED_AS_OF,
    stop_on_failed_checks: bool = False,
) -> DataFrame:
    """Merge, model, build marts, check, store the report; return the per-table summary.

    Every step fully replaces its tables from the same inputs, so a rerun
    after a stop at any point converges to the same stored tables. With
    ``stop_on_failed_checks``, the marts keep their last good rows when a check
    on the dimensions or facts fails; see ``incremental.gated_refresh``.
    """
    if stop_on_failed_checks:
        return incremental.gated_refresh(spark, source_dir, names, as_of)
    stored, versions = incremental.bring_up_to_date(spark, source_dir, names, as_of, rebuild=True)
    return quality.table_report(stored, incremental.refresh_report(spark, stored, versions, names))


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the change batches to the warehouse built from the base extracts, resumably."""
    return incremental.incremental_refresh(spark, source_dir, NAMES, PINNED_AS_OF)


def gated_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a warehouse built from the extracts alone with the change batches, stopping before the marts if a check fails."""
    names = TableNames("gated_raw", "gated_analytics", "gated")
    spark.sql("CREATE DATABASE IF NOT EXISTS gated")
    incremental.bring_up_to_date(spark, source_dir, names, PINNED_AS_OF, with_batches=False)
    return refresh_warehouse(spark, source_dir, names, stop_on_failed_checks=True)


NIGHTS = [datetime(2026, 1, day) for day in range(1, 9)]


def quality_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the nightly runs of a week and return their quality reports from the history."""
    history = report_history.ReportHistory(spark, f"{state_root(spark)}/quality_report_history")
    report_history.replay(Sources(spark, source_dir), NIGHTS, history, PINNED_AS_OF)
    return history.reports().where(F.col("run_time").isin(*[F.lit(night).cast("timestamp_ntz") for night in NIGHTS]))


def nightly_mart_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep raw tables and marts current through a week of nightly changes; return what each night changed in the marts.

    The tables are kept for these inputs, so a later call goes on after the last complete night.
    """
    inputs = sorted(incremental.input_versions(spark, source_dir).values())
    kept = f"{state_root(spark)}/nightly-{sha256(''.join(inputs).encode()).hexdigest()[:16]}"
    return nightly.run_nights(spark, Sources(spark, source_dir), NIGHTS, kept)


def warehouse_run_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a run from the extracts alone and one with the change batches; return every row that differs between them."""
    kept = runs.Runs(spark, f"{state_root(spark)}/warehouse_runs")
    earlier, later = (
        run_changes.publish_run(spark, source_dir, kept, PINNED_AS_OF, with_batches) for with_batches in (False, True)
    )
    kept.expire(keep=2)
    return run_changes.changed_rows(earlier, later)


def warehouse_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the published warehouse with its type, its description and how well it is filled."""
    published, _ = incremental.bring_up_to_date(spark, source_dir, NAMES, PINNED_AS_OF)
    return dictionary.data_dictionary(published)


def reload_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop, recreate with declared types and reload the four source tables in database ``source``."""
    s = Sources(spark, source_dir)
    tables = {name: s.table(name) for name in reload.LOAD_ORDER}
    return reload.reload_source_tables(spark, tables)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly job over one snapshot folder."""
    return refresh_warehouse(spark, source_dir)



# Reports ---------------------------------------------------------------------------------


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.inactive_customers(r.dim_customers, r.fct_orders, PINNED_AS_OF)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(relations(spark, source_dir).product_performance)


def lifetime_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lifetime_value_by_country(relations(spark, source_dir).customer_lifetime_value)


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_status_summary(relations(spark, source_dir).fct_orders)


def daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_order_revenue(relations(spark, source_dir).fct_orders)


def monthly_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.monthly_customer_cohorts(r.dim_customers, r.fct_orders)


def top_customers_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_value(relations(spark, source_dir).customer_lifetime_value)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_category(relations(spark, source_dir).product_performance)


def whale_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.whale_orders(r.fct_orders, r.fct_order_items)


def multi_price_products(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.multi_price_products(r.dim_products, r.fct_order_items)


def repeat_buyer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_buyer_share(relations(spark, source_dir).customer_lifetime_value)


def lines_per_order_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.lines_per_order_histogram(r.raw_orders, r.raw_order_items)


def country_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.country_category_revenue(r.fct_order_items, r.fct_orders, r.dim_customers, r.dim_products)


def order_fulfilment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_fulfilment_lead_times(relations(spark, source_dir).raw_orders)


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return reports.order_total_mismatches(r.fct_orders, r.fct_order_items)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, as extracted, whose order or product resolves to nothing after merging."""
    r = relations(spark, source_dir)
    return reports.orphan_order_lines(Sources(spark, source_dir).order_items, r.raw_orders, r.raw_products)


def duplicate_email_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_email_customers(relations(spark, source_dir).raw_customers)


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores and a marketing segment per customer.

    The lifetime values are read twice (quintile thresholds, then scores), so
    they are stored once rather than recomputed from the orders.
    """
    clv = stored(relations(spark, source_dir).customer_lifetime_value)
    return segments.customer_value_segments(clv, PINNED_AS_OF)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product expected over the 30 days from the pinned time, from the whole sales history."""
    r = relations(spark, source_dir)
    return forecast.product_demand_forecast(r.dim_products, r.fct_orders, r.fct_order_items, PINNED_AS_OF)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in the same order, for every product."""
    lines = Sources(spark, source_dir).order_items
    return recommendations.products_bought_together(relations(spark, source_dir).raw_products, lines)


def price_paid_against_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the list price of the time, to find sales charged too low or too high."""
    lines, orders = Sources(spark, source_dir).order_items, relations(spark, source_dir).raw_orders
    return prices.price_paid_against_list_price(lines, orders, product_price_history(spark, source_dir))


PROPENSITY_AT = datetime(2025, 12, 9)


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that a customer orders within 30 days, to choose whom to contact."""
    r = relations(spark, source_dir)
    return propensity.purchase_propensity(r.raw_customers, r.raw_orders, PROPENSITY_AT)


def consolidate_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the accounts of one person or household and move their orders to the master customer.

    Stores ``consolidated.customers``, ``consolidated.account_masters`` and
    ``consolidated.orders``, and returns the customers.
    """
    r = relations(spark, source_dir)
    customers = stored(r.raw_customers)
    masters = materialize_table(
        accounts.account_masters(identity.customer_identity_clusters(customers)), "consolidated.account_masters"
    )
    orders = materialize_table(accounts.orders_of_masters(r.raw_orders, masters), "consolidated.orders")
    merged = accounts.with_lifetime_value(accounts.master_customers(customers, masters), orders)
    return materialize_table(merged, "consolidated.customers")


# Audits ----------------------------------------------------------------------------------


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_primary_keys(Sources(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return audits.check_foreign_keys(r.raw_customers, r.raw_products, r.raw_orders, r.raw_order_items)


def latest_change_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.latest_change_versions(Sources(spark, source_dir).order_updates)


def stale_change_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.stale_change_rows(Sources(spark, source_dir))


def merge_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.merge_outcome_summary(Sources(spark, source_dir))


def quarantine_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every extract against its declared schema; store passing and quarantined rows.

    Passing rows go to ``staging.<table>``, quarantined rows with their
    broken rules to ``quarantine.<table>``; the summary counts read, passed
    and quarantined rows per extract from the stored tables.
    """
    s = Sources(spark, source_dir)
    outputs = {}
    for name in SOURCE_SCHEMAS:
        checked = audits.validate_source(s.table(name), name)
        outputs[f"passed:{name}"] = (checked.where(F.size("broken_rules") == 0).drop("broken_rules"), f"staging.{name}")
        outputs[f"quarantined:{name}"] = (checked.where(F.size("broken_rules") > 0), f"quarantine.{name}")
    stored = materialize_tables(outputs)
    validated = {
        name: stored[f"passed:{name}"].withColumn("broken_rules", F.array().cast("array<string>")).unionByName(
            stored[f"quarantined:{name}"]
        )
        for name in SOURCE_SCHEMAS
    }
    return audits.quarantine_summary(validated)


# Histories -------------------------------------------------------------------------------


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return history.status_transitions(s.orders, s.order_updates)


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    hist = history.type2_history(
        s.customers, s.customer_updates, keep=["email", "name", "country", "city", "created_at"]
    )
    return hist.select(
        "id", "version_no", "email", "name", "country", "city", "created_at", "valid_from", "valid_to", "is_current"
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    periods = history.value_periods(s.products, s.product_updates, "price")
    return periods.select(F.col("id").alias("product_id"), "period_no", "price", "valid_from", "valid_to")


# Sampling, identity, approximations ---------------------------------------------------------

SAMPLE_SEED = 20260101


def sample_exact_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly 80% of customers, reproducibly (the share eligible to order)."""
    return sampling.sample_exact(Sources(spark, source_dir).customers, 0.8, SAMPLE_SEED)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(relations(spark, source_dir).raw_customers)


def approx_distinct_orders_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return approximate.approx_distinct_orders_per_product(r.dim_products, r.fct_order_items)


def approx_buyers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    r = relations(spark, source_dir)
    return approximate.approx_buyers_per_product(r.dim_products, r.fct_orders, r.fct_order_items)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(relations(spark, source_dir).fct_orders)


# Streams ---------------------------------------------------------------------------------


def stream_merge_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order change batch into ``raw.orders``, starting from the order extract."""
    return changes.stream_merge(spark, source_dir, "customer_orders", "order_updates", NAMES.raw("orders"))


def stream_merge_customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the customer change batch into ``raw.customers``, starting from the customer extract."""
    return changes.stream_merge(spark, source_dir, "customers", "customer_updates", NAMES.raw("customers"))


def stream_merge_product_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the product change batch into ``raw.products``, starting from the product extract."""
    return changes.stream_merge(spark, source_dir, "products", "product_updates", NAMES.raw("products"))


def stream_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live orders per current status, kept in ``analytics.live_order_status_counts``."""

    def counts(orders: DataFrame) -> DataFrame:
        return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))

    return changes.stream_order_aggregate(spark, source_dir, counts, NAMES.analytics("live_order_status_counts"))


def stream_daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live daily order value, kept in ``analytics.live_daily_order_revenue``."""
    table = NAMES.analytics("live_daily_order_revenue")
    return changes.stream_order_aggregate(spark, source_dir, reports.daily_order_revenue, table)
