"""Audits of the source extracts and of the merges into the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.checks import foreign_key_check, primary_key_check, union_all
from emporium.operators.merge import latest_versions, merge_outcome
from emporium.schemas import CHANGE_BATCHES, SOURCE_SCHEMAS, max_lengths, required_columns
from emporium.sources.tables import Sources

# Raw table fed by each base extract and its change batch.
RAW_NAMES = {"customers": "raw_customers", "products": "raw_products", "customer_orders": "raw_orders"}


def check_primary_keys(sources: Sources) -> DataFrame:
    """Null and surplus duplicate ids of every source table and change batch (seven rows)."""
    return union_all([primary_key_check(sources.table(name), name) for name in SOURCE_SCHEMAS])


def check_foreign_keys(raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame,
                       raw_order_items: DataFrame) -> DataFrame:
    """Dangling non-null references among the merged raw tables (three relationships)."""
    return union_all(
        [
            foreign_key_check(raw_orders, "customer_id", raw_customers, "id", "raw_orders", "raw_customers"),
            foreign_key_check(raw_order_items, "order_id", raw_orders, "id", "raw_order_items", "raw_orders"),
            foreign_key_check(raw_order_items, "product_id", raw_products, "id", "raw_order_items", "raw_products"),
        ]
    )


def latest_change_versions(batch: DataFrame) -> DataFrame:
    """A change batch reduced to its latest version per id, with the number of distinct versions."""
    return latest_versions(batch, "id", "updated_at", count_versions=True)


def stale_change_rows(sources: Sources) -> DataFrame:
    """Reduced batch rows older than the base row they will overwrite, per merged table."""
    parts = []
    for base_name, batch_name in CHANGE_BATCHES.items():
        reduced = latest_versions(sources.table(batch_name)).select("id", F.col("updated_at").alias("batch_updated_at"))
        base = sources.table(base_name).select("id", F.col("updated_at").alias("base_updated_at"))
        stale = base.join(reduced, "id").where(F.col("batch_updated_at") < F.col("base_updated_at"))
        parts.append(
            stale.select(F.lit(RAW_NAMES[base_name]).alias("table_name"), "id", "base_updated_at", "batch_updated_at")
        )
    return union_all(parts)


def merge_outcome_summary(sources: Sources) -> DataFrame:
    """Batch rows and keys, inserted, replaced, changed, kept and final rows of each merge."""
    parts = []
    for base_name, batch_name in CHANGE_BATCHES.items():
        outcome = merge_outcome(sources.table(base_name), sources.table(batch_name))
        parts.append(outcome.select(F.lit(RAW_NAMES[base_name]).alias("table_name"), "*"))
    return union_all(parts)


# Batch tables follow the rules of their base table.
RULE_TABLE = {"customer_updates": "customers", "product_updates": "products", "order_updates": "customer_orders"}


def broken_rules(df: DataFrame, schema: T.StructType) -> Column:
    """Array of the declared rules a row breaks: ``required:<col>`` and ``too_long:<col>``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in required_columns(schema) if c in df.columns]
    checks += [
        F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}"))
        for c, n in max_lengths(schema).items()
        if c in df.columns
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_source(df: DataFrame, table: str) -> DataFrame:
    """Rows of one extract with ``broken_rules``: an empty array means the row passes."""
    schema = SOURCE_SCHEMAS[RULE_TABLE.get(table, table)]
    return df.withColumn("broken_rules", broken_rules(df, schema))


def quarantine_summary(validated: dict[str, DataFrame]) -> DataFrame:
    """Rows read, passed and quarantined per extract, from validated extracts."""
    parts = []
    for table, df in validated.items():
        bad = F.size("broken_rules") > 0
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~bad).alias("rows_passed"),
                F.count_if(bad).alias("rows_quarantined"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return union_all(parts)
