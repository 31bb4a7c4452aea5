"""The typed reload keeps rows and values and refuses rows that break the declared schema."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.schemas import CUSTOMERS, PRODUCTS
from emporium.sources.reload import SourceLoadError, reload_source_tables
from emporium.sources.tables import Sources
from tests.builders import nullable, ts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_reload_round_trips_values(spark, sf001):
    s = Sources(spark, sf001)
    tables = {n: s.table(n) for n in ("customers", "products", "customer_orders", "order_items")}
    counts = {r.table_name: r.row_count for r in reload_source_tables(spark, tables, "reload_test").collect()}
    assert list(counts) == ["customers", "products", "customer_orders", "order_items"]
    for name, df in tables.items():
        assert counts[name] == df.count()
        assert _rows(spark.table(f"reload_test.{name}")) == _rows(df)
    assert "varchar(36)" in spark.table("reload_test.customers").schema["id"].dataType.simpleString().lower() or \
        spark.sql("DESCRIBE reload_test.customers").where("col_name = 'id'").first().data_type == "varchar(36)"


def test_reload_rejects_long_text_and_missing_required_values(spark):
    # Made-up accounts: one name longer than declared, one without an email.
    long_name = spark.createDataFrame(
        [("c1", "a@example.com", "x" * 256, None, None, ts("2024-01-01 00:00"), ts("2024-01-01 00:00"))], CUSTOMERS
    )
    with pytest.raises(SourceLoadError, match="too_long:name"):
        reload_source_tables(spark, {"customers": long_name}, "reload_bad")
    no_email = spark.createDataFrame(
        [("c1", None, "Ann", None, None, ts("2024-01-01 00:00"), ts("2024-01-01 00:00"))], nullable(CUSTOMERS)
    )
    with pytest.raises(SourceLoadError, match="null:email"):
        reload_source_tables(spark, {"customers": no_email}, "reload_bad")


def test_a_refused_reload_leaves_all_old_tables(spark):
    # Made-up accounts and products.
    when = ts("2024-01-01 00:00")
    account = spark.createDataFrame([("c1", "a@example.com", "Ann", None, None, when, when)], CUSTOMERS)
    product = spark.createDataFrame([("p1", "Lamp", "Books", Decimal("1.00"), when, when)], PRODUCTS)
    reload_source_tables(spark, {"customers": account, "products": product}, "reload_kept")
    with pytest.raises(SourceLoadError, match="too_long:name"):
        long_name = product.withColumn("name", F.repeat(F.lit("x"), F.lit(10_000)))
        reload_source_tables(spark, {"customers": account.limit(0), "products": long_name}, "reload_kept")
    assert _rows(spark.table("reload_kept.customers")) == _rows(account)
    assert _rows(spark.table("reload_kept.products")) == _rows(product)


def test_tables_are_reloaded_from_themselves_and_over_unknown_files(spark):
    when = ts("2024-01-01 00:00")
    account = spark.createDataFrame([("c1", "a@example.com", "Ann", None, None, when, when)], CUSTOMERS)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    account.write.parquet(f"{warehouse}/reload_again.db/customers")  # as another session may have left them
    for source in (account, None):
        rows = source if source is not None else spark.table("reload_again.customers")
        assert reload_source_tables(spark, {"customers": rows}, "reload_again").first().row_count == 1
    assert _rows(spark.table("reload_again.customers")) == _rows(account)
