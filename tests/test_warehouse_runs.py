"""Gated refreshes, published runs, report history and data dictionary on a small made-up shop."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from emporium.plans import dictionary, incremental, jobs
from emporium.plans.descriptions import DESCRIPTIONS
from emporium.plans.warehouse import RELATION_NAMES, TableNames, stored_relations
from tests.builders import customers, d, golden, orders, products, ts

AS_OF = "2026-01-08 00:00:00"
MARTS = ("customer_lifetime_value", "product_performance")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folder_of(tables):
    folder = tempfile.mkdtemp(prefix="emporium-test-", dir="/tmp")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def shop(spark):
    return dict(zip(("customers", "products", "customer_orders", "order_items"), golden(spark)))


@pytest.fixture(scope="module")
def batches(spark):
    day = ts("2026-01-02 00:00")
    return {
        "customer_updates": customers(spark, [("c1", "ann@example.org", "Ann", None, "Paris", ts("2023-01-01 00:00"), day),
                                              ("c4", "di@example.com", "Di", None, None, day, day)]),
        "product_updates": products(spark, [("p3", "Kite", "Toys", d("50.00"), ts("2023-12-31 23:00"), day)]),
        "order_updates": orders(spark, [("o9", "c3", "shipped", d("-1.00"), day, day)]),
    }


def test_marts_stay_when_a_check_on_the_star_schema_fails(spark, shop, batches):
    names = TableNames("gate_raw", "gate_marts", "gate_star")
    spark.sql("CREATE DATABASE IF NOT EXISTS gate_star")
    sound = {r["table_name"]: r for r in incremental.gated_refresh(spark, folder_of(shop), names, AS_OF).collect()}
    assert list(sorted(sound)) == sorted(RELATION_NAMES) and all(r["refreshed"] for r in sound.values())
    assert sound["fct_orders"]["failed_checks"] == 0 and sound["raw_orders"]["failed_checks"] is None
    # One product sold at two prices fails the revenue check, which comes after the marts and stops nothing.
    assert sound["product_performance"]["failed_checks"] == 1
    before = {name: rows(spark.table(names.analytics(name))) for name in MARTS}

    broken = folder_of(shop | batches)  # an order with a negative total
    after = {r["table_name"]: r for r in incremental.gated_refresh(spark, broken, names, AS_OF).collect()}
    assert {name: rows(spark.table(names.analytics(name))) for name in MARTS} == before
    assert [name for name, r in after.items() if not r["refreshed"]] == [n for n in after if n in MARTS]
    assert after["fct_orders"]["failed_checks"] == 2 and after["fct_orders"]["row_count"] == 4
    assert {after[name]["failed_checks"] for name in (*MARTS, "unsold_products")} == {None}
    assert spark.table(names.analytics("refresh_checks")).where("table_name = 'fct_orders' and not passed").count() == 2
    jobs.refresh_warehouse(spark, broken, names)  # without the option, the marts follow
    assert rows(spark.table(names.analytics(MARTS[0]))) != before[MARTS[0]]


def test_a_table_keeps_its_entry_when_its_rows_are_replaced(spark, shop):
    from emporium.sources.catalog import materialize_table, table_property

    first = materialize_table(shop["customers"], "kept.people", {"emporium.inputs": "1"})
    assert first.count() == 3 and table_property(spark, "kept.people", "emporium.inputs") == "1"
    materialize_table(shop["customers"].limit(1), "kept.people")
    assert spark.table("kept.people").count() == 1 and table_property(spark, "kept.people", "emporium.inputs") is None
    materialize_table(shop["products"], "kept.people", {"emporium.inputs": "2"})
    assert "category" in spark.table("kept.people").columns


def test_dictionary_describes_every_column(spark, shop):
    names = TableNames("words_raw", "words_marts", "words_star")
    spark.sql("CREATE DATABASE IF NOT EXISTS words_star")
    incremental.bring_up_to_date(spark, folder_of(shop), names, AS_OF)
    published = stored_relations(spark, names)
    words = dictionary.data_dictionary(published)
    assert "Expand" not in words._jdf.queryExecution().optimizedPlan().toString()
    found = {(r["table_name"], r["column_name"]): r for r in words.collect()}
    assert list(DESCRIPTIONS) == list(RELATION_NAMES)
    for name, df in published.items():
        assert df.columns == list(DESCRIPTIONS[name])
        table = df.toPandas()
        for position, (column, kind) in enumerate(df.dtypes, 1):
            r = found.pop((name, column))
            distinct = None if kind == "double" else table[column].nunique()
            assert r[2:] == (position, kind, DESCRIPTIONS[name][column], len(table), table[column].isna().sum(), distinct)
    assert not found
