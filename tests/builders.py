"""Small hand-built source tables for tests (made-up rows, not real customers)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from emporium.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M")


def d(text: str) -> Decimal:
    return Decimal(text)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def order_items(spark, rows):
    return spark.createDataFrame(rows, ORDER_ITEMS)


def nullable(schema):
    """The schema with every column nullable, for rows that break NOT NULL on purpose."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def golden(spark):
    """A three-customer, three-product shop whose marts were worked out by hand."""
    cust = customers(
        spark,
        [
            ("c1", "ann@example.com", "Ann", "FR", "Paris", ts("2023-01-01 00:00"), ts("2023-01-01 00:00")),
            ("c2", "bo@example.com", "Bo", None, None, ts("2023-02-01 00:00"), ts("2023-06-01 00:00")),
            ("c3", "cy@example.com", "Cy", "US", "Austin", ts("2023-03-01 00:00"), ts("2023-03-01 00:00")),
        ],
    )
    prod = products(
        spark,
        [
            ("p1", "Lamp", "Home & Garden", d("20.00"), ts("2023-01-01 12:00"), ts("2024-01-02 00:00")),
            ("p2", "Atlas", "Books", d("5.50"), ts("2023-01-01 12:00"), ts("2023-01-01 12:00")),
            ("p3", "Kite", "Toys", d("99.99"), ts("2023-12-31 23:00"), ts("2023-12-31 23:00")),
        ],
    )
    ords = orders(
        spark,
        [
            ("o1", "c1", "delivered", d("41.00"), ts("2024-01-01 23:59"), ts("2024-01-05 10:00")),
            ("o2", "c1", "cancelled", d("20.00"), ts("2024-01-02 00:01"), ts("2024-01-02 00:01")),
            ("o3", "c2", "pending", d("11.00"), ts("2024-01-10 08:00"), ts("2024-01-10 08:00")),
        ],
    )
    items = order_items(
        spark,
        [
            ("i1", "o1", "p1", 3, d("10.00"), ts("2024-01-05 10:00")),
            ("i2", "o1", "p2", 2, d("5.50"), ts("2024-01-05 10:00")),
            ("i3", "o2", "p1", 1, d("20.00"), ts("2024-01-02 00:01")),
            ("i4", "o3", "p2", 1, d("5.50"), ts("2024-01-10 08:00")),
            ("i5", "o3", "p2", 1, d("5.50"), ts("2024-01-10 08:00")),
        ],
    )
    return cust, prod, ords, items
