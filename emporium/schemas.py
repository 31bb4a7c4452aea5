"""Declared source schemas and the value domains the checks rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# Accepted product categories, in the order the catalogue declares them.
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Books", "Toys"]

# Accepted order statuses, in lifecycle order.
STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]

# Shape an email address must have, as declared for the customer tables.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

_MONEY = T.DecimalType(10, 2)
_TS = T.TimestampNTZType()


def _field(name: str, dtype: T.DataType, nullable: bool, length: int | None = None) -> T.StructField:
    meta = {"max_length": length} if length else {}
    return T.StructField(name, dtype, nullable, meta)


CUSTOMERS = T.StructType(
    [
        _field("id", T.StringType(), False, 36),
        _field("email", T.StringType(), False, 255),
        _field("name", T.StringType(), False, 255),
        _field("country", T.StringType(), True, 100),
        _field("city", T.StringType(), True, 100),
        _field("created_at", _TS, False),
        _field("updated_at", _TS, False),
    ]
)

PRODUCTS = T.StructType(
    [
        _field("id", T.StringType(), False, 36),
        _field("name", T.StringType(), False, 255),
        _field("category", T.StringType(), False, 100),
        _field("price", _MONEY, False),
        _field("created_at", _TS, False),
        _field("updated_at", _TS, False),
    ]
)

ORDERS = T.StructType(
    [
        _field("id", T.StringType(), False, 36),
        _field("customer_id", T.StringType(), True, 36),
        _field("status", T.StringType(), False, 50),
        _field("total_amount", _MONEY, False),
        _field("created_at", _TS, False),
        _field("updated_at", _TS, False),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        _field("id", T.StringType(), False, 36),
        _field("order_id", T.StringType(), True, 36),
        _field("product_id", T.StringType(), True, 36),
        _field("quantity", T.IntegerType(), False),
        _field("price_at_purchase", _MONEY, False),
        _field("updated_at", _TS, False),
    ]
)

# Raw order lines widen quantity to bigint on load.
RAW_ORDER_ITEMS = T.StructType(
    [f if f.name != "quantity" else _field("quantity", T.LongType(), False) for f in ORDER_ITEMS.fields]
)

# Source table name -> declared schema. Change batches share their base table's schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "customer_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customer_updates": CUSTOMERS,
    "product_updates": PRODUCTS,
    "order_updates": ORDERS,
}

# Base table -> its change batch.
CHANGE_BATCHES = {
    "customers": "customer_updates",
    "products": "product_updates",
    "customer_orders": "order_updates",
}


def required_columns(schema: T.StructType) -> list[str]:
    """Columns the source declares NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]


def max_lengths(schema: T.StructType) -> dict[str, int]:
    """Declared VARCHAR lengths, in characters."""
    return {f.name: f.metadata["max_length"] for f in schema.fields if f.metadata.get("max_length")}


def ddl_type(field: T.StructField) -> str:
    """SQL type of a declared column, with VARCHAR lengths kept."""
    if field.metadata.get("max_length"):
        return f"VARCHAR({field.metadata['max_length']})"
    return field.dataType.simpleString()
