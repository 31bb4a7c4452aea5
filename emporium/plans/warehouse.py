"""The warehouse as a set of relations: raw layer, star schema and marts.

``build_relations`` declares every relation lazily from the sources;
``publish`` stores them in the catalog layer by layer and returns relations
that read the stored tables back. Writing each layer cuts the lineage, so a
lost executor recomputes at most one layer, and every later step (checks,
reports) scans compact stored tables instead of re-running the merges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.merge import merge_upsert, reduce_mostly_unique
from emporium.plans import marts, star
from emporium.schemas import RAW_ORDER_ITEMS
from emporium.sources.catalog import materialize_tables
from emporium.sources.tables import SourceSet, conform_schema

# Reference time at which the published warehouse's ages are evaluated in tests
# and scheduled runs, unless another is given.
PINNED_AS_OF = "2026-01-08 00:00:00"


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the published relations."""

    raw_db: str = "raw"
    analytics_db: str = "analytics"
    modeled_db: str | None = None  # the session's current database when None

    def modeled(self, spark: SparkSession, name: str) -> str:
        return f"{self.modeled_db or spark.catalog.currentDatabase()}.{name}"

    def raw(self, name: str) -> str:
        return f"{self.raw_db}.{name}"

    def analytics(self, name: str) -> str:
        return f"{self.analytics_db}.{name}"


RELATION_NAMES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "dim_customers",
    "dim_products",
    "fct_orders",
    "fct_order_items",
    "customer_lifetime_value",
    "product_performance",
    "unsold_products",
)


class Relations:
    """The eleven published relations of the warehouse, declared on first use.

    Each relation is given as a DataFrame or as a function of this object that
    declares it; a job that needs one mart declares only that mart and the
    relations it reads.
    """

    def __init__(self, **relations: DataFrame | Callable[[Relations], DataFrame]):
        unknown = set(relations) - set(RELATION_NAMES)
        if unknown:
            raise ValueError(f"unknown relations: {sorted(unknown)}")
        self._given = relations
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RELATION_NAMES:
            raise AttributeError(name)
        if name not in self._built:
            value = self._given[name]
            self._built[name] = value if isinstance(value, DataFrame) else value(self)
        return self._built[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, getattr(self, n)) for n in RELATION_NAMES]

    def replaced(self, **changes: DataFrame | Callable[[Relations], DataFrame]) -> Relations:
        """A copy in which some relations are given anew."""
        return Relations(**{**self._given, **changes})


def load_raw_order_items(source: DataFrame) -> DataFrame:
    """Order lines reduced to one row per id with quantity widened to bigint.

    This is the merge into an empty raw table; most line ids are unique, so
    only repeated ids go through the full version reduction.
    """
    return reduce_mostly_unique(conform_schema(source, RAW_ORDER_ITEMS))


def modeled_layer(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_customers": star.dim_customers(raw["raw_customers"]),
        "dim_products": star.dim_products(raw["raw_products"]),
        "fct_orders": star.fct_orders(raw["raw_orders"]),
        "fct_order_items": star.fct_order_items(raw["raw_order_items"]),
    }


def mart_layer(modeled: dict[str, DataFrame], as_of: datetime | str | None) -> dict[str, DataFrame]:
    return {
        "customer_lifetime_value": marts.customer_lifetime_value(modeled["dim_customers"], modeled["fct_orders"]),
        "product_performance": marts.product_performance(modeled["dim_products"], modeled["fct_order_items"]),
        "unsold_products": marts.unsold_products(modeled["dim_products"], modeled["fct_order_items"], as_of),
    }


def build_relations(sources: SourceSet, as_of: datetime | str | None = None, with_batches: bool = True) -> Relations:
    """Declare the eleven relations over the sources; each is built on first use, nothing is stored."""

    def merged(base: str, batch: str) -> Callable[[Relations], DataFrame]:
        if not with_batches:
            return lambda r: sources.table(base)
        return lambda r: merge_upsert(sources.table(base), sources.table(batch))

    return Relations(
        raw_customers=merged("customers", "customer_updates"),
        raw_products=merged("products", "product_updates"),
        raw_orders=merged("customer_orders", "order_updates"),
        raw_order_items=lambda r: load_raw_order_items(sources.order_items),
        dim_customers=lambda r: star.dim_customers(r.raw_customers),
        dim_products=lambda r: star.dim_products(r.raw_products),
        fct_orders=lambda r: star.fct_orders(r.raw_orders),
        fct_order_items=lambda r: star.fct_order_items(r.raw_order_items),
        customer_lifetime_value=lambda r: marts.customer_lifetime_value(r.dim_customers, r.fct_orders),
        product_performance=lambda r: marts.product_performance(r.dim_products, r.fct_order_items),
        unsold_products=lambda r: marts.unsold_products(r.dim_products, r.fct_order_items, as_of),
    )


RAW_TABLES = {
    "raw_customers": "customers",
    "raw_products": "products",
    "raw_orders": "orders",
    "raw_order_items": "order_items",
}


def unsold_products_view_sql(dim_products: str, fct_order_items: str, as_of: datetime | str | None) -> str:
    """SELECT text of the unsold-products view over stored tables."""
    if as_of is None:
        clock = "localtimestamp()"
    else:
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, datetime) else str(as_of)
        clock = f"TIMESTAMP_NTZ '{text}'"
    return f"""
        SELECT p.product_id, p.name AS product_name, p.category, p.current_price,
               p.created_at AS product_created_at,
               CAST(datediff({clock}, p.created_at) AS BIGINT) AS days_since_creation
        FROM {dim_products} p
        LEFT ANTI JOIN (
            SELECT DISTINCT product_id FROM {fct_order_items} WHERE product_id IS NOT NULL
        ) sold ON p.product_id = sold.product_id
    """


def publish_modeled(spark: SparkSession, modeled: dict[str, DataFrame], names: TableNames) -> dict[str, DataFrame]:
    """Store the dimensions and facts, concurrently."""
    return materialize_tables({k: (df, names.modeled(spark, k)) for k, df in modeled.items()})


def stored_relations(spark: SparkSession, names: TableNames | None = None) -> Relations:
    """The published relations, read from the catalog."""
    names = names or TableNames()
    out = {k: spark.table(names.raw(v)) for k, v in RAW_TABLES.items()}
    for k in ("dim_customers", "dim_products", "fct_orders", "fct_order_items"):
        out[k] = spark.table(names.modeled(spark, k))
    for k in ("customer_lifetime_value", "product_performance", "unsold_products"):
        out[k] = spark.table(names.analytics(k))
    return Relations(**out)
