"""Full reload of the source tables with their declared types.

Each table is created anew from its declared schema (``VARCHAR(n)`` lengths,
NOT NULL columns) and loaded, parents before children. Spark enforces
``VARCHAR(n)`` on insert; NOT NULL is not enforced for Parquet tables, so
required columns and lengths of all tables are validated first, in one
aggregation per table, and a violation stops the reload with an error.
Nothing is truncated. Rows go to new folders, and the old tables are replaced
only when every new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import SOURCE_SCHEMAS, ddl_type, max_lengths, required_columns

# Load order: parents before the tables that reference them.
LOAD_ORDER = ["customers", "products", "customer_orders", "order_items"]


class SourceLoadError(ValueError):
    """A source table breaks its declared schema and was not loaded."""


def validate_declared(df: DataFrame, name: str) -> None:
    """Raise ``SourceLoadError`` when a required column is null or a text is too long."""
    schema = SOURCE_SCHEMAS[name]
    counts = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required_columns(schema)]
    counts += [F.count_if(F.char_length(F.col(c)) > n).alias(f"too_long:{c}") for c, n in max_lengths(schema).items()]
    row = df.agg(*counts).first()
    broken = {k: v for k, v in row.asDict().items() if v}
    if broken:
        raise SourceLoadError(f"{name}: {broken}")


def create_statement(table: str, name: str, path: str) -> str:
    schema = SOURCE_SCHEMAS[name]
    cols = ", ".join(
        f"`{f.name}` {ddl_type(f)}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )
    return f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'"


def reload_source_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "source") -> DataFrame:
    """Replace the source tables by ``tables``; return ``table_name, row_count`` per table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = {
        name: tables[name].select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[name].fields])
        for name in LOAD_ORDER
        if name in tables
    }
    for name, df in rows.items():
        validate_declared(df, name)
    run = uuid.uuid4().hex
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    paths = {name: f"{warehouse}/_published/{database}.{name}/{run}" for name in rows}
    for name, df in rows.items():
        loading = f"`{database}`.`{name}_{run}`"
        spark.sql(create_statement(loading, name, paths[name]))
        df.write.insertInto(loading)
        spark.sql(f"DROP TABLE {loading}")  # the files stay, as the table has a location of its own
    counts = None
    for name, path in paths.items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(create_statement(table, name, path))
        part = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
