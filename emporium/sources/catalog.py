"""Publishing results to the session catalog.

Every write goes to a new folder, and only when it is complete does the
catalog's table point to it. So a stopped write leaves the old table in place,
files that another session left never stand in the way, and a table can be
replaced by rows computed from itself. Folders of replaced versions stay for
readers that still use them; expire them as the warehouse's retention demands.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What the names of the library's table properties begin with.
PROPERTY_PREFIX = "emporium."


def ensure_database(spark: SparkSession, qualified_name: str) -> None:
    """Create the database part of ``db.table`` if it does not exist."""
    if "." in qualified_name:
        db = qualified_name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a warehouse table or view by name."""
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing it, and return the stored table.

    ``properties`` become visible after the rows; those that the library gave
    the old table go before. Where the columns stay the same, the table itself
    stays and is pointed to the new rows, so it can be read at any moment.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{warehouse}/_published/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in (properties or {}).items())
    kind = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if kind and kind != "VIEW" and _columns(spark.table(name)) == _columns(df):
        old = [r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"].startswith(PROPERTY_PREFIX)]
        if old:
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(repr, old))})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        if listed:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({listed})")
    else:
        if kind:
            spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'" + (f" TBLPROPERTIES ({listed})" if listed else ""))
    return spark.table(name)


def _columns(df: DataFrame) -> list[tuple]:
    return [(f.name, f.dataType, f.metadata.get("comment")) for f in df.schema]


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """``df`` with descriptions of its columns, which are stored with them."""
    return df.select(
        *[F.col(f.name).alias(f.name, metadata=f.metadata | {"comment": comments[f.name]}) for f in df.schema]
    )


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a stored table; None if it or the table is missing."""
    if not spark.catalog.tableExists(name):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key)


def materialize_tables(tables: dict[str, tuple]) -> dict[str, DataFrame]:
    """Store several independent DataFrames at once: ``{key: (df, table_name[, properties])}``.

    The writes are separate Spark jobs submitted from parallel driver
    threads, so small tables share the cluster instead of queueing behind
    each other. Returns ``{key: stored table}``.
    """
    if not tables:
        return {}
    for df, name, *_ in tables.values():
        ensure_database(df.sparkSession, name)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {key: pool.submit(materialize_table, *args) for key, args in tables.items()}
        return {key: f.result() for key, f in futures.items()}


def materialize_view(spark: SparkSession, name: str, select_sql: str, comments: dict[str, str] | None = None) -> DataFrame:
    """Publish ``select_sql`` as persistent view ``name``; it is evaluated on every read.

    ``comments`` describe all its columns, in their order.
    """
    ensure_database(spark, name)
    quoted = {column: text.replace("'", "\\'") for column, text in (comments or {}).items()}
    columns = ", ".join(f"{column} COMMENT '{text}'" for column, text in quoted.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} {f'({columns})' if columns else ''} AS {select_sql}")
    return spark.table(name)
