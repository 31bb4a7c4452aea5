"""Reading from and loading into the operational database over JDBC.

Keys are UUID text, so a table cannot be split on a numeric column range.
``extract_table`` splits it on the first hexadecimal digits of the key
instead: ``16 ** prefix_digits`` disjoint predicates, plus one for keys that
are null or not hexadecimal, together cover every row exactly once and are
read in parallel by the executors.

``bulk_load`` writes each table from the executors into a staging table
(Spark's JDBC writer commits per partition), then publishes all tables in
one database transaction, parents before children, over a single
connection opened on the driver. Only statements cross that connection, no
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

HEX_DIGITS = "0123456789abcdef"


def key_prefix_predicates(key: str, prefix_digits: int = 1) -> list[str]:
    """WHERE clauses that partition a table by the leading hex digits of a text key."""
    prefixes = [""]
    for _ in range(prefix_digits):
        prefixes = [p + h for p in prefixes for h in HEX_DIGITS]
    covered = ", ".join(f"'{p}'" for p in prefixes)
    clauses = [f"LOWER(SUBSTR({key}, 1, {prefix_digits})) = '{p}'" for p in prefixes]
    clauses.append(f"{key} IS NULL OR LOWER(SUBSTR({key}, 1, {prefix_digits})) NOT IN ({covered})")
    return clauses


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    prefix_digits: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in parallel key-prefix ranges."""
    predicates = key_prefix_predicates(key, prefix_digits)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def bulk_load(
    spark: SparkSession,
    url: str,
    tables: Sequence[tuple[str, DataFrame]],
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    writers: int = 16,
) -> None:
    """Load ``tables`` (in the given parent-before-child order) and publish them in one commit.

    Each DataFrame is appended to ``<table>__staging`` with at most
    ``writers`` concurrent connections; the staged rows are then moved into
    the targets inside one transaction, which is rolled back on any error.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    for name, df in tables:
        df.coalesce(writers).write.jdbc(url, f"{name}__staging", mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for name, _ in tables:
            stmt.executeUpdate(f"INSERT INTO {name} SELECT * FROM {name}__staging")
        conn.commit()
        for name, _ in tables:
            stmt.executeUpdate(f"DROP TABLE {name}__staging")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
