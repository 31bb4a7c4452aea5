"""Data dictionary of the warehouse: what each column means and how well it is filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import compact_id
from emporium.operators.checks import union_all
from emporium.plans.warehouse import Relations


def column_entries(df: DataFrame, table: str) -> list[DataFrame]:
    """One row for each column of a stored relation, described by its comment.

    Each column is scanned alone and grouped by its values map-side, so distinct
    values are exact and no row is copied once per column.
    """
    entries = []
    for position, field in enumerate(df.schema, 1):
        value = F.col(f"`{field.name}`")
        is_double = field.dataType.typeName() == "double"
        if field.dataType.typeName() == "string":
            value = compact_id(value)
        # Doubles are only counted, as different sums of the same amounts can differ in their last digit.
        values = df.groupBy((value.isNull() if is_double else value).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        absent = F.col("value") if is_double else F.col("value").isNull()
        entries.append(
            values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(absent, F.col("rows"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.metadata.get("comment")).alias("description"),
                "row_count",
                "null_count",
                (F.lit(None) if is_double else F.col("distinct_count")).cast("bigint").alias("distinct_count"),
            )
        )
    return entries


def data_dictionary(relations: Relations) -> DataFrame:
    """One row for each column of the eleven relations."""
    return union_all([entry for name, df in relations.items() for entry in column_entries(df, name)])
