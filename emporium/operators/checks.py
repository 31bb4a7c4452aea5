"""Data-quality checks as distributed aggregations.

Every check counts violations. Column checks on one table are fused into a
single global aggregation (one scan, partial aggregation on every executor)
and unpivoted into report rows, so adding a check never adds a pass over the
data. Row-level variants list the offending keys for tracing.

Report rows have the columns ``table_name, column_name, check_name,
violations, passed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions import compact_id, full_match

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("offending_rows", T.LongType()),
    ]
)


@dataclass(frozen=True)
class ColumnCheck:
    """A declared check on one column: not_null, unique, positive, accepted_values or pattern."""

    column: str
    name: str
    value: object = None

    def failing(self) -> Column:
        """Predicate true for a row that violates a row-level check (all but unique)."""
        c = F.col(self.column)
        if self.name == "not_null":
            return c.isNull()
        if self.name == "positive":
            return c.isNotNull() & (c <= 0)
        if self.name == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.value))
        if self.name == "pattern":
            return c.isNotNull() & ~full_match(c, str(self.value))
        raise ValueError(f"{self.name} is not a row-level check")

    def violations(self, is_text: bool = False) -> Column:
        """Aggregate expression counting this check's violations; ``is_text`` tells whether the column holds text."""
        if self.name == "unique":
            c = F.col(self.column)
            return (F.count(c) - F.count_distinct(compact_id(c) if is_text else c)).cast("bigint")
        return F.count_if(self.failing())


def not_null(column: str) -> ColumnCheck:
    return ColumnCheck(column, "not_null")


def unique(column: str) -> ColumnCheck:
    return ColumnCheck(column, "unique")


def positive(column: str) -> ColumnCheck:
    return ColumnCheck(column, "positive")


def accepted_values(column: str, values: Sequence[str]) -> ColumnCheck:
    return ColumnCheck(column, "accepted_values", tuple(values))


def pattern(column: str, regex: str) -> ColumnCheck:
    return ColumnCheck(column, "pattern", regex)


@dataclass(frozen=True)
class TableChecks:
    """The declared column checks of one relation and the key that identifies its rows."""

    table_name: str
    key: str
    checks: tuple[ColumnCheck, ...] = field(default_factory=tuple)


def run_column_checks(df: DataFrame, spec: TableChecks) -> DataFrame:
    """All column checks of one table in one aggregation, as report rows.

    At most one ``unique`` check per table keeps the plan free of the
    ``Expand`` that several distinct aggregates need.
    """
    if not spec.checks:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    types = dict(df.dtypes)
    counts = df.agg(*[c.violations(types.get(c.column) == "string").alias(f"v{i}") for i, c in enumerate(spec.checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.column).alias("column_name"),
                F.lit(c.name).alias("check_name"),
                F.col(f"v{i}").cast("bigint").alias("violations"),
            )
            for i, c in enumerate(spec.checks)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.lit(spec.table_name).alias("table_name"),
        "column_name",
        "check_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def check_expected_value(result: DataFrame, table_name: str, check_name: str, expected: int = 0) -> DataFrame:
    """Report row for a custom check given a one-row, one-column count ``result``.

    ``passed`` compares the count with ``expected`` null-safely.
    """
    value = F.col(result.columns[0]).cast("bigint")
    return result.select(
        F.lit(table_name).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(check_name).alias("check_name"),
        value.alias("violations"),
        value.eqNullSafe(F.lit(expected)).alias("passed"),
    )


def column_check_violations(df: DataFrame, spec: TableChecks) -> DataFrame:
    """Offending rows behind each failing column check, grouped by row key.

    Rows: ``table_name, column_name, check_name, row_key, offending_rows``.
    All row-level checks of the table share one pass: each row emits the
    checks it fails, and the emitted pairs are counted per key (map-side
    combined). For ``unique`` every row whose value repeats is listed; on the
    key column that is a count per key, elsewhere repeated values are found
    first and joined back to the rows.
    """
    key = F.col(spec.key).cast("string")
    parts = []
    row_checks = [c for c in spec.checks if c.name != "unique"]
    if row_checks:
        failed = F.filter(
            F.array(
                *[
                    F.when(
                        c.failing(),
                        F.struct(F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name")),
                    )
                    for c in row_checks
                ]
            ),
            lambda x: x.isNotNull(),
        )
        emitted = df.select(key.alias("row_key"), F.explode(failed).alias("_f"))
        parts.append(
            emitted.groupBy("_f.column_name", "_f.check_name", "row_key").agg(F.count(F.lit(1)).alias("offending_rows"))
        )
    for c in spec.checks:
        if c.name != "unique":
            continue
        if c.column == spec.key:
            repeated = df.where(F.col(c.column).isNotNull()).groupBy(key.alias("row_key")).agg(
                F.count(F.lit(1)).alias("offending_rows")
            ).where("offending_rows > 1")
        else:
            values = (
                df.where(F.col(c.column).isNotNull())
                .groupBy(c.column)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1")
                .select(F.col(c.column).alias("_value"))
            )
            rows = df.join(values, df[c.column] == values["_value"], "left_semi")
            repeated = rows.groupBy(key.alias("row_key")).agg(F.count(F.lit(1)).alias("offending_rows"))
        parts.append(
            repeated.select(
                F.lit(c.column).alias("column_name"), F.lit("unique").alias("check_name"), "row_key", "offending_rows"
            )
        )
    if not parts:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return union_all(parts).select(
        F.lit(spec.table_name).alias("table_name"), "column_name", "check_name", "row_key", "offending_rows"
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_check(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Null keys plus surplus duplicate keys of one table, in one aggregation."""
    k = F.col(key)
    return df.agg(
        F.count_if(k.isNull()).alias("null_keys"),
        (F.count(k) - F.count_distinct(k)).cast("bigint").alias("surplus_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "null_keys",
        "surplus_keys",
        (F.col("null_keys") + F.col("surplus_keys")).alias("violations"),
        ((F.col("null_keys") + F.col("surplus_keys")) == 0).alias("passed"),
    )


def foreign_key_check(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_key: str,
    child_table: str,
    parent_table: str,
) -> DataFrame:
    """Non-null child references that match no parent key.

    References are first counted per distinct value (map-side combined), so a
    hot parent never crowds one task; only the distinct values meet the
    parent keys in the anti join.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    missing = refs.join(parents, "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )
