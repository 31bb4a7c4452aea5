"""Keyed merges with source-wins semantics.

A change batch may hold several versions of a key, exact repeats and stale
re-deliveries. It is first reduced to one row per key: the row with the
latest ``updated_at``; ties are broken by the greatest remaining columns in
table order (text by code point, nulls lowest). The reduction is one
``max(struct(...))`` aggregation, which Spark combines map-side, so a key
that holds a large share of the batch never lands whole in one task.

The reduced batch then replaces matching target rows and adds new keys.
Target rows are filtered with an anti join against the reduced keys: when the
batch is small, adaptive execution broadcasts it at run time and the large
target is streamed through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import stored


def version_order(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> list[str]:
    """Columns that rank versions of one key: ``order_by`` first, then the rest in table order."""
    rest = [c for c in df.columns if c not in set(key) and c not in set(order_by)]
    return [*order_by, *rest]


def latest_struct(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> Column:
    """Struct whose maximum is the winning version of a key."""
    return F.struct(*[F.col(c) for c in version_order(df, key, order_by)])


def latest_versions(
    df: DataFrame,
    key: Sequence[str] | str = "id",
    order_by: Sequence[str] | str = "updated_at",
    count_versions: bool = False,
) -> DataFrame:
    """Reduce ``df`` to its latest version per key, columns in input order.

    With ``count_versions`` a ``versions`` column counts the distinct rows the
    input holds for that key (exact repeats once).
    """
    key = [key] if isinstance(key, str) else list(key)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    aggs = [F.max(latest_struct(df, key, order_by)).alias("_latest")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("versions"))
    reduced = df.groupBy(*key).agg(*aggs)
    cols = [F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    if count_versions:
        cols.append(F.col("versions").cast("bigint"))
    return reduced.select(*cols)


def reduce_mostly_unique(
    df: DataFrame,
    key: Sequence[str] | str = "id",
    order_by: Sequence[str] | str = "updated_at",
) -> DataFrame:
    """``latest_versions`` for inputs whose keys are almost all unique already.

    Only hashes of the keys are shuffled to find those that occur repeatedly.
    They are stored first, so that Spark knows how few they are before it plans
    the joins, and broadcasts them instead of shuffling every full row. Rows
    with a unique hash, or with a null in their key, pass straight through; all
    others go through the full version reduction, which compares the keys
    themselves.
    """
    key = [key] if isinstance(key, str) else list(key)
    complete = reduce(and_, [F.col(c).isNotNull() for c in key])
    hashed = df.withColumn("_hash", F.when(complete, F.xxhash64(*key)))
    repeated = stored(
        hashed.where(F.col("_hash").isNotNull()).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    )
    singles = hashed.join(repeated, "_hash", "left_anti").drop("_hash")
    reduced = latest_versions(hashed.join(repeated, "_hash", "left_semi").drop("_hash"), key, order_by)
    return singles.unionByName(reduced)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] | str = "id",
    order_by: Sequence[str] | str = "updated_at",
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``; the source wins.

    Each reduced source row replaces the target row with its key, even when
    older, or is added when the key is new. Target rows whose key is absent
    from the source are kept unchanged. The result has the target's columns;
    running the merge again with the same source changes nothing.
    """
    key = [key] if isinstance(key, str) else list(key)
    source = source.select(*[source[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
    reduced = latest_versions(source, key, order_by)
    kept = target.join(reduced.select(*key), on=key, how="left_anti")
    return kept.unionByName(reduced)


def rows_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Null-safe equality of two aliased rows over ``columns`` (null equals null)."""
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    out = F.lit(True)
    for cond in conds:
        out = out & cond
    return out


def merge_outcome(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    order_by: str = "updated_at",
) -> DataFrame:
    """One-row audit of a merge: batch rows and keys, inserted, replaced, changed, kept, final rows.

    The large target is only scanned and joined to the reduced batch (which
    adaptive execution broadcasts when it is small); it is never shuffled in
    full. Counters from the three inputs are unioned and summed in one global
    aggregation, and the rest follows from the laws
    ``batch_keys = inserted + replaced`` and ``final_rows = inserted + replaced + kept``.
    """
    source = source.select(*[source[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
    values = [c for c in target.columns if c != key]
    reduced = source.groupBy(key).agg(
        F.max(latest_struct(source, [key], [order_by])).alias("_latest"),
        F.count(F.lit(1)).alias("_rows"),
    )
    zero = F.lit(0).cast("bigint")

    def counters(rows, keys, target_rows, replaced, changed, null_groups):
        return [
            rows.cast("bigint").alias("batch_rows"),
            keys.cast("bigint").alias("batch_keys"),
            target_rows.cast("bigint").alias("target_rows"),
            replaced.cast("bigint").alias("replaced"),
            changed.cast("bigint").alias("changed"),
            null_groups.cast("bigint").alias("null_groups"),
        ]

    batch_part = reduced.select(
        *counters(
            F.col("_rows"),
            F.col(key).isNotNull().cast("int"),
            zero,
            zero,
            zero,
            F.col(key).isNull().cast("int"),
        )
    )
    target_part = target.select(*counters(zero, zero, F.lit(1), zero, zero, zero))
    t = target.alias("t")
    s = reduced.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values]).alias("s")
    matched = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "inner")
    matched_part = matched.select(
        *counters(zero, zero, zero, F.lit(1), (~rows_equal("t", "s", values)).cast("int"), zero)
    )
    totals = batch_part.unionByName(target_part).unionByName(matched_part).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in
          ["batch_rows", "batch_keys", "target_rows", "replaced", "changed", "null_groups"]]
    )
    return totals.select(
        "batch_rows",
        "batch_keys",
        (F.col("batch_keys") - F.col("replaced")).alias("inserted"),
        "replaced",
        "changed",
        (F.col("target_rows") - F.col("replaced")).alias("kept"),
        (F.col("batch_keys") + F.col("null_groups") + F.col("target_rows") - F.col("replaced")).alias("final_rows"),
    )
