"""Warehouse refreshes published as whole runs, and what differs between two of them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.checks import union_all
from emporium.plans import marts
from emporium.plans.descriptions import DESCRIPTIONS
from emporium.plans.incremental import MARTS, MODELED, input_versions
from emporium.plans.warehouse import RAW_TABLES, Relations, build_relations, mart_layer, modeled_layer
from emporium.sources.catalog import with_comments
from emporium.sources.runs import Run, Runs
from emporium.sources.tables import Sources


def publish_run(spark: SparkSession, source_dir: str, runs: Runs, as_of: datetime | str, with_batches: bool = True) -> Run:
    """Build the warehouse from a folder and publish it as the current run."""
    versions = input_versions(spark, source_dir, with_batches=with_batches)
    declared = build_relations(Sources(spark, source_dir), as_of, with_batches)
    run = runs.begin(as_of=str(as_of))

    def store(layer: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return runs.store(run, {k: (with_comments(df, DESCRIPTIONS[k]), versions[k]) for k, df in layer.items()})

    raw = store({name: getattr(declared, name) for name in RAW_TABLES})
    star = store({k: v for k, v in modeled_layer(raw).items() if k in MODELED})
    store({k: v for k, v in mart_layer(star, as_of).items() if k in MARTS})
    runs.publish(run)
    return run


def relations_of(run: Run) -> Relations:
    """The eleven relations as that run published them; unsold products are evaluated at the run's own time."""
    tables = {name: run.table(name) for name in run.folders}
    unsold = marts.unsold_products(tables["dim_products"], tables["fct_order_items"], run.facts["as_of"])
    return Relations(**tables, unsold_products=unsold)


def changed_rows(earlier: Run, later: Run) -> DataFrame:
    """``table_name, row_key, change, changed_columns`` for each row that is not the same in both runs.

    Rows meet by their relation's first column. Of rows that share a key, the
    greatest counts. Tables for which both runs share their files are not read.
    """
    before, after = relations_of(earlier), relations_of(later)
    shared = {name for name, folder in later.folders.items() if earlier.folders.get(name) == folder}
    if earlier.facts == later.facts and {"dim_products", "fct_order_items"} <= shared:
        shared.add("unsold_products")
    found = [_changes(name, getattr(before, name), rows) for name, rows in after.items() if name not in shared]
    if not found:
        return later.spark.createDataFrame([], "table_name string, row_key string, change string, changed_columns array<string>")
    return union_all(found)


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key, *columns = after.columns
    old, new = (
        rows.groupBy(F.col(key).alias("row_key")).agg(F.max(F.struct(*columns)).alias(side))
        for rows, side in ((before, "old"), (after, "new"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    met = old.join(new, "row_key", "full").withColumns({"change": change, "differing": differing})
    return met.where((F.col("change") != "changed") | (F.size("differing") > 0)).select(
        F.lit(name).alias("table_name"),
        "row_key",
        "change",
        F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"),
    )
