"""Incremental refresh: rebuild only the tables whose inputs changed.

Every stored table carries the version of its inputs as a property, published
in the same step as its rows: for a raw table the identity of its extract and
change batch, for any other table the versions of the tables it is built from.
A refresh compares these properties with what the snapshot calls for and
rebuilds what differs. There is no separate record of progress that could
disagree with the tables, so a stop at any point, or another job replacing one
of the tables, only leaves tables whose version is not the wanted one.

A raw table that holds the extract without changes has the batch merged into
it; any other outdated one is built from the extracts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.merge import merge_upsert
from emporium.plans import quality
from emporium.plans.descriptions import DESCRIPTIONS
from emporium.plans.warehouse import (
    RAW_TABLES,
    Relations,
    TableNames,
    load_raw_order_items,
    mart_layer,
    modeled_layer,
    stored_relations,
    unsold_products_view_sql,
)
from emporium.sources.catalog import (
    materialize_table,
    materialize_tables,
    materialize_view,
    table_property,
    with_comments,
)
from emporium.sources.tables import Sources, source_path

INPUTS, CHECKED = "emporium.inputs", "emporium.checked"

# Raw table -> the extract it starts from and the change batch merged into it.
EXTRACTS = {
    "raw_customers": ("customers", "customer_updates"),
    "raw_products": ("products", "product_updates"),
    "raw_orders": ("customer_orders", "order_updates"),
    "raw_order_items": ("order_items", None),
}

# Layers after the raw one, in build order: table -> the tables it is built from.
MODELED = {
    "dim_customers": ["raw_customers"],
    "dim_products": ["raw_products"],
    "fct_orders": ["raw_orders"],
    "fct_order_items": ["raw_order_items"],
}
MARTS = {
    "customer_lifetime_value": ["dim_customers", "fct_orders"],
    "product_performance": ["dim_products", "fct_order_items"],
}


def path_version(spark: SparkSession, path: str) -> str | None:
    """Identity of a file, or of all files below a folder: names, sizes and times of change; None if it is missing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return f"{path}|{status.getLen()}|{status.getModificationTime()}"
    # Object stores keep no time for folders. Spark lists the files in parallel and reads none of them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return f"{path}|{files.agg(F.count(F.lit(1)), F.sum(each)).first()}"


def _digest(*parts: str | None) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]


def input_versions(
    spark: SparkSession, source_dir: str, batch_dir: str | None = None, with_batches: bool = True
) -> dict[str, str]:
    """For each table, a digest that changes exactly when something it is built from does."""
    versions = {}
    for relation, (base, batch) in EXTRACTS.items():
        change = path_version(spark, source_path(batch_dir or source_dir, batch)) if batch and with_batches else None
        versions[relation] = _digest(path_version(spark, source_path(source_dir, base)), change)
    for layer in (MODELED, MARTS):
        versions |= {table: _digest(*[versions[i] for i in inputs]) for table, inputs in layer.items()}
    return versions


def bring_up_to_date(
    spark: SparkSession,
    source_dir: str,
    names: TableNames,
    as_of: datetime | str | None,
    batch_dir: str | None = None,
    rebuild: bool = False,
    with_batches: bool = True,
    gate: Callable[[dict[str, DataFrame]], bool] | None = None,
) -> tuple[Relations, dict[str, str]]:
    """Store every table whose inputs changed (all with ``rebuild``); return the relations and their versions.

    ``batch_dir`` holds the change batches, by default ``source_dir``; missing
    batches are left out, and all of them without ``with_batches``. ``gate``
    sees the stored dimensions and facts before any mart is touched. If it
    returns False, the marts stay as they are and get no version.
    """
    extracts, batches = Sources(spark, source_dir), Sources(spark, batch_dir or source_dir)
    versions: dict[str, str] = {}

    def outdated(relation: str, table: str, version: str) -> bool:
        versions[relation] = version
        return rebuild or table_property(spark, table, INPUTS) != version

    def store(built: dict[str, tuple[DataFrame, str]]) -> None:
        materialize_tables(
            {
                k: (with_comments(df, DESCRIPTIONS[k]), table, {INPUTS: versions[k]})
                for k, (df, table) in built.items()
            }
        )

    raw = {}
    for relation, (base, batch) in EXTRACTS.items():
        table = names.raw(RAW_TABLES[relation])
        identity = path_version(spark, source_path(source_dir, base))
        change = path_version(spark, source_path(batch_dir or source_dir, batch)) if batch and with_batches else None
        if outdated(relation, table, _digest(identity, change)):
            if batch is None:
                rows = load_raw_order_items(extracts.order_items)
            elif change is None:
                rows = extracts.table(base)
            elif not rebuild and table_property(spark, table, INPUTS) == _digest(identity, None):
                rows = merge_upsert(spark.table(table), batches.table(batch))
            else:
                rows = merge_upsert(extracts.table(base), batches.table(batch))
            raw[relation] = (rows, table)
    store(raw)

    stored = {k: spark.table(names.raw(v)) for k, v in RAW_TABLES.items()}
    layers = [
        (MODELED, modeled_layer, lambda k: names.modeled(spark, k)),
        (MARTS, lambda r: mart_layer(r, as_of), names.analytics),
    ]
    for layer, build, name_of in layers:
        if layer is MARTS and gate and not gate(stored):
            break
        built = build(stored)
        stale = [k for k, of in layer.items() if outdated(k, name_of(k), _digest(*[versions[i] for i in of]))]
        store({k: (built[k], name_of(k)) for k in stale})
        stored |= {k: spark.table(name_of(k)) for k in layer}
    items, products = names.modeled(spark, "fct_order_items"), names.modeled(spark, "dim_products")
    view = unsold_products_view_sql(products, items, as_of)
    materialize_view(spark, names.analytics("unsold_products"), view, DESCRIPTIONS["unsold_products"])
    versions["unsold_products"] = _digest(versions["dim_products"], versions["fct_order_items"], str(as_of))
    return stored_relations(spark, names), versions


def refresh_report(spark: SparkSession, stored: Relations, versions: dict[str, str], names: TableNames) -> DataFrame:
    """Run the checks of tables that changed since the stored report and keep its other rows."""
    table = names.analytics("quality_report")
    checked = json.loads(table_property(spark, table, CHECKED) or "{}")
    changed = {k for k, version in versions.items() if checked.get(k) != version}
    if not checked:
        report = quality.quality_report(stored)
    elif changed:
        again = [check for check, inputs in quality.CUSTOM_CHECK_INPUTS.items() if set(inputs) & changed]
        on_column = F.col("column_name").isNotNull()
        kept = (on_column & ~F.col("table_name").isin(*changed)) | (~on_column & ~F.col("check_name").isin(*again))
        report = spark.table(table).where(kept).unionByName(quality.quality_report_for(stored, changed))
    else:
        return spark.table(table)
    return materialize_table(report, table, {CHECKED: json.dumps(versions)})


def incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    names: TableNames | None = None,
    as_of: datetime | str | None = None,
    batch_dir: str | None = None,
) -> DataFrame:
    """Bring the warehouse up to date with the extracts and change batches; return the per-table summary."""
    names = names or TableNames()
    stored, versions = bring_up_to_date(spark, source_dir, names, as_of, batch_dir)
    return quality.table_report(stored, refresh_report(spark, stored, versions, names))


def gated_refresh(
    spark: SparkSession, source_dir: str, names: TableNames | None = None, as_of: datetime | str | None = None
) -> DataFrame:
    """Rebuild the warehouse, but stop before the marts when a check on the dimensions or facts fails.

    After a stop, the stored marts keep their last good rows. The results of
    the checks that ran are stored as ``refresh_checks`` beside the marts.
    Returns for each relation ``table_name, row_count, refreshed,
    failed_checks``; the last is null where no check ran.
    """
    names = names or TableNames()
    table = names.analytics("refresh_checks")

    def sound(star: dict[str, DataFrame]) -> bool:
        report = materialize_table(quality.star_report(Relations(**star)), table)
        return report.where(~F.col("passed")).isEmpty()

    stored, versions = bring_up_to_date(spark, source_dir, names, as_of, rebuild=True, gate=sound)
    checks = spark.table(table)
    if set(MARTS) <= set(versions):
        checks = materialize_table(checks.unionByName(quality.mart_report(stored)), table)
    failed = checks.groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    counts = quality.row_counts(stored).withColumn("refreshed", F.col("table_name").isin(*versions))
    return counts.join(failed, "table_name", "left").select("table_name", "row_count", "refreshed", "failed_checks")
