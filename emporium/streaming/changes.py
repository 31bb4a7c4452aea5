"""Streaming jobs over the change batches: raw tables and live order aggregates."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.incremental import path_version
from emporium.schemas import SOURCE_SCHEMAS
from emporium.session import state_root
from emporium.sources.catalog import materialize_table
from emporium.sources.tables import read_source, source_path
from emporium.streaming.upsert import ChangeLog


def state_dir(spark: SparkSession, source_dir: str, base: str, batch: str) -> str:
    """The lasting folder for the changes streamed on top of one extract.

    A new extract starts anew, and so does a batch that is a single file and was
    replaced. A batch that is a folder goes on with the files added to it.
    """
    path = source_path(source_dir, batch)
    changes = path if is_folder(spark, path) else path_version(spark, path)
    identity = f"{path_version(spark, source_path(source_dir, base))}|{changes}"
    return f"{state_root(spark)}/streams/{batch}-{hashlib.sha256(identity.encode()).hexdigest()[:16]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def streamed(
    spark: SparkSession, source_dir: str, base: str, batch: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The extract ``base`` with the changes of ``batch``, read as a stream, applied.

    ``batch`` is one file or a folder of files. A later call goes on where an
    earlier one stopped, in this or another session.
    """
    log = ChangeLog(spark, SOURCE_SCHEMAS[base], state_dir(spark, source_dir, base, batch))
    path = source_path(source_dir, batch)
    if is_folder(spark, path):
        log.collect(path, max_files_per_trigger=max_files_per_trigger)
    else:
        folder, name = path.rsplit("/", 1)
        log.collect(folder, name, max_files_per_trigger)
    return log.current(read_source(spark, source_dir, base))


def stream_merge(spark: SparkSession, source_dir: str, base: str, batch: str, table: str) -> DataFrame:
    """Stream a change batch and publish the merged rows as ``table``."""
    return materialize_table(streamed(spark, source_dir, base, batch), table)


def stream_order_aggregate(spark: SparkSession, source_dir: str, aggregate, table: str) -> DataFrame:
    """Stream the order changes and publish ``aggregate`` of the current orders as ``table``."""
    orders = streamed(spark, source_dir, "customer_orders", "order_updates")
    return materialize_table(aggregate(orders), table)
