"""Source extracts with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.schemas import SOURCE_SCHEMAS


def source_path(folder: str, name: str) -> str:
    """Location of one extract: ``<folder>/<name>.parquet`` (file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def conform_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types.

    Declared columns the input lacks are skipped; undeclared input columns
    are passed through after the declared ones.
    """
    present = set(df.columns)
    declared_names = [f.name for f in declared.fields if f.name in present]
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields if f.name in present]
    extra = [df[c] for c in df.columns if c not in set(declared_names)]
    return df.select(*cols, *extra)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table or change batch and conform it to its declared schema."""
    df = spark.read.parquet(source_path(folder, name))
    return conform_schema(df, SOURCE_SCHEMAS[name])


class SourceSet:
    """The seven source tables of one snapshot, by name and by role."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("customer_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")


@dataclass(frozen=True)
class Sources(SourceSet):
    """Extracts of one snapshot folder, read lazily with their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)


@dataclass(frozen=True)
class FrameSources(SourceSet):
    """Source tables given as DataFrames, conformed to their declared schemas."""

    frames: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        return conform_schema(self.frames[name], SOURCE_SCHEMAS[name])
