"""Keyed tables kept current from a stream of change rows.

The stream appends each micro-batch to a change log, whose file sink writes
every row exactly once, whatever stops and restarts. The current rows are the
base table with the log merged into it on read, so a small micro-batch writes
small files and never rewrites the table. Publishing the merged rows as a
table is a step of its own, for as often as readers need it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.operators.merge import merge_upsert

#: Files older than the newest one by more than this are skipped; a hundred years, so that none is.
MAX_FILE_AGE = "36500d"


@dataclass
class ChangeLog:
    """Change rows collected from a stream under ``state_dir``, which also holds the progress."""

    spark: SparkSession
    schema: T.StructType
    state_dir: str

    def collect(self, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        """Append all files of ``folder`` that were not read before, then return.

        Files must be complete when they appear and must not change later.
        How old they are does not matter.
        """
        reader = self.spark.readStream.schema(self.schema).option("pathGlobFilter", file_glob)
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(folder)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .option("path", f"{self.state_dir}/changes")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def changes(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.state_dir}/changes")

    def current(self, base: DataFrame) -> DataFrame:
        """``base`` with the latest collected version of each key in place of its row."""
        return merge_upsert(base, self.changes())
