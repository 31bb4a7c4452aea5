"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    ``spark.checkpoint.dir`` names the cluster's shared folder. Where it is
    unset, a session on one machine gets a temporary folder of its own; on a
    cluster that would be lost with an executor, so the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="emporium-checkpoints-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """The folder for state that outlives the session: ``spark.checkpoint.dir``, or else beside the checkpoints."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rsplit("/", 1)[0]).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint directory and read back.

    Later steps read the files instead of computing the rows again, survive
    lost executors, and plan their joins by the size of the files.
    """
    return _stored_at(df, f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}")


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored``, whose files are removed when the block ends."""
    folder = f"{checkpoint_dir(spark)}/meanwhile-{uuid.uuid4().hex}"
    try:
        yield lambda df: _stored_at(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
