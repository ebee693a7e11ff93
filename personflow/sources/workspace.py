"""Folders shared by every executor, for checkpoints, sinks and written
tables that cut lineage.

They live under the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster must be a shared
file system such as HDFS or an object store. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_folder(spark)}/personflow/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the statements inside the block, then restore
    the previous values. A streaming query started inside keeps them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_partition_writes(spark: SparkSession, outputs: int) -> Iterator[None]:
    """Let each task keep one open file per output value instead of sorting
    its rows by the partition column before writing: for a routed folder
    with a handful of outputs this saves a sort of every row."""
    return sql_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(outputs)})
