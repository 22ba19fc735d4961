"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: labels and windows are computed in UTC, and a JSON
# object with a repeated field keeps its last value (as Python's json module does).
# A task that writes a partitioned table keeps a file open for each of a few partitions: else
# it would first sort all its rows by partition, in memory that grows with them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply SESSION_SETTINGS to the session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs.

    This is the session's reliable checkpoint folder (``spark.checkpoint.dir``).
    When nothing is configured and Spark runs in local mode, a private folder is
    made for this session; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, object store) "
                "for checkpoints and job outputs")
        configured = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under work_root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a DataFrame in the shared folder and returns the stored rows.

    What it stored is removed at the end of the ``with`` block, so nothing read from it may
    be used after that.
    """
    folder = fresh_dir(spark, name)

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
