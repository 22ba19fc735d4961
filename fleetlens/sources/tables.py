"""Stored metric tables: partitioned writes, keyed merges and compaction.

Tables are Parquet folders partitioned by a date column.  Rewrites use dynamic
partition overwrite, so a rerun replaces exactly the partitions it touches; the
rows to write are first pinned in the reliable checkpoint folder, so a table can
be rewritten from its own content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import work_root


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df``, replacing only the partitions of ``partition_col`` it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``.  The schema is declared: a table without rows has no file to
    take it from, and partition folders such as '07' would be read back as numbers."""
    return spark.read.schema(schema).parquet(path)


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 partition_col: str, partition_expr) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` by ``keys``.

    An update replaces the stored row with the same key, a new key is inserted and
    stored keys without an update stay.  Only partitions holding an update are
    rewritten; merging the same updates again gives the same table.
    """
    keys = list(keys)
    upd = updates.withColumn(partition_col, partition_expr)
    if not path_exists(spark, path):
        write_partitions(upd, path, partition_col)
        return read_table(spark, path, upd.schema)
    stored = read_table(spark, path, upd.schema)
    touched = upd.select(partition_col).distinct()
    stored_touched = stored.join(touched, partition_col, "left_semi")
    survivors = stored_touched.join(upd.select(*keys), keys, "left_anti")
    merged = survivors.unionByName(upd.select(*stored.columns))
    work_root(spark)
    merged = merged.checkpoint(eager=True)
    write_partitions(merged, path, partition_col)
    return read_table(spark, path, upd.schema)


def upsert_latest(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str],
                  order_col: str, partition_col: str, partition_expr) -> DataFrame:
    """Compact rows into the table at ``path``: per key, the row with the greatest
    ``order_col`` wins, whether it is stored or new.  Re-applying rows, or applying
    them in several batches in order, gives the same table."""
    keys = list(keys)
    new = rows.withColumn(partition_col, partition_expr)
    cols = [c for c in new.columns if c not in keys]
    if path_exists(spark, path):
        stored = read_table(spark, path, new.schema)
        touched = new.select(partition_col).distinct()
        candidates = stored.join(touched, partition_col, "left_semi").unionByName(
            new.select(*stored.columns))
    else:
        candidates = new
    latest = candidates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    latest = latest.select(*keys, "_r.*")
    work_root(spark)
    latest = latest.checkpoint(eager=True)
    write_partitions(latest, path, partition_col)
    return read_table(spark, path, new.schema)
