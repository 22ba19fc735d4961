"""The agent-type dimension: a validated snapshot, frozen for the life of a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.session import work_root

# The dimension is a lookup of agent types; beyond this many rows it is no longer
# broadcast to every task and the enrichment becomes a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


class DimensionError(ValueError):
    """The dimension breaks its key rules (null or repeated id, null name)."""


@dataclass(frozen=True)
class Snapshot:
    """A frozen dimension and its row count (used to decide on broadcasting)."""

    df: DataFrame
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_MAX_ROWS

    def for_join(self) -> DataFrame:
        return F.broadcast(self.df) if self.broadcastable else self.df


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.AGENT_TYPES).parquet(path)


def check_dimension(dim: DataFrame) -> int:
    """Fail unless ids are non-null and unique and names non-null; return the row count."""
    stats = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("type_name").alias("names"),
    ).first()
    if stats.ids != stats.rows:
        raise DimensionError(f"{stats.rows - stats.ids} dimension rows have a null id")
    if stats.distinct_ids != stats.rows:
        raise DimensionError(f"{stats.rows - stats.distinct_ids} dimension ids are repeated")
    if stats.names != stats.rows:
        raise DimensionError(f"{stats.rows - stats.names} dimension rows have a null name")
    return int(stats.rows)


def freeze(dim: DataFrame) -> Snapshot:
    """Validate the dimension and pin its current content.

    Spark would otherwise re-read the source on every use (every micro-batch of a
    stream), so a dimension updated mid-job would change results; the reliable
    checkpoint keeps the values read at start-up.
    """
    work_root(dim.sparkSession)
    frozen = dim.select(F.col("id").cast("int"), F.col("type_name").cast("string")).checkpoint(eager=True)
    rows = check_dimension(frozen)
    return Snapshot(frozen, rows)


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    return freeze(read_dimension(spark, path))
