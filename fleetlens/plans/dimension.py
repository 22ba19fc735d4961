"""Jobs on the agent-type dimension: the frozen snapshot and the upsert batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import dimension as dimops
from fleetlens.plans import inputs
from fleetlens.session import fresh_dir, prepare_session
from fleetlens.sources.dimension import check_dimension, read_dimension
from fleetlens.sources.tables import path_exists
from fleetlens.sources.topics import table_path


def agent_types_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension, validated and frozen, listed in id order with a position."""
    snap = inputs.dimension(spark, data_dir)
    # The dimension is a bounded lookup (checked when frozen), so one ordered pass is fine.
    pos = F.row_number().over(Window.orderBy("id")).cast("int")
    return snap.df.select(pos.alias("position"), "id", "type_name")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert batches of a data folder."""
    prepare_session(spark)
    return spark.read.schema(schemas.AGENT_TYPE_UPDATES).parquet(table_path(data_dir, inputs.UPDATES_TABLE))


@dataclass(frozen=True)
class SeedResult:
    snapshot: DataFrame     # the new dimension, read back from where it was written
    rejected: DataFrame     # batch_no, rows, reason of each rejected batch
    path: str


def seed_dimension(spark: SparkSession, updates: DataFrame, current_path: str | None,
                   out_path: str) -> SeedResult:
    """Apply the upsert batches to the dimension at ``current_path`` (empty if absent)
    and write the result as a new snapshot at ``out_path``.

    The snapshot being read is never overwritten; the result is checked for unique,
    non-null ids and non-null names before it is written.
    """
    if current_path and current_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the one being read")
    if current_path and path_exists(spark, current_path):
        current = read_dimension(spark, current_path)
    else:
        current = spark.createDataFrame([], schemas.AGENT_TYPES)
    verdicts = dimops.batch_verdicts(updates)
    result = dimops.apply_updates(current, updates, verdicts)
    check_dimension(result)
    result.write.mode("errorifexists").parquet(out_path)
    rejected = verdicts.where(~F.col("accepted")).select("batch_no", "rows", "reason")
    return SeedResult(read_dimension(spark, out_path), rejected, out_path)


def agent_types_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after applying the upsert batches in order, written as a new snapshot."""
    out = fresh_dir(spark, "agent_types_snapshot")
    res = seed_dimension(spark, read_updates(spark, data_dir),
                         table_path(data_dir, inputs.DIMENSION_TABLE), out)
    return res.snapshot


def dimension_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upsert batch: accepted or why not, and the inserts and renames it makes."""
    current = read_dimension(spark, table_path(data_dir, inputs.DIMENSION_TABLE))
    updates = read_updates(spark, data_dir)
    return dimops.batch_effects(current, updates, dimops.batch_verdicts(updates))


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the upsert batches did to each id: inserted, renamed or unchanged."""
    before = read_dimension(spark, table_path(data_dir, inputs.DIMENSION_TABLE))
    after = agent_types_seed(spark, data_dir)
    return dimops.changes(before, after)


def dimension_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type names that collide once surrounding spaces and case are ignored."""
    prepare_session(spark)
    return dimops.name_collisions(read_dimension(spark, table_path(data_dir, inputs.DIMENSION_TABLE)))
