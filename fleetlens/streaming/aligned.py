"""The streaming metrics job for topic partitions that arrive at different speeds.

After an outage, one partition may be hours behind the others.  Taken as they come, its
records would all be late.  This job holds records back until every other partition has got
as far, so the metrics see all records in arrival order, however the partitions interleave.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.lateness import ARRIVAL_COLUMNS, arrival
from fleetlens.session import prepare_session
from fleetlens.streaming.metrics_job import MetricsStreamJob

_PLACE = "STRUCT<broker_ts: TIMESTAMP, topic_partition: INT, record_offset: BIGINT>"


def _upto(place: tuple | None, everything: bool) -> Column:
    """Whether a record arrived at or before ``place``; a missing place stands for none or all."""
    if place is None:
        return F.lit(everything)
    at = F.timestamp_micros(F.lit(place[0]))
    same_time = F.struct("topic_partition", "record_offset") <= F.struct(
        F.lit(place[1]).cast("int").alias("topic_partition"), F.lit(place[2]).cast("bigint").alias("record_offset"))
    return (F.col("broker_ts") < at) | ((F.col("broker_ts") == at) & same_time)


@dataclass
class AlignedMetricsJob(MetricsStreamJob):
    """``MetricsStreamJob`` behind a buffer that puts records into arrival order.

    ``partitions`` lists the topic's partitions with their last offset (topic_partition,
    last_offset), null for one that goes on.  Each must arrive in its own order.

    A record is released when every other partition has delivered a later one or has ended.
    Records that wait are written once, by micro-batch, and read again in the range of broker
    times that is released; how far each partition has come and what was released is kept in
    batch-numbered folders, so a restart goes on where the last micro-batch ended.
    """

    partitions: DataFrame | None = None

    def _frontier(self, batch: DataFrame, batch_id: int) -> tuple[bool, tuple | None]:
        """(whether all partitions have ended, the arrival up to which records are released)."""
        reached = batch.groupBy("topic_partition").agg(F.max(arrival()).alias("latest"))
        if batch_id > 0:
            reached = reached.unionByName(self.spark.read.schema(f"topic_partition INT, latest {_PLACE}").parquet(
                self._path("_state/reached", batch_id - 1))).groupBy("topic_partition").agg(F.max("latest").alias("latest"))
        reached.write.mode("overwrite").parquet(self._path("_state/reached", batch_id))
        reached = self.spark.read.schema(f"topic_partition INT, latest {_PLACE}").parquet(self._path("_state/reached", batch_id))
        goes_on = F.col("latest").isNull() | F.col("last_offset").isNull() | (F.col("latest.record_offset") < F.col("last_offset"))
        row = self.partitions.join(reached, "topic_partition", "left").where(goes_on).agg(
            F.count(F.lit(1)).alias("open"), F.count("latest").alias("begun"), F.min("latest").alias("least")).select(
            "open", "begun", F.unix_micros("least.broker_ts").alias("us"), "least.topic_partition", "least.record_offset").first()
        if row.open == 0:
            return True, None
        return False, (row.us, row.topic_partition, row.record_offset) if row.begun == row.open else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Release what has waited long enough to the metrics job, and hold the rest."""
        prepare_session(self.spark)
        ended, frontier = self._frontier(batch, batch_id)
        before = self.spark.read.parquet(self._path("_state/released", batch_id - 1)).first().place if batch_id > 0 else None
        released = _upto(frontier, ended)
        records = batch.select(*ARRIVAL_COLUMNS, "record_key", "value")
        records.where(~released).write.mode("overwrite").parquet(self._path("_state/held", batch_id))
        held = self.spark.read.schema(f"{schemas.EVENT_RECORD}, batch_id INT").parquet(f"{self.out_dir}/_state/held").where(
            (F.col("batch_id") < batch_id) & ~_upto(before, False) & released)
        super().process_batch(records.where(released).unionByName(held.select(*records.columns)), batch_id)
        self.spark.createDataFrame([(frontier or before,)], "place STRUCT<us: BIGINT, topic_partition: INT, record_offset: BIGINT>").write.mode(
            "overwrite").parquet(self._path("_state/released", batch_id))
