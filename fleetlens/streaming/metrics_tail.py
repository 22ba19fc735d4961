"""Tailing the metrics topic as a checkpointed stream.

Each micro-batch decodes its records, numbers the decodable ones in arrival order
continuing from the previous batch's last number, and appends them under a folder
named for the batch; the count of undecodable records is kept per batch.  A
restart resumes from the checkpoint rather than replaying the topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.metrics_topic import METRIC_FIELDS, decode_metric_records
from fleetlens.operators.ordering import arrival_seq
from fleetlens.session import prepare_session
from fleetlens.sources.tables import path_exists

PROGRESS_SCHEMA = "last_seq BIGINT, undecodable BIGINT"


@dataclass
class MetricsTopicTail:
    spark: SparkSession
    out_dir: str
    checkpoint_dir: str

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.out_dir}/{kind}/batch_id={batch_id}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        prepare_session(self.spark)
        start = 0
        prev = self._path("_progress", batch_id - 1)
        if batch_id > 0:
            if not path_exists(self.spark, prev):
                raise RuntimeError(f"the progress of batch {batch_id - 1} is missing from {self.out_dir}: numbering would restart")
            start = self.spark.read.schema(PROGRESS_SCHEMA).parquet(prev).first().last_seq or 0
        typed = decode_metric_records(batch, with_status=True)
        numbered = arrival_seq(typed.where(F.col("decoded")).drop("decoded"), "seq")
        rows = numbered.select((F.col("seq") + F.lit(start)).alias("seq"), "topic_partition", "record_offset",
                               "broker_ts", *METRIC_FIELDS)
        rows.write.mode("overwrite").parquet(self._path("rows", batch_id))
        written = self.spark.read.parquet(self._path("rows", batch_id))
        last = written.agg(F.max("seq")).first()[0]
        bad = typed.where(~F.col("decoded")).count()
        self.spark.createDataFrame([(last if last is not None else start, bad)], PROGRESS_SCHEMA).write.mode(
            "overwrite").parquet(self._path("_progress", batch_id))

    def start(self, source: DataFrame, available_now: bool = True):
        w = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_dir)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/rows").drop("batch_id")

    def undecodable(self) -> int:
        path = f"{self.out_dir}/_progress"
        if not path_exists(self.spark, path):
            return 0
        return int(self.spark.read.parquet(path).agg(F.sum("undecodable")).first()[0] or 0)
