"""The streaming metrics job: per-type tumbling-window metrics, each window emitted
once when the watermark closes it.

Records are taken in arrival order.  The watermark a record meets is the greatest
event time among valid records that arrived before it (unknown types included)
minus the delay; a record whose window has already closed is dropped as late.
Spark's built-in watermark only moves between micro-batches, so it would keep
late records that arrive in the same micro-batch that closes their window.  This
job applies the per-record rule inside each micro-batch (``foreachBatch``) and
carries two pieces of state from batch to batch:

* the greatest valid event time so far, and
* the partial aggregates of windows still open: per (window, type, tool-call
  count) the number of records and their latency sum -- enough for the exact mean
  and exact median, and bounded by open windows x types x distinct counts.

Every output of micro-batch N (metric rows, wire messages, state) is written to
folders named for N with overwrite, and batch N reads the state of batch N-1, so
a batch replayed after a failure rewrites the same result: a restart from the
checkpoint emits no window twice and loses none.  Micro-batches must follow
each other in arrival order; within one, the files of a topic table may stand in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.numbers import round_tenth
from fleetlens.functions.times import hhmm_label, window_end, window_start
from fleetlens.functions.wire import metric_message_value
from fleetlens.operators import events as ev
from fleetlens.operators.lateness import build_index, flag_late
from fleetlens.sources.dimension import Snapshot
from fleetlens.sources.tables import path_exists
from fleetlens.sources.topics import spread, write_messages
from fleetlens.session import prepare_session, temporary_tables, work_root

PENDING_SCHEMA = "window_start TIMESTAMP, type_id INT, tool_calls INT, n BIGINT, latency_sum BIGINT"
PROGRESS_SCHEMA = "max_event_us BIGINT, records BIGINT, late_dropped BIGINT"


def partial_metrics(events: DataFrame) -> DataFrame:
    """Per window, type and tool-call count, the number of events and their latency sum."""
    return events.groupBy("window_start", "type_id", "tool_calls").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("latency_ms").cast("bigint")).alias("latency_sum"))


@dataclass
class MetricsStreamJob:
    """One deployment of the metrics job.

    ``source`` is a streaming DataFrame of event records (see ``sources.topics``);
    outputs go under ``out_dir``: ``metrics`` (the metrics table), ``messages`` (the
    wire JSON for the metrics topic), ``late`` (records dropped as late, counted per
    batch) and ``_state``.  With ``keep_partials``, ``partials`` keeps the partial aggregates of
    closed windows and of late records, from which ``corrected_metrics`` follows.  With ``kafka_servers`` and ``metrics_topic`` the messages also go
    to that topic, at least once.
    """

    spark: SparkSession
    dimension: Snapshot
    out_dir: str
    checkpoint_dir: str
    window_minutes: int = 1
    delay_seconds: int = 90
    kafka_servers: str | None = None
    metrics_topic: str | None = None
    keep_partials: bool = False

    # ---- state ---------------------------------------------------------------
    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.out_dir}/{kind}/batch_id={batch_id}"

    def _prior(self, batch_id: int):
        if batch_id > 0 and not path_exists(self.spark, self._path("_state/progress", batch_id - 1)):
            raise RuntimeError(f"the state of batch {batch_id - 1} is missing from {self.out_dir}: open windows would be lost")
        if batch_id == 0:
            return None, self.spark.createDataFrame([], PENDING_SCHEMA)
        prev = self.spark.read.schema(PROGRESS_SCHEMA).parquet(
            self._path("_state/progress", batch_id - 1)).first()
        pending = self.spark.read.schema(PENDING_SCHEMA).parquet(self._path("_state/pending", batch_id - 1))
        return (prev.max_event_us if prev else None), pending

    # ---- one micro-batch -----------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        prepare_session(self.spark)
        with temporary_tables(self.spark, "metrics_batch") as store:
            self._process(batch, batch_id, store)

    def _process(self, batch: DataFrame, batch_id: int, store) -> None:
        spark = self.spark
        prior_max, pending = self._prior(batch_id)
        parsed = ev.parse_events(spread(batch), keep=("topic_partition", "record_offset", "broker_ts"))
        # Parsed once: the lateness index and the main pass both read the stored rows.
        valid = store(ev.valid_events(parsed))
        index = build_index(valid, self.window_minutes, [self.delay_seconds], prior_max, store)
        flagged = flag_late(ev.known_events(valid, self.dimension), index)
        flagged = flagged.withColumn("window_start", window_start(F.col("event_ts"), self.window_minutes))
        flagged = store(flagged)
        kept = flagged.where(~F.col("late"))
        partial = partial_metrics(kept)
        merged = pending.unionByName(partial).groupBy("window_start", "type_id", "tool_calls").agg(
            F.sum("n").alias("n"), F.sum("latency_sum").alias("latency_sum"))
        merged = store(merged)

        final = index.final_watermark(self.delay_seconds)
        if final is None:
            closed, still_open = merged.limit(0), merged
        else:
            end = window_end(F.col("window_start"), self.window_minutes)
            closed, still_open = merged.where(end <= final), merged.where(end > final)

        if self.keep_partials:
            late = partial_metrics(flagged.where(F.col("late")))
            (closed.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
             .write.mode("overwrite").parquet(self._path("partials", batch_id)))
        metrics = self.finish(closed)
        metrics.write.mode("overwrite").parquet(self._path("metrics", batch_id))
        messages = metrics.select(metric_message_value(F.col("time"), F.col("type_name"), F.col("avg_latency_ms"),
                                                       F.col("median_tool_calls_count")).alias("value"))
        write_messages(messages, self._path("messages", batch_id))
        if self.kafka_servers:
            write_messages(spark.read.schema("value STRING").parquet(self._path("messages", batch_id)), "",
                           kafka_servers=self.kafka_servers, topic=self.metrics_topic)
        (flagged.where(F.col("late")).select("topic_partition", "record_offset", "type_id", "event_ts",
                                             "window_start")
         .write.mode("overwrite").parquet(self._path("late", batch_id)))
        still_open.write.mode("overwrite").parquet(self._path("_state/pending", batch_id))
        late_count = flagged.where(F.col("late")).count()
        records = batch.count()
        spark.createDataFrame([(index.max_event_us, records, late_count)], PROGRESS_SCHEMA).write.mode(
            "overwrite").parquet(self._path("_state/progress", batch_id))

    def finish(self, closed: DataFrame, *more: Column) -> DataFrame:
        """Metric rows from the closed windows' partial aggregates, with further aggregates of them."""
        per = closed.groupBy("window_start", "type_id").agg(
            round_tenth(F.sum("latency_sum").cast("double") / F.sum("n").cast("double")).alias("avg_latency_ms"),
            F.percentile("tool_calls", 0.5, F.col("n")).alias("median_tool_calls_count"), *more)
        named = ev.enrich(per, self.dimension, "inner")
        return named.select("window_start", "type_id", "type_name",
                            hhmm_label(F.col("window_start")).alias("time"),
                            "avg_latency_ms", "median_tool_calls_count", *per.columns[4:])

    def corrected_metrics(self) -> DataFrame:
        """The published windows with their late records added, and windows of late records only.

        Late records join the stored partial results, so no event is read again.  They are
        stored by micro-batch like all output: one that is replayed adds nothing twice.
        ``events`` counts all records of a window, ``late_events`` the late ones.
        """
        path = f"{self.out_dir}/partials"
        stored = f"{PENDING_SCHEMA}, late BOOLEAN"
        partials = self.spark.read.schema(stored).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], stored)
        return self.finish(partials, F.sum("n").alias("events"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_events"))

    # ---- running ---------------------------------------------------------------
    def start(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def published(self) -> DataFrame:
        """The metric rows with the number of the micro-batch that published them."""
        path, schema = f"{self.out_dir}/metrics", f"{schemas.METRIC_ROW}, batch_id INT"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def metrics_table(self) -> DataFrame:
        return self.published().drop("batch_id")

    def late_dropped(self) -> int:
        path = f"{self.out_dir}/_state/progress"
        if not path_exists(self.spark, path):
            return 0
        return int(self.spark.read.parquet(path).agg(F.sum("late_dropped")).first()[0] or 0)


def run_to_end(job: MetricsStreamJob, source: DataFrame) -> DataFrame:
    """Process everything available now, wait for it, and return the metrics table."""
    work_root(job.spark)
    query = job.start(source, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.metrics_table()


def builtin_watermark_metrics(events: DataFrame, dimension: Snapshot, window_minutes: int = 1,
                              delay_seconds: int = 90) -> DataFrame:
    """The same metrics with Spark's own watermark (append mode).

    The watermark advances once per micro-batch, so records arriving in the batch
    that closes their window are still counted.  Cheaper state management, but its
    output depends on batch boundaries; ``MetricsStreamJob`` does not.
    """
    valid = ev.valid_events(ev.parse_events(events, keep=()))
    marked = valid.withWatermark("event_ts", f"{int(delay_seconds)} seconds")
    known = ev.known_events(marked, dimension)
    agg = known.groupBy(F.window("event_ts", f"{int(window_minutes)} minutes").alias("w"), "type_id",
                        "type_name").agg(
        round_tenth(F.avg("latency_ms")).alias("avg_latency_ms"),
        F.median("tool_calls").alias("median_tool_calls_count"))
    return agg.select(F.col("w.start").alias("window_start"), "type_id", "type_name",
                      hhmm_label(F.col("w.start")).alias("time"), "avg_latency_ms",
                      "median_tool_calls_count")
