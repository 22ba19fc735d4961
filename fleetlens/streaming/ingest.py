"""Streaming landing jobs: the raw (bronze) copy of the event topic and the cleaned,
enriched (silver) event table.  Both are file sinks with a checkpoint, so each
record is written exactly once across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import events as ev
from fleetlens.sources.dimension import Snapshot

RAW_COLUMNS = ("topic_partition", "record_offset", "broker_ts", "record_key", "value")
CLEAN_COLUMNS = ("topic_partition", "record_offset", "type_id", "type_name", "event_ts",
                 "latency_ms", "tool_calls")
EVENT_COLUMNS = CLEAN_COLUMNS[2:]
LANDED_TYPES = {
    "topic_partition": "INT", "record_offset": "BIGINT", "broker_ts": "TIMESTAMP", "record_key": "STRING", "value": "STRING",
    "type_id": "INT", "type_name": "STRING", "event_ts": "TIMESTAMP", "latency_ms": "INT", "tool_calls": "INT"}


def start_raw_ingest(source: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True):
    """Copy records unchanged into a table partitioned by broker date."""
    rows = source.select(*RAW_COLUMNS).withColumn("broker_date", F.to_date("broker_ts"))
    w = (rows.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint_dir).partitionBy("broker_date").outputMode("append"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_clean_events(source: DataFrame, dimension: Snapshot, out_path: str, checkpoint_dir: str,
                       available_now: bool = True):
    """Parse, validate and enrich records (known types only, no lateness rule) into a
    table partitioned by event date.  The dimension snapshot is frozen at start."""
    parsed = ev.parse_events(source, keep=("topic_partition", "record_offset"))
    clean = ev.known_events(ev.valid_events(parsed), dimension).select(*CLEAN_COLUMNS)
    rows = clean.withColumn("event_date", F.to_date("event_ts"))
    w = (rows.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint_dir).partitionBy("event_date").outputMode("append"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_events_without_retries(source: DataFrame, dimension: Snapshot, out_path: str, checkpoint_dir: str,
                                 within_seconds: int = 90):
    """The clean events with producer retries left out.

    A record with the key and value of one less than ``within_seconds`` older is a retry.  What
    is remembered of a record is its key and a digest of its value, until that time has passed.
    Micro-batches must follow each other in arrival order.
    """
    marked = source.withColumn("digest", F.sha2("value", 256)).withWatermark("broker_ts", f"{int(within_seconds)} seconds")
    parsed = ev.parse_events(marked, keep=("broker_ts", "record_key", "digest"))
    once = ev.known_events(ev.valid_events(parsed), dimension).dropDuplicatesWithinWatermark(["record_key", "digest"])
    rows = once.select(*EVENT_COLUMNS).withColumn("event_date", F.to_date("event_ts"))
    return (rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint_dir)
            .partitionBy("event_date").outputMode("append").trigger(availableNow=True).start())


def wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landed(spark: SparkSession, out_path: str, columns) -> DataFrame:
    """What a landing stream wrote; a stream that met no rows gives an empty table."""
    schema = ", ".join(f"{name} {LANDED_TYPES[name]}" for name in columns)
    return spark.read.schema(schema).parquet(out_path).select(*columns)
