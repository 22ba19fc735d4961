"""The metrics jobs over the event topic: parse, validate, enrich, window, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import hhmm_label
from fleetlens.operators import events as ev
from fleetlens.operators.windows import window_metrics
from fleetlens.plans import inputs

RECORD_KEY = ("topic_partition", "record_offset")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event record as four typed fields; failures become the sentinel row."""
    return ev.parse_events(inputs.event_records(spark, data_dir), keep=RECORD_KEY)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with positive type id and latency, the filter before the watermark."""
    return ev.valid_events(parse_events(spark, data_dir))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with the dimension's type name; null where the id is unknown."""
    dim = inputs.dimension(spark, data_dir)
    out = ev.enrich(valid_events(spark, data_dir), dim, "left")
    return out.select(*RECORD_KEY, "type_id", "type_name", "event_ts", "latency_ms", "tool_calls")


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each string event_time with the instant it denotes under the strict rule."""
    return ev.event_time_texts(inputs.event_records(spark, data_dir))


def known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of known types (what every metrics job aggregates), with broker time."""
    dim = inputs.dimension(spark, data_dir)
    return ev.known_events(inputs.valid(spark, data_dir), dim)


def backfill_metrics(spark: SparkSession, data_dir: str, window_minutes: int = 1,
                     tz: str | None = None) -> DataFrame:
    """Per-type window metrics over the whole event table, every valid known-type
    record counted however late it arrived."""
    return window_metrics(known_events(spark, data_dir), window_minutes, tz)


def telemetry_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute backfill: mean latency and exact median tool calls per type and minute."""
    return backfill_metrics(spark, data_dir, 1)


def metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill with 60-minute windows."""
    return backfill_metrics(spark, data_dir, 60)


def metrics_local_labels(spark: SparkSession, data_dir: str, tz: str = "Asia/Kolkata") -> DataFrame:
    """One-minute windows labelled HH:mm on the wall clock of ``tz`` and of UTC."""
    m = telemetry_metrics_backfill(spark, data_dir)
    return m.select("window_start", "type_id", hhmm_label(F.col("window_start"), tz).alias("time"),
                    F.col("time").alias("utc_time"))
