"""Jobs over the whole event history: exact and stored percentiles, names as of each event's
time, spells of activity, requests at the same time, lasting shifts and the turnover of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import activity, summaries
from fleetlens.operators import dimension as dimops
from fleetlens.operators import events as ev
from fleetlens.operators.quantiles import exact_percentiles
from fleetlens.plans import inputs
from fleetlens.plans.dimension import read_updates
from fleetlens.plans.lateness import kept_events
from fleetlens.plans.telemetry import known_events
from fleetlens.session import fresh_dir, work_root
from fleetlens.sources.dimension import BROADCAST_MAX_ROWS, read_dimension
from fleetlens.sources.topics import table_path

# When the first update batch of the recorded history took effect, and the time between two.
UPDATES_FROM = "2026-03-14T22:00:00Z"
UPDATES_EVERY_MINUTES = 25


def exact_quantiles_wide_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 50th, 95th and 99th latency percentiles per agent type, with bounded memory."""
    work_root(spark)
    dim = inputs.dimension(spark, data_dir)
    events = known_events(spark, data_dir).select("type_id", "latency_ms").checkpoint()
    found = exact_percentiles(events, "type_id", "latency_ms", (50, 95, 99), dim.broadcastable)
    names = dim.for_join().select(F.col("id").alias("type_id"), "type_name")
    return found.join(names, "type_id").select("type_id", "type_name", "events", F.col("p50").alias("p50_latency_ms"),
                                               F.col("p95").alias("p95_latency_ms"), F.col("p99").alias("p99_latency_ms"))


def metrics_from_sketches(spark: SparkSession, data_dir: str, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Store one summary per type and minute, then answer every window width from that table."""
    folder = fresh_dir(spark, "minute_summaries")
    summaries.minute_summaries(known_events(spark, data_dir)).write.parquet(folder)
    return summaries.metrics_from_summaries(spark.read.parquet(folder), widths)


def enriched_events_as_of(spark: SparkSession, data_dir: str, updates_from: str = UPDATES_FROM,
                          every_minutes: int = UPDATES_EVERY_MINUTES) -> DataFrame:
    """Every valid event with the type name that held at its own time, null if there was none."""
    work_root(spark)
    updates = read_updates(spark, data_dir)
    periods = dimops.name_periods(read_dimension(spark, table_path(data_dir, inputs.DIMENSION_TABLE)), updates, dimops.batch_verdicts(updates),
                                  F.lit(updates_from).cast("timestamp"), every_minutes).checkpoint()
    events = inputs.valid(spark, data_dir, keep=("topic_partition", "record_offset"))
    named = dimops.enrich_as_of(events, F.broadcast(periods) if periods.count() <= BROADCAST_MAX_ROWS else periods)
    return named.select("topic_partition", "record_offset", "type_id", "type_name", "event_ts", "latency_ms", "tool_calls")


def agent_type_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Each agent type's unbroken spells of activity."""
    return activity.activity_sessions(known_events(spark, data_dir), gap_minutes)


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent type and minute, how many requests ran at the same time at the peak and on average.

    Records equal in key and text are retries of one request.  They are told by a digest, so
    that their text isn't shuffled.
    """
    dim = inputs.dimension(spark, data_dir)
    key = F.coalesce(F.concat(F.length("record_key").cast("string"), F.lit(":"), F.col("record_key")), F.lit("-"))
    records = inputs.event_records(spark, data_dir).withColumn("request", F.unhex(F.sha2(F.concat(key, F.col("value")), 256)))
    events = ev.known_events(ev.valid_events(ev.parse_events(records, keep=("request",))), dim)
    return activity.requests_in_flight(events.select("request", "type_id", "event_ts", "latency_ms").distinct())


def latency_change_points(spark: SparkSession, data_dir: str, slack: float = 0.5, threshold: float = 5.0) -> DataFrame:
    """When an agent type's latency shifted lastingly, over the windows that the stream publishes."""
    return activity.change_points(kept_events(spark, data_dir), slack, threshold)


def producer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many record keys are new and how many return, from one stored sketch an hour."""
    folder = fresh_dir(spark, "hourly_keys")
    summaries.hourly_keys(inputs.event_records(spark, data_dir, to_parse=False)).write.parquet(folder)
    return summaries.key_turnover(spark.read.parquet(folder))
