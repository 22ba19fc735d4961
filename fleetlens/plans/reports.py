"""Traffic, latency and topic-health reports over the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_tenth
from fleetlens.functions.times import MICROS_PER_MINUTE, hhmm_label
from fleetlens.operators import events as ev
from fleetlens.operators.lateness import with_window_columns
from fleetlens.plans import inputs
from fleetlens.plans.telemetry import known_events
from fleetlens.session import fresh_dir


def _known_windowed(spark, data_dir, minutes=1):
    return with_window_columns(known_events(spark, data_dir), minutes)


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type and minute, with zero-tool-call events and the latency range."""
    k = _known_windowed(spark, data_dir)
    return k.groupBy("window_start", "type_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("tool_calls") == 0).alias("zero_tool_call_events"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


def type_totals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-span profile per type: events, active minutes, mean latency, median tool calls."""
    k = _known_windowed(spark, data_dir)
    return k.groupBy("type_id", "type_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("window_start").alias("active_minutes"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.median("tool_calls").alias("median_tool_calls"),
        F.max("latency_ms").alias("max_latency_ms"))


def _top(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_windows_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The type-and-minute windows with the most events."""
    counts = _known_windowed(spark, data_dir).groupBy("window_start", "type_id").agg(
        F.count(F.lit(1)).alias("events"))
    top = _top(counts, n, [F.desc("events"), F.asc("window_start"), F.asc("type_id")])
    return top.select("rank", "window_start", "type_id", "events")


def slowest_types_top5(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The types with the highest overall mean latency."""
    per = known_events(spark, data_dir).groupBy("type_id", "type_name").agg(
        F.count(F.lit(1)).alias("events"), F.avg("latency_ms").alias("mean_latency_ms"))
    top = _top(per, n, [F.desc("mean_latency_ms"), F.asc("type_id")])
    return top.select("rank", "type_id", "type_name", "events", "mean_latency_ms")


def active_types_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many types were active in each event-time minute, and their event count."""
    k = _known_windowed(spark, data_dir)
    return k.groupBy("window_start").agg(
        F.count_distinct("type_id").alias("active_types"), F.count(F.lit(1)).alias("events"))


def window_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: first and last active minute, active minutes, silent minutes between."""
    k = _known_windowed(spark, data_dir)
    per = k.groupBy("type_id").agg(
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
        F.count_distinct("window_start").alias("windows_with_events"))
    span = (F.unix_micros(F.col("last_window")) - F.unix_micros(F.col("first_window"))) / MICROS_PER_MINUTE + 1
    return per.withColumn("missing_windows", (span - F.col("windows_with_events")).cast("bigint"))


def delay_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each type's events by how far broker time trails event time."""
    k = known_events(spark, data_dir)
    delay_us = F.unix_micros(F.col("broker_ts")) - F.unix_micros(F.col("event_ts"))
    band = (F.when(delay_us < 0, "ahead")
            .when(delay_us <= 3_000_000, "0-3s")
            .when(delay_us <= 20_000_000, "3-20s")
            .when(delay_us <= 90_000_000, "20-90s")
            .otherwise("over_90s"))
    per = k.groupBy("type_id", band.alias("band")).agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("type_id"))
    return per.withColumn("share", F.col("events") / total)


def unknown_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of ids missing from the dimension, per id."""
    dim = inputs.dimension(spark, data_dir)
    unknown = ev.unknown_events(inputs.valid(spark, data_dir), dim)
    return unknown.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"), F.max("broker_ts").alias("last_broker_ts"))


def classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event record with the reason it is discarded before windowing, or null."""
    dim = inputs.dimension(spark, data_dir)
    records = inputs.event_records(spark, data_dir)
    keep = ("topic_partition", "record_offset", "broker_ts", "record_key", "value")
    parsed = ev.parse_events(records, keep=keep, with_status=True)
    with_name = ev.enrich(parsed, dim, "left")
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(~ev.is_valid(), F.lit("invalid"))
              .when(F.col("type_name").isNull(), F.lit("unknown_type")))
    return with_name.withColumn("reason", reason)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records discarded before windowing, with the reason."""
    c = classified_records(spark, data_dir).where(F.col("reason").isNotNull())
    return c.select("topic_partition", "record_offset", "broker_ts", "record_key", "value", "reason")


def rejected_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the quarantine table (partitioned by reason) and return it."""
    out = out_path or fresh_dir(spark, "quarantine")
    rejected = rejected_records(spark, data_dir)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out).select("topic_partition", "record_offset", "broker_ts", "record_key",
                                          "value", "reason")


def reject_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker minute: records, rejects by rule, and records reaching windowing."""
    c = classified_records(spark, data_dir).drop("value", "record_key")
    per = c.groupBy(F.date_trunc("minute", F.col("broker_ts")).alias("broker_minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "invalid").alias("invalid"),
        F.count_if(F.col("reason") == "unknown_type").alias("unknown_type"))
    return per.withColumn("accepted", F.col("records") - F.col("malformed") - F.col("invalid")
                          - F.col("unknown_type"))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: volume, key spread, offset range and gaps, broker time range."""
    r = inputs.event_records(spark, data_dir, to_parse=False)
    per = r.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record_key").isNull()).alias("null_keys"),
        F.count_distinct("record_key").alias("distinct_keys"),
        F.min("record_offset").alias("min_offset"), F.max("record_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"))
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return per.select("topic_partition", "records", "null_keys", "distinct_keys", "min_offset",
                      "max_offset", gaps.alias("offset_gaps"), "first_broker_ts", "last_broker_ts")


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads (key and value, byte for byte) delivered more than once.

    Hashes that occur once are ruled out first, so few payloads are compared as text.
    """
    r = inputs.event_records(spark, data_dir, to_parse=False).withColumn("_hash", F.xxhash64("record_key", "value"))
    repeated = r.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    per = r.join(repeated, "_hash", "left_semi").groupBy("record_key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.count_distinct("topic_partition").alias("partitions"))
    return per.where(F.col("copies") >= 2)


def approx_window_metrics(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """One-minute metrics with an approximate median of tool calls (rank error 1/accuracy)."""
    k = _known_windowed(spark, data_dir)
    per = k.groupBy("window_start", "type_id").agg(
        round_tenth(F.avg("latency_ms")).alias("avg_latency_ms"),
        F.percentile_approx("tool_calls", 0.5, accuracy).cast("int").alias("approx_median_tool_calls"))
    return per.select("window_start", "type_id", hhmm_label(F.col("window_start")).alias("time"),
                      "avg_latency_ms", "approx_median_tool_calls")


def latency_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per type and hour."""
    k = _known_windowed(spark, data_dir, 60)
    per = k.groupBy("window_start", "type_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return per.select("window_start", "type_id", "events",
                      F.col("_p")[0].cast("int").alias("p50_latency_ms"),
                      F.col("_p")[1].cast("int").alias("p95_latency_ms"),
                      F.col("_p")[2].cast("int").alias("p99_latency_ms"))


def latency_against_recent_baseline(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Each type's mean latency per minute beside that of its events in the ``minutes``
    before, to spot regressions as they begin; a type's window holds one row per minute."""
    per = _known_windowed(spark, data_dir).groupBy("window_start", "type_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("latency_ms").cast("bigint")).alias("_sum"))
    minute = (F.unix_micros("window_start") / MICROS_PER_MINUTE).cast("bigint")
    before = Window.partitionBy("type_id").orderBy(minute).rangeBetween(-minutes, -1)
    baseline = per.select(
        "window_start", "type_id", "events", (F.col("_sum") / F.col("events")).alias("mean_latency_ms"),
        F.coalesce(F.sum("events").over(before), F.lit(0)).alias("baseline_events"),
        (F.sum("_sum").over(before) / F.sum("events").over(before)).alias("baseline_latency_ms"))
    return baseline.withColumn("latency_ratio", F.col("mean_latency_ms") / F.col("baseline_latency_ms"))


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the topic's messages carry, with which JSON types, and since when."""
    return ev.message_fields(inputs.event_records(spark, data_dir))
