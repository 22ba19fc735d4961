"""Jobs that write topics and stored metric tables, and the views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.wire import event_message_value, metric_message_value
from fleetlens.operators import events as ev
from fleetlens.operators import views
from fleetlens.operators.windows import window_metrics
from fleetlens.plans import inputs
from fleetlens.plans.dashboard import metrics_topic_replay
from fleetlens.plans.dimension import agent_types_seed
from fleetlens.plans.lateness import stored_valid, strict_metrics, telemetry_metrics_replay_strict
from fleetlens.plans.telemetry import backfill_metrics
from fleetlens.session import fresh_dir
from fleetlens.sources import tables
from fleetlens.sources.dimension import Snapshot, freeze
from fleetlens.sources.topics import write_messages

METRIC_KEY = ("window_start", "type_id")


def event_messages(valid: DataFrame) -> DataFrame:
    """Keyed wire messages for parsed valid events: key is the type id as text."""
    return valid.select(
        "topic_partition", "record_offset",
        F.col("type_id").cast("string").alias("key"),
        event_message_value(F.col("type_id"), F.col("event_ts"), F.col("latency_ms"),
                            F.col("tool_calls")).alias("value"))


def event_publish(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish every parsed valid event (unknown types and retries included) as a keyed
    JSON message, written to files; returns what was written."""
    out = out_path or fresh_dir(spark, "event_messages")
    valid = ev.valid_events(ev.parse_events(inputs.event_records(spark, data_dir)))
    write_messages(event_messages(valid), out)
    return spark.read.parquet(out)


def metric_messages(metrics: DataFrame) -> DataFrame:
    return metrics.select(*METRIC_KEY, metric_message_value(
        F.col("time"), F.col("type_name"), F.col("avg_latency_ms"),
        F.col("median_tool_calls_count")).alias("value"))


def metrics_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each backfilled metric row as its four-field JSON wire text."""
    return metric_messages(backfill_metrics(spark, data_dir, 1))


def write_metrics_table(metrics: DataFrame, path: str) -> None:
    """Store metric rows partitioned by window date; a rerun replaces those dates."""
    tables.write_partitions(metrics.withColumn("window_date", F.to_date("window_start")), path,
                            "window_date")


def telemetry_metrics_backfill_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the one-minute backfill into a metrics table and return the table."""
    out = out_path or fresh_dir(spark, "metrics_backfill")
    metrics = backfill_metrics(spark, data_dir, 1)
    write_metrics_table(metrics, out)
    return tables.read_table(spark, out, metrics.schema).select(
        "window_start", "type_id", "type_name", "time", "avg_latency_ms", "median_tool_calls_count")


def metrics_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a stored stream output with the backfill, merged by (window, type)."""
    path = fresh_dir(spark, "metrics_table")
    # Both the stored output and its correction read the events.
    valid = stored_valid(spark, data_dir)
    write_metrics_table(strict_metrics(spark, data_dir, valid=valid), path)
    # Stored too, because the merge reads the updates more than once.
    updates = window_metrics(ev.known_events(valid, inputs.dimension(spark, data_dir))).checkpoint(eager=True)
    merged = tables.merge_by_key(spark, path, updates, METRIC_KEY,
                                 "window_date", F.to_date("window_start"))
    return merged.select("window_start", "type_id", "type_name", "time", "avg_latency_ms",
                         "median_tool_calls_count")


def metrics_dedup_latest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compact the metrics topic to one row per (time, type_name): the last arrival."""
    rows = metrics_topic_replay(spark, data_dir).select(
        "seq", "time", "type_name", "avg_latency_ms", "median_tool_calls_count")
    path = out_path or fresh_dir(spark, "metrics_compacted")
    table = tables.upsert_latest(spark, path, rows, ["time", "type_name"], "seq", "time_hour",
                                 F.substring("time", 1, 2))
    return table.select("seq", "time", "type_name", "avg_latency_ms", "median_tool_calls_count")


def latest_window_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the backfilled metrics of its newest window (by window start)."""
    m = backfill_metrics(spark, data_dir, 1)
    cols = ["type_name", "window_start", "time", "avg_latency_ms", "median_tool_calls_count"]
    last = m.groupBy("type_id").agg(F.max_by(F.struct(*cols), F.col("window_start")).alias("_r"))
    return last.select("type_id", "_r.*")


def metrics_series_by_window(spark: SparkSession, data_dir: str, last_n: int = 30) -> DataFrame:
    """The last ``last_n`` real windows crossed with the types present, gaps null."""
    m = backfill_metrics(spark, data_dir, 1)
    # At most last_n windows x known types, pinned because it is read three times.
    kept = views.last_labels(m, last_n, "window_start").select(
        "window_start", "type_id", "avg_latency_ms", "median_tool_calls_count").checkpoint(eager=True)
    starts = [r.us for r in kept.select(F.unix_micros("window_start").alias("us")).distinct().collect()]
    windows = F.transform(F.array(*map(F.lit, starts)).cast("array<bigint>"), F.timestamp_micros)
    grid = kept.select("type_id").distinct().select(F.explode(windows).alias("window_start"), "type_id")
    return grid.join(kept, ["window_start", "type_id"], "left")


def published_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what a running deployment published with a recomputation from its events.

    One row per (time, type_name) on either side: ``unpublished``, ``unexplained`` (nothing
    recomputed), ``same`` (some recomputed window has both values) or ``differs``.
    """
    published = metrics_dedup_latest(spark, data_dir).select(
        "time", "type_name", F.col("avg_latency_ms").alias("published_avg"),
        F.col("median_tool_calls_count").alias("published_median"), F.lit(True).alias("_published"))
    recomputed = telemetry_metrics_replay_strict(spark, data_dir).select(
        "time", "type_name", "avg_latency_ms", "median_tool_calls_count", F.lit(True).alias("_recomputed"))
    equal = ((F.col("avg_latency_ms") == F.col("published_avg"))
             & (F.col("median_tool_calls_count") == F.col("published_median")))
    pairs = recomputed.join(published, ["time", "type_name"], "full").groupBy("time", "type_name").agg(
        F.count("_recomputed").alias("recomputed_windows"), F.count("_published").alias("_n"), F.max(equal).alias("_same"),
        F.max("published_avg").alias("published_avg"), F.max("published_median").alias("published_median"))
    status = (F.when(F.col("_n") == 0, "unpublished").when(F.col("recomputed_windows") == 0, "unexplained")
              .when(F.col("_same"), "same").otherwise("differs"))
    return pairs.select("time", "type_name", status.alias("status"), "recomputed_windows", "published_avg", "published_median")


def metrics_restatement_after_seed(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Restate the stored metrics after upserts to the dimension, and return what changed.

    Only events of new or renamed types are aggregated again; their windows replace those
    with the same key in the metrics table at ``table`` (filled by a backfill if absent).
    """
    old = inputs.dimension(spark, data_dir).df.select("id", F.col("type_name").alias("old_type_name"))
    changed = agent_types_seed(spark, data_dir).join(old, "id", "left").where(
        "old_type_name is null or old_type_name != type_name").checkpoint(eager=True)
    types = freeze(changed)
    names = Snapshot(changed.select(F.col("id").alias("type_id"), "old_type_name"), types.rows)
    metrics = window_metrics(ev.known_events(inputs.valid(spark, data_dir), types)).checkpoint(eager=True)
    path = table or fresh_dir(spark, "metrics_restated")
    if not tables.path_exists(spark, path):
        write_metrics_table(backfill_metrics(spark, data_dir, 1), path)
    tables.merge_by_key(spark, path, metrics, METRIC_KEY, "window_date", F.to_date("window_start"))
    change = F.when(F.col("old_type_name").isNull(), "added").otherwise("renamed")
    return metrics.join(names.for_join(), "type_id").select(
        "window_start", "type_id", change.alias("change"), "old_type_name", "type_name", "time",
        "avg_latency_ms", "median_tool_calls_count")
