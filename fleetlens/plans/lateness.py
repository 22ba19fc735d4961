"""Jobs about event-time progress: the strict replay of the stream, late records,
open windows and the watermark's lag behind broker time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import window_end
from fleetlens.operators import events as ev
from fleetlens.operators.lateness import build_index, drop_late, flag_late, with_window_columns
from fleetlens.operators.ordering import prior_max
from fleetlens.operators.windows import closed_windows, window_metrics
from fleetlens.plans import inputs
from fleetlens.session import work_root

DEFAULT_DELAY_SECONDS = 90


def kept_events(spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """The records in the one-minute windows that the stream publishes, with ``window_start``."""
    work_root(spark)
    valid = inputs.valid(spark, data_dir).checkpoint(eager=True)
    index = build_index(valid, 1, [delay_seconds])
    kept = with_window_columns(drop_late(ev.known_events(valid, inputs.dimension(spark, data_dir)), index), 1)
    final = index.final_watermark(delay_seconds)
    return kept.limit(0) if final is None else closed_windows(kept, final, 1)


def stored_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events parsed once and pinned, for jobs that read them more than once."""
    work_root(spark)
    return inputs.valid(spark, data_dir).checkpoint(eager=True)


def strict_metrics(spark: SparkSession, data_dir: str, window_minutes: int = 1,
                   delay_seconds: int = DEFAULT_DELAY_SECONDS, valid: DataFrame | None = None) -> DataFrame:
    """The stream's final output, computed as one bounded batch.

    Late records (window already closed by the watermark they met) and unknown
    types are dropped, and only windows closed by the final watermark appear.
    ``valid`` may hold the folder's valid events if they are stored already.
    """
    dim = inputs.dimension(spark, data_dir)
    # The lateness index and the main pass both read the events.
    valid = stored_valid(spark, data_dir) if valid is None else valid
    index = build_index(valid, window_minutes, [delay_seconds])
    kept = drop_late(ev.known_events(valid, dim), index)
    metrics = window_metrics(kept, window_minutes)
    final = index.final_watermark(delay_seconds)
    if final is None:
        return metrics.limit(0)
    return closed_windows(metrics, final, window_minutes)


def telemetry_metrics_replay_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows, 90 s delay: exactly what the streaming job publishes."""
    return strict_metrics(spark, data_dir, 1, DEFAULT_DELAY_SECONDS)


def _watermarked(spark: SparkSession, data_dir: str, delay_seconds: int, minutes: int = 1,
                 valid: DataFrame | None = None) -> DataFrame:
    """Valid records with the exact watermark each met on arrival."""
    # The order of arrival takes two passes over the events.
    valid = stored_valid(spark, data_dir) if valid is None else valid
    marked = prior_max(valid, "event_ts", "prior_max_event_ts")
    wm = F.col("prior_max_event_ts") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return with_window_columns(marked.withColumn("watermark", wm), minutes)


def late_records(spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                 valid: DataFrame | None = None) -> DataFrame:
    """Known-type records the stream drops as late, with all their columns."""
    dim = inputs.dimension(spark, data_dir)
    marked = ev.known_events(_watermarked(spark, data_dir, delay_seconds, valid=valid), dim)
    return marked.where(window_end(F.col("window_start"), 1) <= F.col("watermark"))


def late_events(spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Known-type records the stream drops as late, with the watermark they met."""
    return late_records(spark, data_dir, delay_seconds).select("topic_partition", "record_offset", "type_id", "event_ts", "window_start", "watermark")


def late_drops_per_window(spark: SparkSession, data_dir: str,
                          delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per type and window holding a late record: late and kept counts, and how far
    past the window end the watermark was (greatest, in milliseconds)."""
    dim = inputs.dimension(spark, data_dir)
    marked = ev.known_events(_watermarked(spark, data_dir, delay_seconds), dim)
    end = window_end(F.col("window_start"), 1)
    is_late = F.coalesce(end <= F.col("watermark"), F.lit(False))
    gap = F.when(is_late, F.unix_millis(F.col("watermark")) - F.unix_millis(end))
    per = marked.groupBy("window_start", "type_id").agg(
        F.count_if(is_late).alias("late_events"),
        F.count_if(~is_late).alias("kept_events"),
        F.max(gap).alias("max_watermark_gap"))
    return per.where(F.col("late_events") > 0)


def lateness_by_delay_setting(spark: SparkSession, data_dir: str,
                              delays_seconds=(30, 60, 90, 120, 300)) -> DataFrame:
    """For each candidate delay, how many known-type records would be dropped as late."""
    dim = inputs.dimension(spark, data_dir)
    work_root(spark)
    valid = inputs.valid(spark, data_dir).checkpoint(eager=True)
    index = build_index(valid, 1, list(delays_seconds))
    flagged = flag_late(ev.known_events(valid, dim), index)
    per = flagged.groupBy("delay_seconds").agg(
        F.count_if(F.col("late")).alias("late_events"),
        F.count(F.lit(1)).alias("known_events"))
    return per.select(F.col("delay_seconds").cast("int").alias("max_delay_seconds"), "late_events",
                      "known_events", (F.col("late_events") / F.col("known_events")).alias("late_share"))


def late_share_per_type(spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per known type, the share of its valid records that the stream drops as late: producers
    with wrong clocks stand out."""
    work_root(spark)
    valid = inputs.valid(spark, data_dir).checkpoint(eager=True)
    known = ev.known_events(valid, inputs.dimension(spark, data_dir))
    per = flag_late(known, build_index(valid, 1, [delay_seconds])).groupBy("type_id", "type_name").agg(
        F.count(F.lit(1)).alias("known_events"), F.count_if("late").alias("late_events"))
    return per.withColumn("late_share", F.col("late_events") / F.col("known_events"))


def unclosed_windows(spark: SparkSession, data_dir: str,
                     delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Windows still open when the input ends, with their pending known-type records."""
    dim = inputs.dimension(spark, data_dir)
    valid = inputs.valid(spark, data_dir)
    latest = valid.agg(F.unix_micros(F.max("event_ts")).alias("us")).first().us
    known = with_window_columns(ev.known_events(valid, dim), 1)
    counts = known.groupBy("window_start", "type_id").agg(F.count(F.lit(1)).alias("pending_events"))
    counts = counts.withColumn("window_end", window_end(F.col("window_start"), 1))
    if latest is not None:
        counts = counts.where(F.unix_micros("window_end") > latest - delay_seconds * 1_000_000)
    return counts.select("window_start", "window_end", "type_id", "pending_events")


def late_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the stream missed or published differently from the full backfill."""
    valid = stored_valid(spark, data_dir)
    full = window_metrics(ev.known_events(valid, inputs.dimension(spark, data_dir)), 1).select(
        "window_start", "type_id", F.col("avg_latency_ms").alias("full_avg"),
        F.col("median_tool_calls_count").alias("full_median"))
    stream = strict_metrics(spark, data_dir, valid=valid).select(
        "window_start", "type_id", F.col("avg_latency_ms").alias("stream_avg"),
        F.col("median_tool_calls_count").alias("stream_median"))
    joined = full.join(stream, ["window_start", "type_id"], "left")
    status = (F.when(F.col("stream_avg").isNull(), F.lit("missing"))
              .when((F.col("stream_avg") != F.col("full_avg"))
                    | (F.col("stream_median") != F.col("full_median")), F.lit("differs")))
    out = joined.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("window_start", "type_id", "status", "stream_avg", "stream_median",
                      "full_avg", "full_median")


def watermark_trace(spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per broker minute: records, valid records, and the watermark at the minute's end."""
    records = inputs.event_records(spark, data_dir)
    parsed = ev.parse_events(records, keep=("broker_ts",))
    minute = F.date_trunc("minute", F.col("broker_ts"))
    valid = ev.is_valid()
    per = parsed.groupBy(minute.alias("broker_minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("valid_records"),
        F.max(F.when(valid, F.col("event_ts"))).alias("_max_ts"))
    # One row per broker minute: bounded by the time span, not the record count.
    running = F.max("_max_ts").over(Window.orderBy("broker_minute")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wm = running - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return per.select("broker_minute", "records", "valid_records", wm.alias("watermark"))
