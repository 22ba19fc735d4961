"""The streaming jobs run over a stored topic table until it is drained.

Each run gets new output and checkpoint folders under the session's shared
checkpoint folder.  The results returned are the tables the streams wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.times import window_end
from fleetlens.plans import inputs
from fleetlens.plans.lateness import late_records, stored_valid
from fleetlens.session import fresh_dir, prepare_session
from fleetlens.sources.tables import path_exists
from fleetlens.sources.topics import stream_records, table_path
from fleetlens.streaming import ingest
from fleetlens.streaming.metrics_job import MetricsStreamJob, builtin_watermark_metrics, run_to_end
from fleetlens.streaming.metrics_tail import MetricsTopicTail


def metrics_stream(spark: SparkSession, data_dir: str, window_minutes: int = 1,
                   delay_seconds: int = 90, out_dir: str | None = None) -> DataFrame:
    """Run the streaming metrics job over the event table and return what it published."""
    prepare_session(spark)
    dim = inputs.dimension(spark, data_dir)
    out = out_dir or fresh_dir(spark, f"metrics_stream_{window_minutes}m")
    job = MetricsStreamJob(spark, dim, out, f"{out}/_checkpoint", window_minutes, delay_seconds)
    source = stream_records(spark, table_path(data_dir, inputs.EVENTS_TABLE), schemas.EVENT_RECORD)
    table = run_to_end(job, source)
    return table.select("window_start", "type_id", "type_name", "time", "avg_latency_ms",
                        "median_tool_calls_count")


def telemetry_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows, 90 s delay."""
    return metrics_stream(spark, data_dir, 1, 90)


def metrics_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the wire messages that it published, one for each closed window."""
    out = fresh_dir(spark, "metrics_publish")
    metrics_stream(spark, data_dir, out_dir=out)
    return spark.read.schema("value STRING").parquet(f"{out}/messages")


def metrics_five_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job redeployed with five-minute windows."""
    return metrics_stream(spark, data_dir, 5, 90)


def raw_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event topic unchanged in a bronze table, by checkpointed stream."""
    prepare_session(spark)
    out = fresh_dir(spark, "bronze_events")
    source = stream_records(spark, table_path(data_dir, inputs.EVENTS_TABLE), schemas.EVENT_RECORD)
    ingest.wait(ingest.start_raw_ingest(source, f"{out}/table", f"{out}/_checkpoint"))
    return ingest.read_landed(spark, f"{out}/table", ingest.RAW_COLUMNS)


def valid_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event topic into the cleaned, enriched event table."""
    prepare_session(spark)
    dim = inputs.dimension(spark, data_dir)
    out = fresh_dir(spark, "silver_events")
    source = stream_records(spark, table_path(data_dir, inputs.EVENTS_TABLE), schemas.EVENT_RECORD)
    ingest.wait(ingest.start_clean_events(source, dim, f"{out}/table", f"{out}/_checkpoint"))
    return ingest.read_landed(spark, f"{out}/table", ingest.CLEAN_COLUMNS)


def event_stream_without_retries(spark: SparkSession, data_dir: str, within_seconds: int = 90) -> DataFrame:
    """Stream the event topic into an event table in which producer retries appear once."""
    prepare_session(spark)
    out = fresh_dir(spark, "events_once")
    source = stream_records(spark, table_path(data_dir, inputs.EVENTS_TABLE), schemas.EVENT_RECORD)
    ingest.wait(ingest.start_events_without_retries(source, inputs.dimension(spark, data_dir), f"{out}/table", f"{out}/_checkpoint", within_seconds))
    return ingest.read_landed(spark, f"{out}/table", ingest.EVENT_COLUMNS)


def metrics_incremental_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming metrics job, then add the records it dropped as late to the stored
    partial results of its closed windows."""
    prepare_session(spark)
    out = fresh_dir(spark, "metrics_corrected")
    job = MetricsStreamJob(spark, inputs.dimension(spark, data_dir), out, f"{out}/_checkpoint", keep_partials=True)
    run_to_end(job, stream_records(spark, table_path(data_dir, inputs.EVENTS_TABLE), schemas.EVENT_RECORD))
    return job.corrected_metrics()


def metrics_topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the metrics topic by checkpointed stream into decoded, numbered rows."""
    prepare_session(spark)
    out = fresh_dir(spark, "metrics_tail")
    tail = MetricsTopicTail(spark, out, f"{out}/_checkpoint")
    source = stream_records(spark, table_path(data_dir, inputs.METRICS_TABLE), schemas.METRIC_RECORD)
    ingest.wait(tail.start(source))
    return tail.rows()


METRIC_COLUMNS = ("window_start", "type_id", "type_name", "time", "avg_latency_ms", "median_tool_calls_count")


def _hourly_landings(spark: SparkSession, data_dir: str, folder: str) -> Iterator[DataFrame]:
    """Land the event table in ``folder`` one broker hour after another, as an hourly export
    does; after each hour, the folder as a stream.  The table is read once, to part it by hour."""
    parted = fresh_dir(spark, "event_hours")
    inputs.event_records(spark, data_dir, to_parse=False).withColumn("hour", F.unix_micros(F.date_trunc("hour", "broker_ts"))).write.partitionBy(
        "hour").parquet(parted)
    hours = spark.read.schema(f"{schemas.EVENT_RECORD}, hour BIGINT").parquet(parted)
    for start in sorted(r.hour for r in hours.select("hour").distinct().collect()):
        hours.where(F.col("hour") == start).drop("hour").write.mode("append").parquet(folder)
        yield stream_records(spark, folder, schemas.EVENT_RECORD)


def metrics_stream_restart_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming job after every broker hour and restart it from its checkpoint.

    Returns the published windows with the number of the run that published each, and fails
    if they are not those of one uninterrupted run.
    """
    prepare_session(spark)
    out = fresh_dir(spark, "metrics_restarts")
    job = MetricsStreamJob(spark, inputs.dimension(spark, data_dir), out, f"{out}/_checkpoint")
    for source in _hourly_landings(spark, data_dir, f"{out}/_landed"):
        run_to_end(job, source)
    # Each run finds one hour of new files and takes it as one micro-batch.
    published = job.published().select(*METRIC_COLUMNS, (F.col("batch_id") + 1).alias("run"))
    whole, parts = metrics_stream(spark, data_dir), published.drop("run")
    different = whole.exceptAll(parts).unionAll(parts.exceptAll(whole)).count()
    if different:
        raise RuntimeError(f"{different} windows differ between the restarted and the uninterrupted run")
    return published


def builtin_watermark_stream(spark: SparkSession, data_dir: str, delay_seconds: int = 90) -> DataFrame:
    """The metrics with Spark's own watermark, which moves only between micro-batches of one
    broker hour each; ``kept_late`` counts the records that the per-record rule drops."""
    prepare_session(spark)
    out = fresh_dir(spark, "builtin_watermark")
    dim = inputs.dimension(spark, data_dir)
    for source in _hourly_landings(spark, data_dir, f"{out}/landed"):
        query = (builtin_watermark_metrics(source, dim, 1, delay_seconds).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/metrics"))
        ingest.wait(query)
    # The watermark each hour began with: one row for each hour.
    hour = F.date_trunc("hour", "broker_ts")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    valid = stored_valid(spark, data_dir)
    began = valid.groupBy(hour.alias("hour")).agg(F.max("event_ts").alias("latest")).select(
        "hour", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("began"))
    late = late_records(spark, data_dir, delay_seconds, valid).withColumn("hour", hour).join(began, "hour")
    kept = (late.where(F.col("began").isNull() | (window_end(F.col("window_start"), 1) > F.col("began")))
            .groupBy("window_start", "type_id").agg(F.count(F.lit(1)).alias("kept_late")))
    table = spark.read.schema(schemas.METRIC_ROW).parquet(f"{out}/metrics") if path_exists(spark, f"{out}/metrics") else (
        spark.createDataFrame([], schemas.METRIC_ROW))
    return table.join(kept, ["window_start", "type_id"], "left").select(
        *METRIC_COLUMNS, F.coalesce("kept_late", F.lit(0)).alias("kept_late"))
