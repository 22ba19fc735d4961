"""Small mergeable summaries, stored once and combined for any later question."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import window_start

# Size of a quantile sketch: ranks are off by less than 0.5% of the rows, and a sketch has
# a few thousand values at most, however many rows it covers.
QUANTILE_SIZE = 1_000
# A distinct-count sketch has 2^16 one-byte counters and is off by about 0.4%.
DISTINCT_BITS = 16


def minute_summaries(events: DataFrame) -> DataFrame:
    """One row per type and minute: count, latency sum, and sketches of both measures."""
    return events.groupBy("type_id", window_start(F.col("event_ts"), 1).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("latency_ms").cast("bigint")).alias("latency_sum"),
        F.kll_sketch_agg_bigint(F.col("tool_calls").cast("bigint"), QUANTILE_SIZE).alias("tool_calls"),
        F.kll_sketch_agg_bigint(F.col("latency_ms").cast("bigint"), QUANTILE_SIZE).alias("latency"))


def metrics_from_summaries(summaries: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Metrics of every window of the given ``widths`` (minutes), from minute summaries alone."""
    starts = F.array(*(F.struct(F.lit(w).alias("window_minutes"), window_start(F.col("minute"), w).alias("window_start")) for w in widths))
    merged = summaries.select("*", F.inline(starts)).groupBy("window_minutes", "window_start", "type_id").agg(
        F.sum("events").alias("events"), F.sum("latency_sum").alias("latency_sum"),
        F.kll_merge_agg_bigint("tool_calls", QUANTILE_SIZE).alias("tool_calls"), F.kll_merge_agg_bigint("latency", QUANTILE_SIZE).alias("latency"))
    return merged.select(
        "window_minutes", "window_start", "type_id", "events", (F.col("latency_sum") / F.col("events")).alias("mean_latency_ms"),
        F.kll_sketch_get_quantile_bigint("tool_calls", F.lit(0.5)).cast("int").alias("approx_median_tool_calls"),
        F.kll_sketch_get_quantile_bigint("latency", F.lit(0.95)).cast("int").alias("approx_p95_latency_ms"))


def hourly_keys(records: DataFrame) -> DataFrame:
    """One row per broker hour: a sketch of its distinct record keys, nulls left out."""
    return records.where(F.col("record_key").isNotNull()).groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.hll_sketch_agg("record_key", DISTINCT_BITS).alias("keys"))


def key_turnover(hours: DataFrame) -> DataFrame:
    """Per hour, the estimated number of active, new and returning keys, from ``hourly_keys``.

    A key is new in the first hour that has it.  One row for each hour is ordered in one task.
    """
    order = Window.orderBy("hour_start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = hours.select("hour_start", F.hll_sketch_estimate("keys").alias("active"), "keys", F.hll_union_agg("keys").over(before).alias("earlier"),
                         F.row_number().over(order).alias("hour"))
    added = F.hll_sketch_estimate(F.hll_union("keys", "earlier")) - F.hll_sketch_estimate("earlier")
    new = F.when(F.col("hour") == 1, F.col("active")).otherwise(F.least("active", F.greatest(F.lit(0), added)))
    return known.select("hour_start", F.col("active").alias("active_keys"), new.alias("new_keys"), (F.col("active") - new).alias("returning_keys"))
