"""Per-type tumbling-window aggregates over enriched events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_tenth
from fleetlens.functions.times import hhmm_label, window_end, window_start

METRIC_COLUMNS = ("window_start", "type_id", "type_name", "time", "avg_latency_ms",
                  "median_tool_calls_count")


def with_window(events: DataFrame, minutes: int = 1, ts: str = "event_ts") -> DataFrame:
    return events.withColumn("window_start", window_start(F.col(ts), minutes))


def window_metrics(events: DataFrame, minutes: int = 1, tz: str | None = None,
                   keys: Sequence[str] = ("type_id", "type_name")) -> DataFrame:
    """Mean latency (rounded to a tenth, ties to even) and exact median tool calls per
    type and epoch-aligned window of ``minutes``, labelled HH:mm.

    The mean's partial state is a sum and a count; the median's is a value -> count
    map, so a hot type is combined map-side and state grows with distinct tool-call
    counts, not rows.  ``events`` may already carry ``window_start``.
    """
    if "window_start" not in events.columns:
        events = with_window(events, minutes)
    agg = events.groupBy("window_start", *keys).agg(
        round_tenth(F.avg("latency_ms")).alias("avg_latency_ms"),
        F.median("tool_calls").alias("median_tool_calls_count"),
    )
    return agg.select("window_start", *keys, hhmm_label(F.col("window_start"), tz).alias("time"),
                      "avg_latency_ms", "median_tool_calls_count")


def closed_windows(metrics: DataFrame, watermark, minutes: int = 1) -> DataFrame:
    """Windows whose end is at or before ``watermark`` (a timestamp column or literal)."""
    return metrics.where(window_end(F.col("window_start"), minutes) <= watermark)
