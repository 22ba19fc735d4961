"""Decoding the metrics topic back into typed metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import (field_double, field_string, is_json_number, is_json_object,
                                             is_json_string, parse_json_text)
from fleetlens.operators.ordering import arrival_seq

METRIC_FIELDS = ("time", "type_name", "avg_latency_ms", "median_tool_calls_count")


def decodable(v) -> "F.Column":
    """A JSON object whose time and type_name are strings and whose two metrics are numbers."""
    return (is_json_object(v) & is_json_string(v, "time") & is_json_string(v, "type_name")
            & is_json_number(v, "avg_latency_ms") & is_json_number(v, "median_tool_calls_count"))


def decode_metric_records(records: DataFrame, with_status: bool = False) -> DataFrame:
    """Typed metric rows of the records that decode; others are dropped (or, with
    ``with_status``, kept with ``decoded = false``).  Strings are kept exactly."""
    variant = records.select("topic_partition", "record_offset", "broker_ts",
                             F.explode(F.array(parse_json_text(F.col("value")))).alias("_v"))
    v = F.col("_v")
    typed = variant.select(
        "topic_partition", "record_offset", "broker_ts",
        F.coalesce(decodable(v), F.lit(False)).alias("decoded"),
        field_string(v, "time").alias("time"),
        field_string(v, "type_name").alias("type_name"),
        field_double(v, "avg_latency_ms").alias("avg_latency_ms"),
        field_double(v, "median_tool_calls_count").alias("median_tool_calls_count"))
    if with_status:
        return typed
    return typed.where(F.col("decoded")).drop("decoded")


def replay(records: DataFrame) -> DataFrame:
    """Decoded rows numbered 1, 2, ... in arrival order (broker_ts, partition, offset)."""
    decoded = decode_metric_records(records)
    numbered = arrival_seq(decoded, "seq")
    return numbered.select("seq", "topic_partition", "record_offset", "broker_ts", *METRIC_FIELDS)
