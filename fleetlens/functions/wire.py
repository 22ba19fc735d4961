"""JSON text in the exact wire layout: one space after each colon and comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.numbers import double_text
from fleetlens.functions.times import timestamp_to_iso_utc


def json_string_literal(s: Column) -> Column:
    """A string as a JSON string literal: quote, backslash and control characters
    escaped, other characters (non-ASCII included) written as they are."""
    arr = F.to_json(F.array(s))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def event_message_value(type_id: Column, event_ts: Column, latency_ms: Column,
                        tool_calls: Column) -> Column:
    """{"type_id": T, "event_time": "E", "latency_ms": L, "tool_calls_count": C}"""
    return F.concat(
        F.lit('{"type_id": '), type_id.cast("string"),
        F.lit(', "event_time": "'), timestamp_to_iso_utc(event_ts),
        F.lit('", "latency_ms": '), latency_ms.cast("string"),
        F.lit(', "tool_calls_count": '), tool_calls.cast("string"),
        F.lit("}"))


def metric_message_value(time: Column, type_name: Column, avg_latency_ms: Column,
                         median_tool_calls: Column) -> Column:
    """{"time": "T", "type_name": "N", "avg_latency_ms": A, "median_tool_calls_count": M}"""
    return F.concat(
        F.lit('{"time": '), json_string_literal(time),
        F.lit(', "type_name": '), json_string_literal(type_name),
        F.lit(', "avg_latency_ms": '), double_text(avg_latency_ms),
        F.lit(', "median_tool_calls_count": '), double_text(median_tool_calls),
        F.lit("}"))
