"""Parsing, validation and enrichment of raw event records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import (MARKED, MAX_DIGITS, TIME_LENGTH, field_int, field_string, flat_fields, is_json_object,
                                             is_json_string, is_whole, json_type, parse_json_text, parse_marked,
                                             plain_field_texts, text_mark)
from fleetlens.functions.times import iso_utc_to_timestamp
from fleetlens.sources.dimension import Snapshot

PARSED_COLUMNS = ("type_id", "event_ts", "latency_ms", "tool_calls")

# The row a record becomes when any part of it fails to parse.
SENTINEL_TYPE_ID = -1
SENTINEL_LATENCY = -1
SENTINEL_TOOL_CALLS = -1


MESSAGE_FIELDS = ("type_id", "event_time", "latency_ms", "tool_calls_count")


def _typed(type_id: Column, event_time: Column, latency_ms: Column, tool_calls: Column) -> Column:
    return F.struct(type_id.alias("_type_id"), iso_utc_to_timestamp(event_time).alias("_event_ts"),
                    latency_ms.alias("_latency_ms"), tool_calls.alias("_tool_calls"))


def _from_flat(found: Column) -> Column:
    """The typed fields of what ``flat_fields`` found; null where one is missing."""
    numbers = F.substring(found, TIME_LENGTH + 1, MAX_DIGITS)
    number = lambda text, name: text.try_cast("int").alias(name)
    return F.struct(number(F.substring_index(numbers, "|", 1), "_type_id"),
                    F.substring(found, 1, TIME_LENGTH).try_cast("timestamp").alias("_event_ts"),
                    number(F.substring_index(F.substring_index(numbers, "|", 2), "|", -1), "_latency_ms"),
                    number(F.substring_index(numbers, "|", -1), "_tool_calls"))


def _converted(text: Column) -> Column:
    """The typed fields of any message text, by the full conversion rules."""
    return F.transform(F.array(parse_marked(text)), lambda v: _typed(
        F.when(is_whole(v, text_mark(text)), field_int(v, "type_id", MARKED)), field_string(v, "event_time", MARKED),
        field_int(v, "latency_ms", MARKED), field_int(v, "tool_calls_count", MARKED)))[0]


def parse_events(records: DataFrame, keep: Sequence[str] = ("topic_partition", "record_offset"),
                 with_status: bool = False) -> DataFrame:
    """Turn each record's JSON value into (type_id, event_ts, latency_ms, tool_calls).

    A record parses when the value is a JSON object whose ``type_id``, ``latency_ms``
    and ``tool_calls_count`` convert to 32-bit integers and whose ``event_time`` is a
    valid strict ISO UTC text.  Any failure turns the whole row into the sentinel
    (-1, 1970-01-01T00:00:00Z, -1, -1); nothing raises.  Columns in ``keep`` pass
    through; ``with_status`` adds a boolean ``parsed``.

    Flat messages are read by one match of a pattern, other plain objects in one pass over
    the text; the full conversion rules run only for records that need them.  The typed
    fields sit behind a one-row generator, so filters on them are not rewritten into fresh
    parses of the text.
    """
    keep = list(keep)
    flat = records.select(*keep, F.col("value").alias("_value"), flat_fields(
        F.col("value"), "event_time", "type_id", "latency_ms", "tool_calls_count").alias("_flat"))
    is_flat = F.coalesce(~F.col("_flat").startswith("{"), F.lit(False))
    texts = flat.select(*keep, "_value", "_flat", plain_field_texts(
        F.when(~is_flat, F.col("_value")), *MESSAGE_FIELDS).alias("_type_text", "_time_text", "_latency_text", "_tool_text", "_found_mark"))
    whole = F.col("_found_mark") == text_mark(F.col("_value")).cast("string")
    numbers = [F.col(name).try_cast("int") for name in ("_type_text", "_latency_text", "_tool_text")]
    plain = whole & (numbers[0].cast("string") == F.col("_type_text")) & (
        numbers[1].cast("string") == F.col("_latency_text")) & (numbers[2].cast("string") == F.col("_tool_text"))
    typed = F.when(is_flat, _from_flat(F.col("_flat"))).when(plain, _typed(numbers[0], F.col("_time_text"), *numbers[1:])).otherwise(
        F.transform(F.array("_value"), _converted)[0])
    fields = texts.select(*keep, typed.alias("_typed")).select(*keep, F.inline(F.array("_typed")))
    ok = (F.col("_type_id").isNotNull() & F.col("_event_ts").isNotNull()
          & F.col("_latency_ms").isNotNull() & F.col("_tool_calls").isNotNull())
    out = [
        *keep,
        F.when(ok, F.col("_type_id")).otherwise(F.lit(SENTINEL_TYPE_ID)).alias("type_id"),
        F.when(ok, F.col("_event_ts")).otherwise(F.timestamp_seconds(F.lit(0))).alias("event_ts"),
        F.when(ok, F.col("_latency_ms")).otherwise(F.lit(SENTINEL_LATENCY)).alias("latency_ms"),
        F.when(ok, F.col("_tool_calls")).otherwise(F.lit(SENTINEL_TOOL_CALLS)).alias("tool_calls"),
    ]
    if with_status:
        out.append(ok.alias("parsed"))
    return fields.select(*out)


def is_valid() -> Column:
    """The pre-watermark rule: positive type id and positive latency (tool calls unchecked)."""
    return (F.col("type_id") > 0) & (F.col("latency_ms") > 0)


def valid_events(parsed: DataFrame) -> DataFrame:
    """Parsed events that pass the validity rule; sentinel rows always fail it."""
    return parsed.where(is_valid())


def enrich(events: DataFrame, dimension: Snapshot, how: str = "left") -> DataFrame:
    """Attach ``type_name`` by ``type_id``; ``how='left'`` keeps misses with a null name,
    ``how='inner'`` drops them.  Ids are unique in a snapshot, so no row multiplies."""
    dim = dimension.for_join().select(F.col("id").alias("_dim_id"), "type_name")
    joined = events.join(dim, events["type_id"] == dim["_dim_id"], how)
    return joined.drop("_dim_id")


def known_events(events: DataFrame, dimension: Snapshot) -> DataFrame:
    """Valid events whose type id is in the dimension, with its name."""
    return enrich(events, dimension, "inner")


def unknown_events(events: DataFrame, dimension: Snapshot) -> DataFrame:
    """Valid events whose type id the dimension lacks."""
    dim = dimension.for_join().select(F.col("id").alias("_dim_id"))
    return events.join(dim, events["type_id"] == dim["_dim_id"], "left_anti")


def event_time_texts(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object with a string ``event_time``, with that
    text and the instant it denotes under the strict rule (null when rejected)."""
    variant = records.select("topic_partition", "record_offset",
                             F.explode(F.array(parse_json_text(F.col("value")))).alias("_v"))
    texts = variant.where(is_json_object(F.col("_v")) & is_json_string(F.col("_v"), "event_time"))
    return texts.select(
        "topic_partition", "record_offset",
        field_string(F.col("_v"), "event_time").alias("event_time_text"),
    ).withColumn("event_ts", iso_utc_to_timestamp(F.col("event_time_text")))


def message_fields(records: DataFrame) -> DataFrame:
    """Every top-level field name of the records that are JSON objects, with its JSON type,
    the number of records that have it so, and the broker times of the first and the last.

    A field repeated in one object counts once, by its last value.
    """
    values = records.select("broker_ts", F.explode(F.array(parse_json_text(F.col("value")))).alias("_v"))
    fields = values.where(is_json_object(F.col("_v"))).select(
        "broker_ts", F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("field", "_value"))
    return fields.groupBy("field", json_type(F.col("_value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"))
