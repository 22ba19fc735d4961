"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.events import parse_events, valid_events
from fleetlens.session import prepare_session
from fleetlens.sources.dimension import Snapshot, load_snapshot
from fleetlens.sources.topics import read_event_records, read_metric_records, spread, table_path

EVENTS_TABLE = "agent_messages"
METRICS_TABLE = "metric_records"
DIMENSION_TABLE = "agent_types"
UPDATES_TABLE = "agent_type_updates"


def event_records(spark: SparkSession, data_dir: str, to_parse: bool = True) -> DataFrame:
    """The event topic's records, over all cores if their text is to be parsed."""
    prepare_session(spark)
    records = read_event_records(spark, table_path(data_dir, EVENTS_TABLE))
    return spread(records) if to_parse else records


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_metric_records(spark, table_path(data_dir, METRICS_TABLE))


def dimension(spark: SparkSession, data_dir: str) -> Snapshot:
    prepare_session(spark)
    return load_snapshot(spark, table_path(data_dir, DIMENSION_TABLE))


def valid(spark: SparkSession, data_dir: str, keep=("topic_partition", "record_offset", "broker_ts")) -> DataFrame:
    """Valid parsed events with their record coordinates and broker time."""
    return valid_events(parse_events(event_records(spark, data_dir), keep=keep))
