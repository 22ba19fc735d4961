"""Declared schemas of the inputs and outputs (DDL strings)."""

# A record of the event topic as stored: partition, offset, broker time, key, JSON text.
EVENT_RECORD = ("topic_partition INT, record_offset BIGINT, broker_ts TIMESTAMP, "
                "record_key STRING, value STRING")

# A record of the metrics topic as stored; the producer sets no key.
METRIC_RECORD = "topic_partition INT, record_offset BIGINT, broker_ts TIMESTAMP, value STRING"

# The agent-type dimension and its upsert batches.
AGENT_TYPES = "id INT, type_name STRING"
AGENT_TYPE_UPDATES = "batch_no INT, id INT, type_name STRING"

# A parsed event; event_ts is an instant truncated to milliseconds.
PARSED_EVENT = "type_id INT, event_ts TIMESTAMP, latency_ms INT, tool_calls INT"

# One metric row as published, plus the window start and type id it came from.
METRIC_ROW = ("window_start TIMESTAMP, type_id INT, type_name STRING, time STRING, "
              "avg_latency_ms DOUBLE, median_tool_calls_count DOUBLE")

# A decoded record of the metrics topic, with its arrival sequence number.
DECODED_METRIC = ("seq BIGINT, topic_partition INT, record_offset BIGINT, broker_ts TIMESTAMP, "
                  "time STRING, type_name STRING, avg_latency_ms DOUBLE, "
                  "median_tool_calls_count DOUBLE")

# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("broker_ts", "topic_partition", "record_offset")

# The longest agent-type name the dimension accepts, in characters.
MAX_TYPE_NAME_CHARS = 100
