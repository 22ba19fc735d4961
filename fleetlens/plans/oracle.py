"""SQL (DuckDB dialect) stating what some jobs return, over the input
tables registered as views under their names.  Tests compare the jobs with it."""

PARTITION_LOAD_REPORT = """
SELECT topic_partition, count(*) AS records,
       count(*) FILTER (WHERE record_key IS NULL) AS null_keys,
       count(DISTINCT record_key) AS distinct_keys,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset,
       max(record_offset) - min(record_offset) + 1 - count(*) AS offset_gaps,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM agent_messages GROUP BY topic_partition
"""

REDELIVERED_MESSAGES = """
SELECT record_key, value, count(*) AS copies, min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts, count(DISTINCT topic_partition) AS partitions
FROM agent_messages GROUP BY record_key, value HAVING count(*) >= 2
"""

DIMENSION_NAME_COLLISIONS = """
SELECT lower(trim(type_name)) AS folded_name, list(id ORDER BY id) AS ids,
       list(type_name ORDER BY id) AS names, count(*) AS count
FROM agent_types GROUP BY lower(trim(type_name)) HAVING count(*) >= 2
"""

AGENT_TYPES_SNAPSHOT = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, type_name FROM agent_types
"""

ORACLE_SQL = {
    "partition_load_report": PARTITION_LOAD_REPORT,
    "redelivered_messages": REDELIVERED_MESSAGES,
    "dimension_name_collisions": DIMENSION_NAME_COLLISIONS,
    "agent_types_snapshot": AGENT_TYPES_SNAPSHOT,
}
