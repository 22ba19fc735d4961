"""fleetlens: Spark jobs for AI-agent telemetry.

Raw request events arrive on a message topic as JSON.  The jobs here parse and
validate them, attach agent-type names from a small dimension table, and compute
per-type, per-window mean latency and exact median tool calls, both as batch
backfills and as checkpointed Structured Streaming jobs.  Further jobs replay the
metrics topic for dashboards, audit the dimension's upsert batches and report on
lateness, rejects and topic health.

Layout:
  functions/  column expressions (JSON coercion, time rules, rounding, wire text)
  sources/    readers and writers for topics, the dimension and metric tables
  operators/  DataFrame -> DataFrame building blocks
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  the long-running streaming jobs
"""

from fleetlens.session import prepare_session, work_root

__all__ = ["prepare_session", "work_root"]
