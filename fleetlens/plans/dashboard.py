"""The dashboard's data jobs over the metrics topic: replay, views, series, tables.

The dashboard's defaults: the last 30 observed time labels, and the show list
below (names trimmed at the commas but otherwise compared exactly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import views
from fleetlens.operators.metrics_topic import decode_metric_records, replay
from fleetlens.plans import inputs
from fleetlens.session import work_root

DEFAULT_LAST_N = 30
DEFAULT_MAX_ROWS = 5000
# The show list the dashboard's views are built with, as typed in its address bar.
DEFAULT_SHOW = "Pull request reviewer, Résumé critic ,inbox triage,Unknown bot"
# The hide list of the type-toggle view: names switched off, compared exactly.
DEFAULT_HIDE = ("Pull request reviewer", "inbox triage", "Résumé critic ")

VIEW_COLUMNS = ("seq", "time", "type_name", "avg_latency_ms", "median_tool_calls_count")


def metrics_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics topic from the start as typed rows with an arrival sequence."""
    return replay(inputs.metric_records(spark, data_dir))


def undecodable_count(spark: SparkSession, data_dir: str) -> int:
    """How many metrics-topic records the replay drops."""
    typed = decode_metric_records(inputs.metric_records(spark, data_dir), with_status=True)
    return typed.where(~F.col("decoded")).count()


def _decoded(spark, data_dir) -> DataFrame:
    return metrics_topic_replay(spark, data_dir).select(*VIEW_COLUMNS)


def _view(spark, data_dir, rows=None) -> DataFrame:
    rows = _decoded(spark, data_dir) if rows is None else rows
    return views.dashboard_view(rows, DEFAULT_LAST_N, views.split_show_list(DEFAULT_SHOW))


def dashboard_recent_records(spark: SparkSession, data_dir: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The bounded in-memory history: the most recent decoded rows by arrival."""
    return views.retain_recent(_decoded(spark, data_dir), max_rows)


def dashboard_type_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct type names seen, before any filter."""
    return views.type_chips(_decoded(spark, data_dir))


def dashboard_last_windows(spark: SparkSession, data_dir: str, last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """Rows whose label is among the last ``last_n`` distinct observed labels."""
    return views.last_labels(_decoded(spark, data_dir), last_n)


def dashboard_filter_types(spark: SparkSession, data_dir: str, hide=DEFAULT_HIDE) -> DataFrame:
    """Rows whose type name is on none of the hidden names."""
    return views.filter_types(_decoded(spark, data_dir), hide=list(hide))


def dashboard_filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 labels, then the show list."""
    return _view(spark, data_dir)


def dashboard_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total decoded rows and rows shown, for the status line."""
    rows = _decoded(spark, data_dir)
    return views.record_counts(rows, _view(spark, data_dir, rows))


def _series(spark, data_dir, field) -> DataFrame:
    work_root(spark)
    # The view holds the last few labels of the shown types only; pinning it lets the
    # pivot and the name check read it without replaying the topic twice.
    view = _view(spark, data_dir).checkpoint(eager=True)
    return views.metric_series(view, field, views.split_show_list(DEFAULT_SHOW))


def dashboard_latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per shown label and type, last arrival winning, gaps null."""
    return _series(spark, data_dir, "avg_latency_ms")


def dashboard_tool_calls_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median tool calls per shown label and type, last arrival winning, gaps null."""
    return _series(spark, data_dir, "median_tool_calls_count")


def dashboard_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest shown row per type by arrival, sorted by name."""
    t = views.latest_by_type(_view(spark, data_dir))
    return t.select("position", "type_name", "seq", "time", "avg_latency_ms", "median_tool_calls_count")


def metric_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-and-type groups published more than once, and whether the copies agree."""
    rows = _decoded(spark, data_dir)
    per = rows.groupBy("time", "type_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("avg_latency_ms").alias("distinct_avg"),
        F.count_distinct("median_tool_calls_count").alias("distinct_median"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return per.where(F.col("copies") >= 2)


def latest_per_label(rows: DataFrame) -> DataFrame:
    """One row per (time, type_name): the values of the greatest seq."""
    cols = ["seq", "avg_latency_ms", "median_tool_calls_count"]
    last = rows.groupBy("time", "type_name").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return last.select("_r.seq", "time", "type_name", "_r.avg_latency_ms", "_r.median_tool_calls_count")


def metric_names_not_in_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded type names matching no dimension name byte for byte."""
    dim = inputs.dimension(spark, data_dir)
    names = dim.for_join().select("type_name")
    foreign = _decoded(spark, data_dir).join(names, "type_name", "left_anti")
    return foreign.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def dashboard_refresh(spark: SparkSession, data_dir: str, max_rows: int | None = None,
                      last_n: int = DEFAULT_LAST_N, show: str | None = DEFAULT_SHOW) -> DataFrame:
    """One refresh of the dashboard, all panels from one snapshot.

    The replayed topic (its ``max_rows`` latest rows, if given) is pinned once, and every panel is derived from it: the type chips (before any
    filter), the status counts, both series and the latest table.  The result is
    one long table with a ``panel`` column.
    """
    work_root(spark)
    rows = _decoded(spark, data_dir)
    retained = (rows if max_rows is None else views.retain_recent(rows, max_rows)).checkpoint(eager=True)
    view = views.dashboard_view(retained, last_n, views.split_show_list(show)).checkpoint(eager=True)
    names = views.split_show_list(show) or [r.type_name for r in
                                            views.type_chips(retained).select("type_name").collect()]

    def panel(df, name, **cols):
        base = {"position": "int", "time": "string", "type_name": "string", "seq": "bigint",
                "avg_latency_ms": "double", "median_tool_calls_count": "double",
                "total": "bigint", "shown": "bigint"}
        out = [F.lit(name).alias("panel")]
        for c, t in base.items():
            out.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
        return df.select(*out)

    chips = panel(views.type_chips(retained), "type_chips")
    counts = panel(views.record_counts(retained, view), "record_counts")
    lat = panel(views.metric_series(view, "avg_latency_ms", names), "latency_series")
    tools = panel(views.metric_series(view, "median_tool_calls_count", names), "tool_calls_series")
    latest = panel(views.latest_by_type(view), "latest_table")
    return chips.unionByName(counts).unionByName(lat).unionByName(tools).unionByName(latest)
