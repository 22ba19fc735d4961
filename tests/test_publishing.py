import tempfile

from pyspark.sql import functions as F

from fleetlens.plans import lateness, publishing, reports, telemetry
from fleetlens.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replaces_inserts_keeps_and_is_idempotent(spark, small_dir):
    cols = ["window_start", "type_id", "type_name", "time", "avg_latency_ms", "median_tool_calls_count"]
    stream = lateness.telemetry_metrics_replay_strict(spark, small_dir).select(*cols)
    full = telemetry.telemetry_metrics_backfill(spark, small_dir).select(*cols)
    # A made-up stored row whose key no update touches must survive the merge.
    extra = spark.createDataFrame([(__import__("datetime").datetime(2020, 1, 1), 1, "x", "00:00", 1.0, 1.0)],
                                  "window_start TIMESTAMP, type_id INT, type_name STRING, time STRING, "
                                  "avg_latency_ms DOUBLE, median_tool_calls_count DOUBLE")
    path = tempfile.mkdtemp(prefix="fleetlens-merge-") + "/t"
    publishing.write_metrics_table(stream.unionByName(extra), path)
    part = F.to_date("window_start")
    once = _rows(tables.merge_by_key(spark, path, full, publishing.METRIC_KEY, "window_date", part).select(*cols))
    twice = _rows(tables.merge_by_key(spark, path, full, publishing.METRIC_KEY, "window_date", part).select(*cols))
    assert once == twice
    assert once == _rows(full.unionByName(extra))


def test_series_by_window_grid(spark, small_dir):
    full = telemetry.telemetry_metrics_backfill(spark, small_dir).collect()
    starts = sorted({r.window_start for r in full})[-30:]
    kept = [r for r in full if r.window_start in starts]
    ids = {r.type_id for r in kept}
    cell = {(r.window_start, r.type_id): (r.avg_latency_ms, r.median_tool_calls_count) for r in kept}
    expected = {(s, i): cell.get((s, i), (None, None)) for s in starts for i in ids}
    got = {(r.window_start, r.type_id): (r.avg_latency_ms, r.median_tool_calls_count)
           for r in publishing.metrics_series_by_window(spark, small_dir).collect()}
    assert got == expected


def test_latest_window_and_correction_report(spark, small_dir):
    full = telemetry.telemetry_metrics_backfill(spark, small_dir).collect()
    newest = {}
    for r in full:
        if r.type_id not in newest or r.window_start > newest[r.type_id].window_start:
            newest[r.type_id] = r
    got = {r.type_id: r.window_start for r in publishing.latest_window_by_type(spark, small_dir).collect()}
    assert got == {k: v.window_start for k, v in newest.items()}
    stream = {(r.window_start, r.type_id): r for r in lateness.telemetry_metrics_replay_strict(spark, small_dir).collect()}
    assert set(stream) <= {(r.window_start, r.type_id) for r in full}
    report = {(r.window_start, r.type_id): r.status for r in lateness.late_correction_report(spark, small_dir).collect()}
    for r in full:
        k = (r.window_start, r.type_id)
        s = stream.get(k)
        exp = "missing" if s is None else (
            "differs" if (s.avg_latency_ms, s.median_tool_calls_count) != (r.avg_latency_ms, r.median_tool_calls_count)
            else None)
        assert report.get(k) == exp


def test_rejects_partition_the_records(spark, odd_dir):
    rejected = reports.rejected_messages(spark, odd_dir).count()
    known = telemetry.enriched_events(spark, odd_dir).where("type_name IS NOT NULL").count()
    total = spark.read.parquet(odd_dir + "/agent_messages.parquet").count()
    assert rejected + known == total
    counts = reports.reject_rate_per_minute(spark, odd_dir).agg(F.sum("records"), F.sum("accepted")).first()
    assert (counts[0], counts[1]) == (total, known)


def test_merge_reads_the_event_topic_once(spark, small_dir, monkeypatch):
    from fleetlens.plans import inputs
    reads, read = [], inputs.event_records
    monkeypatch.setattr(inputs, "event_records", lambda *args, **kwargs: reads.append(args) or read(*args, **kwargs))
    plan = publishing.metrics_table_merge(spark, small_dir)._jdf.queryExecution().toString()
    assert len(reads) == 1 and "agent_messages" not in plan
