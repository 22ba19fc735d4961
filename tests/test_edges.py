"""Inputs that differ from the usual: several files, other time zones, no rows, damaged text, lost state."""
import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.json_fields import field_int, is_json_object, parse_json_text
from fleetlens.functions.times import iso_utc_to_timestamp
from fleetlens.plans import dashboard, inputs, lateness, publishing, reports, streams
from fleetlens.sources import tables
from fleetlens.streaming.metrics_job import MetricsStreamJob
from fleetlens.streaming.metrics_tail import MetricsTopicTail


def _folder(source, change):
    """A copy of a data folder in which ``change`` writes the event and metric tables."""
    folder = tempfile.mkdtemp(prefix="fleetlens-edge-")
    for name in ("agent_types", "agent_type_updates"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    for name in ("agent_messages", "metric_records"):
        change(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_table_of_several_files_loses_no_window(spark, small_dir):
    def by_partition(table, path):
        os.mkdir(path)
        part = table["topic_partition"].to_numpy() % 3
        for i in range(3):
            pq.write_table(table.filter(part == i), os.path.join(path, f"part-{i}.parquet"))

    folder = _folder(small_dir, by_partition)
    assert _rows(streams.telemetry_metrics_stream(spark, folder)) == _rows(
        lateness.telemetry_metrics_replay_strict(spark, small_dir).select(
            "window_start", "type_id", "type_name", "time", "avg_latency_ms", "median_tool_calls_count"))


def test_results_do_not_depend_on_the_machine_time_zone(spark, small_dir):
    def both():
        return [df.select(F.sum(F.xxhash64(F.unix_micros("window_start"), "type_id").cast("decimal(38,0)")), F.count("*")).first()
                for df in (lateness.telemetry_metrics_replay_strict(spark, small_dir), streams.telemetry_metrics_stream(spark, small_dir),
                           lateness.unclosed_windows(spark, small_dir))]

    before, want = os.environ.get("TZ"), both()
    try:
        for zone in ("Asia/Kolkata", "America/New_York"):
            os.environ["TZ"] = zone
            time.tzset()
            assert both() == want
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_no_rows_give_empty_tables(spark, small_dir):
    folder = _folder(small_dir, lambda table, path: pq.write_table(table.slice(0, 0), path))
    for job in (publishing.telemetry_metrics_backfill_table, publishing.metrics_table_merge, publishing.metrics_dedup_latest,
                reports.rejected_messages, streams.raw_event_ingest, streams.valid_event_stream, streams.telemetry_metrics_stream):
        assert job(spark, folder).collect() == [], job.__name__


def test_only_one_whole_json_value_parses(spark):
    # Deliberately damaged texts, made up for this test.
    texts = ['{"a": 7}', ' {"a": " 7 "} ', '{"a": 7} rest', '{"a": 7}{"a": 8}', '{"a": 7}, 1], [', '{"a": "\\u00007"}', '{"a": 7', None, ""]
    v = parse_json_text(F.col("value"))
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(F.explode(F.array(v)).alias("v")).select(
        is_json_object(F.col("v")), field_int(F.col("v"), "a")).collect()
    assert [(bool(r[0]), r[1]) for r in rows] == [(True, 7), (True, 7)] + [(False, None)] * 3 + [(True, None)] + [(False, None)] * 3


def test_event_times_end_with_their_zone_and_have_a_year(spark):
    texts = ["2026-03-14T22:00:00.5Z", "2026-03-14T22:00:00.5Z\n", "0000-03-14T22:00:00.5Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_utc_to_timestamp(F.col("t"))).collect()
    assert [r[0] is None for r in rows] == [False, True, True]


def test_compaction_in_batches_equals_one_batch(spark):
    rows = [(i, f"{hour:02d}:{minute:02d}", "x", i) for i, (hour, minute) in enumerate([(7, 0), (7, 1), (12, 0), (7, 1), (7, 2)])]
    df = spark.createDataFrame(rows, "seq long, time string, type_name string, v long")
    path = lambda: tempfile.mkdtemp(prefix="fleetlens-compact-") + "/t"
    upsert = lambda where, part: tables.upsert_latest(spark, where, part, ["time", "type_name"], "seq", "hour", F.substring("time", 1, 2))
    once, twice = path(), path()
    upsert(twice, df.where("seq < 3"))
    assert _rows(upsert(twice, df.where("seq >= 3"))) == _rows(upsert(once, df))


def test_lost_stream_state_is_an_error(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fleetlens-lost-")
    job = MetricsStreamJob(spark, inputs.dimension(spark, small_dir), out, f"{out}/c", 1, 90)
    with pytest.raises(RuntimeError, match="state of batch 4 is missing"):
        job.process_batch(inputs.event_records(spark, small_dir), 5)
    with pytest.raises(RuntimeError, match="progress of batch 4 is missing"):
        MetricsTopicTail(spark, out, f"{out}/c").process_batch(spark.createDataFrame([], "value string"), 5)


def test_refresh_shows_every_record(spark, small_dir):
    total = dashboard.dashboard_refresh(spark, small_dir).where("panel = 'record_counts'").first().total
    assert total == dashboard.metrics_topic_replay(spark, small_dir).count()


def test_late_shares_add_up_to_the_late_events(spark, small_dir):
    rows = lateness.late_share_per_type(spark, small_dir).collect()
    late = lateness.late_events(spark, small_dir).groupBy("type_id").count().collect()
    assert {r.type_id: r.late_events for r in rows if r.late_events} == {r.type_id: r["count"] for r in late}
    everything = next(r for r in lateness.lateness_by_delay_setting(spark, small_dir).collect() if r.max_delay_seconds == 90)
    assert sum(r.known_events for r in rows) == everything.known_events


def test_published_messages_decode_to_the_stream_metrics(spark, small_dir):
    fields = "time string, type_name string, avg_latency_ms double, median_tool_calls_count double"
    sent = streams.metrics_topic_publish(spark, small_dir).select(F.from_json("value", fields).alias("m")).select("m.*")
    assert _rows(sent) == _rows(streams.telemetry_metrics_stream(spark, small_dir).select(*sent.columns))
