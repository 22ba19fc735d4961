import os
from datetime import timedelta

import pandas as pd
import pytest

from fleetlens.plans import lateness
from tests import model


def _table(d, name):
    return os.path.join(d, f"{name}.parquet")


def _model_frames(d, delay=90):
    ev = model.events_frame(_table(d, "agent_messages"))
    dim = dict(pd.read_parquet(_table(d, "agent_types"))[["id", "type_name"]].itertuples(index=False))
    valid = ev[(ev.type_id > 0) & (ev.latency_ms > 0)]
    marked = model.with_watermark(valid, delay)
    return marked, dim


def _late_rows(marked, dim, minutes=1):
    out = {}
    for r in marked.itertuples():
        if r.type_id not in dim or r.watermark is None:
            continue
        ws = model.floor_window(r.event_ts, minutes)
        if ws + timedelta(minutes=minutes) <= r.watermark:
            out[(r.topic_partition, r.record_offset)] = (r.type_id, r.event_ts, ws, r.watermark)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_events_match_running_max(spark, request, which):
    d = request.getfixturevalue(which)
    marked, dim = _model_frames(d)
    expected = _late_rows(marked, dim)
    got = {(r.topic_partition, r.record_offset): (r.type_id, r.event_ts, r.window_start, r.watermark)
           for r in lateness.late_events(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_strict_replay_matches_model(spark, request, which):
    d = request.getfixturevalue(which)
    marked, dim = _model_frames(d)
    late = _late_rows(marked, dim)
    final = marked.event_ts.max() - timedelta(seconds=90)
    rows = [(model.floor_window(r.event_ts, 1), r.type_id, dim[r.type_id], r.latency_ms, r.tool_calls)
            for r in marked.itertuples()
            if r.type_id in dim and (r.topic_partition, r.record_offset) not in late]
    expected = {k: v for k, v in model.metrics(rows, 1).items() if k[0] + timedelta(minutes=1) <= final}
    got = {(r.window_start, r.type_id): (r.type_name, r.time, r.avg_latency_ms, r.median_tool_calls_count)
           for r in lateness.telemetry_metrics_replay_strict(spark, d).collect()}
    assert got == expected


def test_delay_sweep_agrees_with_exact_watermark(spark, small_dir):
    sweep = {r.max_delay_seconds: r for r in lateness.lateness_by_delay_setting(spark, small_dir).collect()}
    for delay in (30, 90, 300):
        marked, dim = _model_frames(small_dir, delay)
        assert sweep[delay].late_events == len(_late_rows(marked, dim))
        assert sweep[delay].known_events == sum(1 for t in marked.type_id if t in dim)


def test_watermark_trace_never_decreases(spark, small_dir):
    rows = lateness.watermark_trace(spark, small_dir).orderBy("broker_minute").collect()
    marks = [r.watermark for r in rows if r.watermark is not None]
    assert marks == sorted(marks)
    assert sum(r.records for r in rows) == len(pd.read_parquet(_table(small_dir, "agent_messages")))


def test_late_drops_and_unclosed_windows_match_model(spark, odd_dir):
    marked, dim = _model_frames(odd_dir)
    late = _late_rows(marked, dim)
    per = {}
    for r in marked.itertuples():
        if r.type_id not in dim:
            continue
        ws = model.floor_window(r.event_ts, 1)
        e = per.setdefault((ws, r.type_id), [0, 0, None])
        if (r.topic_partition, r.record_offset) in late:
            e[0] += 1
            gap = int((r.watermark - (ws + timedelta(minutes=1))) / timedelta(milliseconds=1))
            e[2] = gap if e[2] is None else max(e[2], gap)
        else:
            e[1] += 1
    expected = {k: tuple(v) for k, v in per.items() if v[0] > 0}
    got = {(r.window_start, r.type_id): (r.late_events, r.kept_events, r.max_watermark_gap)
           for r in lateness.late_drops_per_window(spark, odd_dir).collect()}
    assert got == expected
    final = marked.event_ts.max() - timedelta(seconds=90)
    pending = {}
    for r in marked.itertuples():
        ws = model.floor_window(r.event_ts, 1)
        if r.type_id in dim and ws + timedelta(minutes=1) > final:
            pending[(ws, r.type_id)] = pending.get((ws, r.type_id), 0) + 1
    got = {(r.window_start, r.type_id): r.pending_events for r in lateness.unclosed_windows(spark, odd_dir).collect()}
    assert got == pending


def test_reports_do_not_parse_the_stored_events_again(spark, small_dir):
    from fleetlens.plans import lateness, streams
    for job in (lateness.late_correction_report, lateness.late_events, lateness.late_drops_per_window, streams.builtin_watermark_stream):
        plan = job(spark, small_dir)._jdf.queryExecution().toString()
        assert "agent_messages" not in plan and "json_tuple" not in plan and "parse_json" not in plan, job.__name__
