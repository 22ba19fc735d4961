"""Values of the reports, against plain Python over the same records."""
import json
import math
import os
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from fleetlens.operators import events as ev
from fleetlens.plans import dashboard, reports, telemetry
from fleetlens.session import prepare_session
from tests import model

MINUTE = timedelta(minutes=1)


class Events:
    """The records of a folder by the row-at-a-time rules."""

    def __init__(self, folder):
        self.folder = folder
        self.raw = model.events_frame(os.path.join(folder, "agent_messages.parquet"))
        self.names = dict(pd.read_parquet(os.path.join(folder, "agent_types.parquet"))[["id", "type_name"]].itertuples(index=False))
        self.valid = [r for r in self.raw.itertuples() if r.type_id > 0 and r.latency_ms > 0]
        self.known = [r for r in self.valid if r.type_id in self.names]

    def by(self, key):
        groups = defaultdict(list)
        for r in self.known:
            groups[key(r)].append(r)
        return groups

    def by_window(self, minutes=1):
        return self.by(lambda r: (model.floor_window(r.event_ts, minutes), r.type_id))

    def by_type(self):
        return self.by(lambda r: r.type_id)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(request, data_root):
    return Events(os.path.join(data_root, request.param))


def _rows(df):
    """Rows as tuples, floats rounded where only the order of a sum may differ."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def _same(df, expected):
    assert _rows(df) == sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected), key=repr)


def _mean(rows):
    return sum(r.latency_ms for r in rows) / len(rows)


def test_window_event_counts(spark, events):
    _same(reports.window_event_counts(spark, events.folder),
          [(*k, len(v), sum(r.tool_calls == 0 for r in v), min(r.latency_ms for r in v), max(r.latency_ms for r in v))
           for k, v in events.by_window().items()])


def test_type_totals_and_slowest_types(spark, events):
    totals = [(k, events.names[k], len(v), len({model.floor_window(r.event_ts, 1) for r in v}), _mean(v),
               float(statistics.median(r.tool_calls for r in v)), max(r.latency_ms for r in v)) for k, v in events.by_type().items()]
    _same(reports.type_totals_summary(spark, events.folder), totals)
    slowest = sorted(totals, key=lambda t: (-t[4], t[0]))[:5]
    _same(reports.slowest_types_top5(spark, events.folder), [(i + 1, t[0], t[1], t[2], t[4]) for i, t in enumerate(slowest)])


def test_busiest_windows(spark, events):
    top = sorted(((len(v), *k) for k, v in events.by_window().items()), key=lambda t: (-t[0], t[1], t[2]))[:10]
    _same(reports.busiest_windows_top10(spark, events.folder), [(i + 1, t[1], t[2], t[0]) for i, t in enumerate(top)])


def test_active_types_and_gaps(spark, events):
    minutes = events.by(lambda r: model.floor_window(r.event_ts, 1))
    _same(reports.active_types_per_minute(spark, events.folder), [(k, len({r.type_id for r in v}), len(v)) for k, v in minutes.items()])
    gaps = []
    for type_id, rows in events.by_type().items():
        seen = {model.floor_window(r.event_ts, 1) for r in rows}
        gaps.append((type_id, min(seen), max(seen), len(seen), (max(seen) - min(seen)) // MINUTE + 1 - len(seen)))
    _same(reports.window_gap_report(spark, events.folder), gaps)


def test_delay_bands(spark, events):
    def band(r):
        delay = (r.broker_ts - r.event_ts).total_seconds()
        return next((name for limit, name in ((3, "0-3s"), (20, "3-20s"), (90, "20-90s")) if 0 <= delay <= limit),
                    "ahead" if delay < 0 else "over_90s")

    totals = events.by_type()
    _same(reports.delay_band_profile(spark, events.folder),
          [(*k, len(v), len(v) / len(totals[k[0]])) for k, v in events.by(lambda r: (r.type_id, band(r))).items()])


def test_unknown_types(spark, events):
    unknown = defaultdict(list)
    for r in events.valid:
        if r.type_id not in events.names:
            unknown[r.type_id].append(r)
    _same(reports.unknown_type_report(spark, events.folder),
          [(k, len(v), min(r.event_ts for r in v), max(r.event_ts for r in v), max(r.broker_ts for r in v)) for k, v in unknown.items()])


def test_approximate_figures_are_exact_for_small_groups(spark, events):
    at = lambda values, share: sorted(values)[max(0, math.ceil(share * len(values)) - 1)]
    _same(reports.approx_window_metrics(spark, events.folder),
          [(*k, k[0].strftime("%H:%M"), round(_mean(v), 1), at([r.tool_calls for r in v], 0.5)) for k, v in events.by_window().items()])
    _same(reports.latency_percentiles_approx(spark, events.folder),
          [(*k, len(v), *(at([r.latency_ms for r in v], p) for p in (0.5, 0.95, 0.99))) for k, v in events.by_window(60).items()])


def test_hourly_metrics_and_local_labels(spark, events):
    row = lambda r: (r.type_id, events.names[r.type_id], r.latency_ms, r.tool_calls)
    hourly = model.metrics([(model.floor_window(r.event_ts, 60), *row(r)) for r in events.known], 60)
    _same(telemetry.metrics_hourly(spark, events.folder), [(*k, *v) for k, v in hourly.items()])
    _same(telemetry.metrics_local_labels(spark, events.folder),
          [(*k, (k[0] + timedelta(hours=5, minutes=30)).strftime("%H:%M"), k[0].strftime("%H:%M")) for k in events.by_window()])


def test_event_times(spark, events):
    expected = []
    for r in events.raw.itertuples():
        try:
            text = json.loads(r.value)["event_time"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(text, str):
            expected.append((r.topic_partition, r.record_offset, text, model.to_time(text)))
    _same(telemetry.event_time_parse(spark, events.folder), expected)


def test_redelivered_messages(spark, events):
    copies = defaultdict(list)
    for r in events.raw.itertuples():
        copies[None if pd.isna(r.record_key) else r.record_key, None if pd.isna(r.value) else r.value].append(r)
    _same(reports.redelivered_messages(spark, events.folder),
          [(*k, len(v), min(r.broker_ts for r in v), max(r.broker_ts for r in v), len({r.topic_partition for r in v}))
           for k, v in copies.items() if len(v) > 1])


def test_recent_baseline(spark, events):
    windows, expected = events.by_window(), []
    for (start, type_id), rows in windows.items():
        before = [r for i in range(1, 31) for r in windows.get((start - i * MINUTE, type_id), [])]
        base = _mean(before) if before else None
        expected.append((start, type_id, len(rows), _mean(rows), len(before), base, _mean(rows) / base if before else None))
    _same(reports.latency_against_recent_baseline(spark, events.folder), expected)


def test_metric_names_not_in_dimension(spark, events):
    names = {r.type_name for r in dashboard.metrics_topic_replay(spark, events.folder).collect()}
    found = {r.type_name for r in dashboard.metric_names_not_in_dimension(spark, events.folder).collect()}
    assert found == names - set(events.names.values())


JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def slow_fields(messages):
    """{(field, type): [records, first, last]} of (broker time, text)."""
    found = {}
    for at, text in messages:
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            continue
        for field, own in value.items() if isinstance(value, dict) else ():
            n, first, last = found.get((field, JSON_TYPES[type(own)]), (0, at, at))
            found[field, JSON_TYPES[type(own)]] = n + 1, min(first, at), max(last, at)
    return found


def test_message_fields(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        rows = reports.message_field_report(spark, folder).collect()
        raw = Events(folder).raw
        assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == slow_fields(zip(raw["broker_ts"], raw["value"]))


def test_message_fields_of_odd_texts(spark):
    prepare_session(spark)
    # Made up for the test: escapes, repeated and nested fields, names that differ by case or a space, cut-off text.
    texts = ['{"a": 1, "A": "x", "a ": null}', '{"\\u0061": 2.5, "n": {"a": true}, "l": [1, "a"]}', '{"a": 1, "a": false}', '{"a": 1} x', '{"a": ', "[]", "7", "", None, "{}",
             '{"": 1e300, "b.c": 123456789012345678901234567890, "$": [], "d": {}}']
    at = datetime(2027, 1, 5)
    rows = [(at + i * MINUTE, text) for i, text in enumerate(texts)]
    found = ev.message_fields(spark.createDataFrame(rows, "broker_ts timestamp, value string")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == slow_fields(rows) and ("a", "boolean") in slow_fields(rows)
