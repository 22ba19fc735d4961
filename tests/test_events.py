import os
from datetime import datetime, timedelta

import pytest

from fleetlens.plans import telemetry
from tests import model


def _table(d, name):
    return os.path.join(d, f"{name}.parquet")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_matches_row_model(spark, request, which):
    d = request.getfixturevalue(which)
    expected = model.events_frame(_table(d, "agent_messages"))
    got = telemetry.parse_events(spark, d).toPandas()
    assert len(got) == len(expected)
    exp = {(r.topic_partition, r.record_offset): (r.type_id, r.event_ts, r.latency_ms, r.tool_calls)
           for r in expected.itertuples()}
    bad = []
    for r in got.itertuples():
        e = exp[(r.topic_partition, r.record_offset)]
        g = (r.type_id, r.event_ts.to_pydatetime(), r.latency_ms, r.tool_calls)
        if g != e:
            bad.append((r.topic_partition, r.record_offset, g, e))
    assert not bad, bad[:10]


def test_parse_edge_cases(spark):
    # Made-up payloads covering the coercion and time rules.
    cases = [
        ('{"type_id": "7", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', 7),
        ('{"type_id": " 7 ", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', 7),
        ('{"type_id": 7.9, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', 7),
        ('{"type_id": true, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', 1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 3.15e3, "tool_calls_count": 1}', 7),
        ('{"type_id": "7.9", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": [7], "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": 4294967296, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10}', -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": 7, "event_time": "2027-02-30T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": 1, "type_id": 9, "event_time": "2027-1-5t7:8:3.9z", "latency_ms": 10, "tool_calls_count": -1}', 9),
        ('{"type_id": "\\u00a0+7\\u2003\\u001f", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": " \u2009 12", "tool_calls_count": 1}', 7),
        ('{"type_id": "7\\u200b", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": "\\u00017", "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}', -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1} x', -1),
        ("{'type_id': 7}", -1),
        ('[{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}]', -1),
        ("", -1),
        (None, -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1, "type_id": null}', -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1}, {"a": 1}', -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1, "_mark": 5} \n', 7),
        ("{}", -1),
        ("{'type_id': 7, 'event_time': '2027-10-05T17:48:31.092Z', 'latency_ms': 10, 'tool_calls_count': 1}", -1),
        ('{"type_id": 7, "event_time": "2027-10-05T17:48:31.092Z", "latency_ms": 10, "tool_calls_count": 1, "note": "a\tb"}', -1),
    ]
    from fleetlens.operators.events import parse_events
    from fleetlens.session import prepare_session
    prepare_session(spark)
    rows = [(0, i, datetime(2027, 10, 5), None, v) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "topic_partition INT, record_offset BIGINT, broker_ts TIMESTAMP, record_key STRING, value STRING")
    got = {r.record_offset: r for r in parse_events(df).collect()}
    for i, (_, type_id) in enumerate(cases):
        assert got[i].type_id == type_id, (i, cases[i], got[i])
        if type_id == -1:
            assert (got[i].latency_ms, got[i].tool_calls) == (-1, -1)
            assert got[i].event_ts == datetime(1970, 1, 1)
    assert got[11].event_ts == datetime(2027, 1, 5, 7, 8, 3, 900000)
    assert got[11].tool_calls == -1


def test_ordinary_messages_are_read_in_one_pass(spark):
    from pyspark.sql import functions as F
    from fleetlens.functions.json_fields import plain_field_texts, text_mark
    # Made-up payloads: the first three are plain objects, the others need the full rules.
    texts = ['{"a": 7, "b": "x"}', '{"b": "x", "more": [{"a": 1}], "a": 7}', '{"a": 1, "_mark": 3, "a": 7, "b": "x"}',
             '{"a": 7, "b": "x"} {}', '{"a": 7, "b": "\\u0078"}', '{"a": 7, "a": null, "b": "x"}', '{"a": 7, "b": "x"', "{}", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, text STRING")
    read = df.select("i", text_mark(F.col("text")).cast("string").alias("own"), plain_field_texts(F.col("text"), "a", "b").alias("a", "b", "mark"))
    assert {r.i: (r.a, r.b) for r in read.where("mark = own").collect()} == dict.fromkeys(range(3), ("7", "x"))


def test_flat_messages_are_read_by_one_match(spark):
    from pyspark.sql import functions as F
    from fleetlens.functions.json_fields import flat_fields
    from fleetlens.operators.events import parse_events
    from fleetlens.session import prepare_session
    prepare_session(spark)
    time = '"event_time": "2027-10-05T07:08:03.900Z"'
    found = "2027-10-05T07:08:03.900Z"
    # Made-up payloads: what the match finds, None if it leaves the text to the other rules, and the type id.
    cases = [
        ('{"type_id": 7, %s, "latency_ms": 20, "tool_calls_count": -3}' % time, f"{found}7|20|-3", 7),
        ('{"latency_ms":20,"tags":["a", 1.5, null],"note":"type_id, {","tool_calls_count":0,"type_id":7,%s}' % time, f"{found}7|20|0", 7),
        ('{"type_id": 1, "latency_ms": 20, %s, "tool_calls_count": 3, "type_id": 7}' % time, f"{found}7|20|3", 7),
        ('{"type_id": 7, %s, "latency_ms": 20}' % time, f"{found}7|20|", -1),
        ('{"type_id": 7, "latency_ms": 20, "tool_calls_count": 3}', "7|20|3", -1),
        ('{"type_id": 7, %s, "latency_ms": 20, "tool_calls_count": 3,}' % time, None, -1),
        ('{"type_id": 7, %s, "latency_ms": 20, "tool_calls_count": 3} {}' % time, None, -1),
        ('{"type_id": 7, %s, "latency_ms": 20, "tool_calls_count": 3, "more": [1,]}' % time, None, -1),
        ('{"type_id": 07, %s, "latency_ms": 20, "tool_calls_count": 3}' % time, None, -1),
        ('{"type_id": "7", %s, "latency_ms": 20, "tool_calls_count": 3}' % time, None, 7),
        ('{"type_id": 5, %s, "latency_ms": 20, "tool_calls_count": 3, "type_id": "7"}' % time, None, 7),
        ('{"type_id": 7, %s, "latency_ms": 20, "tool_calls_count": 3, "more": {"type_id": 1}}' % time, None, 7),
    ]
    rows = [(0, i, text) for i, (text, _, _) in enumerate(cases)] + [(0, len(cases), f"{found}7|20|3")]
    df = spark.createDataFrame(rows, "topic_partition INT, record_offset BIGINT, value STRING")
    flat = flat_fields(F.col("value"), "event_time", "type_id", "latency_ms", "tool_calls_count")
    got = {r.record_offset: r.flat for r in df.select("record_offset", flat.alias("flat")).collect()}
    assert got == {i: text if found is None else found for i, (text, found, _) in enumerate(cases)} | {len(cases): None}
    assert {r.record_offset: r.type_id for r in parse_events(df).collect()} == {i: t for i, (_, _, t) in enumerate(cases)} | {len(cases): -1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_backfill_matches_row_model(spark, request, which):
    import pandas as pd
    d = request.getfixturevalue(which)
    ev = model.events_frame(_table(d, "agent_messages"))
    dim = dict(pd.read_parquet(_table(d, "agent_types"))[["id", "type_name"]].itertuples(index=False))
    valid = ev[(ev.type_id > 0) & (ev.latency_ms > 0)]
    rows = [(model.floor_window(r.event_ts, 1), r.type_id, dim[r.type_id], r.latency_ms, r.tool_calls)
            for r in valid.itertuples() if r.type_id in dim]
    expected = model.metrics(rows, 1)
    got = telemetry.telemetry_metrics_backfill(spark, d).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.window_start, r.type_id)]
        assert (r.type_name, r.time, r.avg_latency_ms, r.median_tool_calls_count) == e, (r, e)


def test_windows_of_odd_and_even_counts(spark):
    """Invented windows: a median between two events, one among three, and means that end in a tie."""
    from fleetlens.operators.windows import window_metrics
    from fleetlens.session import prepare_session
    prepare_session(spark)
    at = lambda second: datetime(2027, 10, 5, 17, 48) + timedelta(seconds=second)
    windows = {
        11: ([(730, 9), (641, 0), (812, 4)], 727.7, 4.0),
        12: ([(95, 3), (118, 8)], 106.5, 5.5),
        13: ([(61, 2), (60, 2), (60, 7), (60, 7)], 60.2, 4.5),  # 60.25 is exact, so the tie goes to even
        14: ([(61, 1), (61, 1), (61, 1), (60, 1)], 60.8, 1.0),  # 60.75 likewise
    }
    rows = [(t, f"type {t}", at(i * 19.999), *event) for t, (events, _, _) in windows.items() for i, event in enumerate(events)]
    rows.append((11, "type 11", at(60), 5, 5))
    df = spark.createDataFrame(rows, "type_id INT, type_name STRING, event_ts TIMESTAMP, latency_ms INT, tool_calls INT")
    found = {(r.type_id, r.time): (r.avg_latency_ms, r.median_tool_calls_count) for r in window_metrics(df).collect()}
    assert found == {(t, "17:48"): (mean, median) for t, (_, mean, median) in windows.items()} | {(11, "17:49"): (5.0, 5.0)}


def test_rounding_matches_python(spark):
    import random
    from pyspark.sql import functions as F
    from fleetlens.functions.numbers import round_tenth
    random.seed(7)
    vals = [random.randint(1, 10 ** 7) / random.randint(1, 500) for _ in range(5000)] + [1000.15, 1000.05, 1000.45]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    for r in df.select("x", round_tenth(F.col("x")).alias("r")).collect():
        assert r.r == round(r.x, 1), r
