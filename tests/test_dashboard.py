import json
import os

import pandas as pd
import pytest

from fleetlens.plans import dashboard

SHOW = [s.strip() for s in dashboard.DEFAULT_SHOW.split(",")]


def _decode(value):
    try:
        d = json.loads(value)
    except Exception:
        return None
    if not isinstance(d, dict):
        return None
    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    if not (isinstance(d.get("time"), str) and isinstance(d.get("type_name"), str)
            and num(d.get("avg_latency_ms")) and num(d.get("median_tool_calls_count"))):
        return None
    return d["time"], d["type_name"], float(d["avg_latency_ms"]), float(d["median_tool_calls_count"])


def _model(d):
    raw = pd.read_parquet(os.path.join(d, "metric_records.parquet"))
    raw = raw.sort_values(["broker_ts", "topic_partition", "record_offset"], kind="mergesort")
    rows = []
    for r in raw.itertuples():
        dec = _decode(r.value) if r.value is not None else None
        if dec:
            rows.append((len(rows) + 1, r.topic_partition, r.record_offset) + dec)
    return pd.DataFrame(rows, columns=["seq", "topic_partition", "record_offset", "time", "type_name",
                                       "avg_latency_ms", "median_tool_calls_count"])


def _view(m, last_n=30):
    labels = sorted(set(m.time))[-last_n:]
    v = m[m.time.isin(labels)]
    return v[v.type_name.isin(SHOW)]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    d = request.getfixturevalue(request.param)
    return d, _model(d)


def test_replay_numbers_decoded_rows_in_arrival_order(spark, case):
    d, m = case
    got = dashboard.metrics_topic_replay(spark, d).toPandas().sort_values("seq")
    assert list(got.seq) == list(m.seq)
    assert list(zip(got.topic_partition, got.record_offset)) == list(zip(m.topic_partition, m.record_offset))
    assert list(got.type_name) == list(m.type_name)
    raw = pd.read_parquet(os.path.join(d, "metric_records.parquet"))
    assert dashboard.undecodable_count(spark, d) == len(raw) - len(m)


def test_views_and_counts(spark, case):
    d, m = case
    v = _view(m)
    got = dashboard.dashboard_filtered_view(spark, d).toPandas()
    assert sorted(got.seq) == sorted(v.seq)
    counts = dashboard.dashboard_record_counts(spark, d).first()
    assert (counts.total, counts.shown) == (len(m), len(v))
    lw = dashboard.dashboard_last_windows(spark, d).toPandas()
    assert sorted(lw.seq) == sorted(m[m.time.isin(sorted(set(m.time))[-30:])].seq)
    hide = set(dashboard.DEFAULT_HIDE)
    ft = dashboard.dashboard_filter_types(spark, d).toPandas()
    assert sorted(ft.seq) == sorted(m[~m.type_name.isin(hide)].seq)
    chips = dashboard.dashboard_type_chips(spark, d).orderBy("position").toPandas()
    assert list(chips.type_name) == sorted(set(m.type_name))
    recent = dashboard.dashboard_recent_records(spark, d, max_rows=7).toPandas()
    assert sorted(recent.seq) == sorted(m.seq)[-7:]


@pytest.mark.parametrize("field,fn", [("avg_latency_ms", dashboard.dashboard_latency_series),
                                      ("median_tool_calls_count", dashboard.dashboard_tool_calls_series)])
def test_series_grid(spark, case, field, fn):
    d, m = case
    v = _view(m)
    last = v.sort_values("seq").groupby(["time", "type_name"])[field].last().to_dict()
    expected = {(t, n): last.get((t, n)) for t in set(v.time) for n in set(v.type_name)}
    got = {(r.time, r.type_name): r[field] for r in fn(spark, d).collect()}
    assert got == expected


def test_latest_table_and_duplicates(spark, case):
    d, m = case
    v = _view(m)
    last = v.sort_values("seq").groupby("type_name").last()
    got = dashboard.dashboard_latest_table(spark, d).orderBy("position").collect()
    assert [r.type_name for r in got] == sorted(last.index)
    assert [r.seq for r in got] == [int(last.loc[n, "seq"]) for n in sorted(last.index)]
    dup = m.groupby(["time", "type_name"]).agg(copies=("seq", "size"), first_seq=("seq", "min"))
    dup = dup[dup.copies >= 2]
    got = {(r.time, r.type_name): (r.copies, r.first_seq) for r in dashboard.metric_replay_duplicates(spark, d).collect()}
    assert got == {k: (int(a), int(b)) for k, (a, b) in dup.iterrows()}


def test_dedup_latest_is_idempotent_across_batches(spark, small_dir):
    import tempfile
    from pyspark.sql import functions as F
    from fleetlens.sources import tables
    rows = dashboard.metrics_topic_replay(spark, small_dir).select(
        "seq", "time", "type_name", "avg_latency_ms", "median_tool_calls_count")
    part = F.substring("time", 1, 2)
    snap = lambda df: sorted(tuple(r) for r in df.collect())
    one = tempfile.mkdtemp(prefix="fleetlens-dedup-") + "/t"
    whole = snap(tables.upsert_latest(spark, one, rows, ["time", "type_name"], "seq", "h", part).drop("h"))
    again = snap(tables.upsert_latest(spark, one, rows, ["time", "type_name"], "seq", "h", part).drop("h"))
    two = tempfile.mkdtemp(prefix="fleetlens-dedup-") + "/t"
    cut = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    tables.upsert_latest(spark, two, rows.where(F.col("seq") <= cut), ["time", "type_name"], "seq", "h", part)
    split = snap(tables.upsert_latest(spark, two, rows.where(F.col("seq") > cut), ["time", "type_name"], "seq",
                                      "h", part).drop("h"))
    assert whole == again == split
    m = _model(small_dir)
    assert len(whole) == m.groupby(["time", "type_name"]).ngroups
