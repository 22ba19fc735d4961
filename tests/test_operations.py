"""Jobs around a running deployment: restarts, restatement after a seed, audits, leftovers."""
import glob
import os
import tempfile
from collections import Counter, defaultdict

from fleetlens import schemas
from fleetlens.operators import lateness as index
from fleetlens.plans import dimension, inputs, lateness, publishing, streams, telemetry
from fleetlens.session import temporary_tables, work_root
from fleetlens.sources import tables


def _by_key(df):
    rows = df.collect()
    keyed = {(r.window_start, r.type_id): r for r in rows}
    assert len(keyed) == len(rows)
    return keyed


def test_restarts_publish_every_window_once_and_in_order(spark, small_dir):
    rows = _by_key(streams.metrics_stream_restart_equivalence(spark, small_dir))
    assert rows.keys() == _by_key(lateness.telemetry_metrics_replay_strict(spark, small_dir)).keys()
    starts = defaultdict(list)
    for (start, _), row in rows.items():
        starts[row.run].append(start)
    runs = sorted(starts)
    assert len(runs) > 2
    assert all(max(starts[a]) < min(starts[b]) for a, b in zip(runs, runs[1:]))


def test_builtin_watermark_differs_only_by_the_late_records_it_keeps(spark, small_dir):
    rows = _by_key(streams.builtin_watermark_stream(spark, small_dir))
    strict = _by_key(lateness.telemetry_metrics_replay_strict(spark, small_dir))
    assert strict.keys() <= rows.keys()
    assert sum(r.kept_late for r in rows.values()) > 0
    for key, row in rows.items():
        if not row.kept_late:
            assert tuple(row)[:-1] == tuple(strict[key][c] for c in streams.METRIC_COLUMNS)
    # A window that the per-record rule never publishes holds late records only.
    late = Counter((r.window_start, r.type_id) for r in lateness.late_events(spark, small_dir).collect())
    assert all(row.kept_late <= late[key] for key, row in rows.items())


def test_restatement_changes_the_stored_table_once(spark, small_dir):
    path = tempfile.mkdtemp(prefix="fleetlens-restated-") + "/metrics"
    changed = _by_key(publishing.metrics_restatement_after_seed(spark, small_dir, path))
    before = _by_key(telemetry.telemetry_metrics_backfill(spark, small_dir))
    names = {r.id: r.type_name for r in dimension.agent_types_seed(spark, small_dir).collect()}
    stored = lambda: _by_key(tables.read_table(spark, path, f"{schemas.METRIC_ROW}, window_date DATE"))
    after = stored()
    assert after.keys() == before.keys() | changed.keys()
    assert all(row.type_name == names[key[1]] for key, row in after.items())
    for key, row in after.items():
        old = before.get(key)
        assert (key in changed) == (old is None or old.type_name != row.type_name)
        if old:
            assert (old.time, old.avg_latency_ms, old.median_tool_calls_count) == (row.time, row.avg_latency_ms, row.median_tool_calls_count)
        if key in changed:
            assert (changed[key].change, changed[key].old_type_name) == (("renamed", old.type_name) if old else ("added", None))
    publishing.metrics_restatement_after_seed(spark, small_dir, path)
    assert stored() == after


def test_audit_of_published_metrics(spark, small_dir):
    published = {(r.time, r.type_name): (r.avg_latency_ms, r.median_tool_calls_count)
                 for r in publishing.metrics_dedup_latest(spark, small_dir).collect()}
    recomputed = defaultdict(list)
    for r in lateness.telemetry_metrics_replay_strict(spark, small_dir).collect():
        recomputed[r.time, r.type_name].append((r.avg_latency_ms, r.median_tool_calls_count))
    expected = {}
    for key in published.keys() | recomputed.keys():
        values, found = published.get(key), recomputed.get(key, [])
        status = "unpublished" if values is None else "unexplained" if not found else "same" if values in found else "differs"
        expected[key] = (status, len(found), *(values or (None, None)))
    rows = publishing.published_metrics_audit(spark, small_dir).collect()
    assert len(rows) == len(expected)
    assert {(r.time, r.type_name): tuple(r)[2:] for r in rows} == expected


def test_backfill_rerun_replaces_the_same_windows(spark, small_dir):
    path = tempfile.mkdtemp(prefix="fleetlens-backfill-") + "/metrics"
    first = _by_key(publishing.telemetry_metrics_backfill_table(spark, small_dir, path))
    assert _by_key(publishing.telemetry_metrics_backfill_table(spark, small_dir, path)) == first


def test_series_cross_the_last_windows_with_the_types_in_them(spark, small_dir):
    full = _by_key(telemetry.telemetry_metrics_backfill(spark, small_dir))
    starts = sorted({start for start, _ in full})[-30:]
    types = {type_id for start, type_id in full if start in starts}
    rows = _by_key(publishing.metrics_series_by_window(spark, small_dir))
    assert rows.keys() == {(start, type_id) for start in starts for type_id in types}
    assert all(row.avg_latency_ms == (full[key].avg_latency_ms if key in full else None) for key, row in rows.items())


def test_micro_batches_leave_no_temporary_tables(spark, small_dir):
    root = work_root(spark).removeprefix("file:")
    left = lambda: set(glob.glob(os.path.join(root, "metrics_batch-*")))
    before = left()
    streams.telemetry_metrics_stream(spark, small_dir)
    assert left() == before
    with temporary_tables(spark, "metrics_batch") as store:
        valid = store(inputs.valid(spark, small_dir))
        assert len(left()) == len(before) + 1
        assert index.build_index(valid, store=store).rows > 0
    assert left() == before
