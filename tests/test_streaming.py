import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.plans import inputs, lateness, streams
from fleetlens.sources.topics import stream_records
from fleetlens.streaming import ingest
from fleetlens.streaming.metrics_job import MetricsStreamJob, run_to_end


def _key_rows(df):
    return {(r.window_start, r.type_id): (r.type_name, r.time, r.avg_latency_ms, r.median_tool_calls_count)
            for r in df.collect()}


def _split_by_arrival(src_dir, n_files):
    """Copy the event table into a new folder as n files in arrival order, with rising mtimes."""
    table = pq.read_table(os.path.join(src_dir, "agent_messages.parquet"))
    df = table.to_pandas().sort_values(["broker_ts", "topic_partition", "record_offset"], kind="mergesort")
    folder = tempfile.mkdtemp(prefix="fleetlens-split-")
    chunks = [df.iloc[i * len(df) // n_files:(i + 1) * len(df) // n_files] for i in range(n_files)]
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), p)
        os.utime(p, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(p)
    return folder, paths


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_equals_strict_replay(spark, request, which):
    d = request.getfixturevalue(which)
    assert _key_rows(streams.telemetry_metrics_stream(spark, d)) == _key_rows(
        lateness.telemetry_metrics_replay_strict(spark, d))


def test_stream_over_many_batches_with_restart(spark, small_dir):
    folder, paths = _split_by_arrival(small_dir, 4)
    staged = tempfile.mkdtemp(prefix="fleetlens-staged-")
    for p in paths[:2]:
        shutil.copy2(p, staged)
    dim = inputs.dimension(spark, small_dir)
    out = tempfile.mkdtemp(prefix="fleetlens-stream-")
    job = MetricsStreamJob(spark, dim, out, f"{out}/_checkpoint", 1, 90)
    first = run_to_end(job, stream_records(spark, staged, schemas.EVENT_RECORD, 1)).count()
    for p in paths[2:]:
        shutil.copy2(p, staged)
    # A restart with the same checkpoint resumes after the files already processed.
    table = run_to_end(job, stream_records(spark, staged, schemas.EVENT_RECORD, 1))
    got = table.collect()
    keys = [(r.window_start, r.type_id) for r in got]
    assert len(keys) == len(set(keys)), "a window was emitted twice"
    assert first < len(keys)
    assert _key_rows(table) == _key_rows(lateness.telemetry_metrics_replay_strict(spark, small_dir))
    late_total = job.late_dropped()
    assert late_total == lateness.late_events(spark, small_dir).count()


def test_five_minute_stream_equals_replay(spark, small_dir):
    got = _key_rows(streams.metrics_five_minute_stream(spark, small_dir))
    assert got == _key_rows(lateness.strict_metrics(spark, small_dir, 5, 90))


def test_raw_ingest_restart_keeps_each_record_once(spark, small_dir):
    folder, paths = _split_by_arrival(small_dir, 3)
    staged = tempfile.mkdtemp(prefix="fleetlens-bronze-in-")
    out = tempfile.mkdtemp(prefix="fleetlens-bronze-")
    shutil.copy2(paths[0], staged)
    src = lambda: stream_records(spark, staged, schemas.EVENT_RECORD)
    ingest.wait(ingest.start_raw_ingest(src(), f"{out}/t", f"{out}/c"))
    for p in paths[1:]:
        shutil.copy2(p, staged)
    ingest.wait(ingest.start_raw_ingest(src(), f"{out}/t", f"{out}/c"))
    landed = ingest.read_landed(spark, f"{out}/t", ingest.RAW_COLUMNS).toPandas()
    original = pd.read_parquet(os.path.join(small_dir, "agent_messages.parquet"))
    assert len(landed) == len(original)
    assert not landed.duplicated(["topic_partition", "record_offset"]).any()
    merged = landed.merge(original, on=["topic_partition", "record_offset"], suffixes=("", "_o"))
    assert (merged["value"].fillna("\0") == merged["value_o"].fillna("\0")).all()
    assert (merged["record_key"].fillna("\0") == merged["record_key_o"].fillna("\0")).all()


def test_valid_event_stream_equals_known_events(spark, odd_dir):
    from fleetlens.plans import telemetry
    got = streams.valid_event_stream(spark, odd_dir)
    exp = telemetry.enriched_events(spark, odd_dir).where("type_name IS NOT NULL")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_metrics_tail_equals_replay(spark, odd_dir):
    from fleetlens.plans import dashboard
    got = streams.metrics_topic_tail(spark, odd_dir)
    exp = dashboard.metrics_topic_replay(spark, odd_dir)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_builtin_watermark_variant_keeps_same_batch_records(spark, small_dir):
    """With everything in one micro-batch, Spark's own watermark drops nothing as late and
    emits exactly the windows the final watermark closes."""
    from datetime import timedelta

    from fleetlens.plans import telemetry
    from fleetlens.session import fresh_dir
    from fleetlens.sources.topics import table_path
    from fleetlens.streaming.metrics_job import builtin_watermark_metrics

    dim = inputs.dimension(spark, small_dir)
    src = stream_records(spark, table_path(small_dir, "agent_messages"), schemas.EVENT_RECORD)
    out = fresh_dir(spark, "builtin_metrics")
    q = (builtin_watermark_metrics(src, dim).writeStream.format("parquet").option("path", f"{out}/t")
         .option("checkpointLocation", f"{out}/c").outputMode("append").trigger(availableNow=True).start())
    ingest.wait(q)
    got = _key_rows(spark.read.parquet(f"{out}/t"))
    final = inputs.valid(spark, small_dir).agg({"event_ts": "max"}).first()[0] - timedelta(seconds=90)
    full = telemetry.telemetry_metrics_backfill(spark, small_dir)
    expected = _key_rows(full.where(full.window_start + F.expr("INTERVAL 1 MINUTE") <= final))
    assert got == expected
