"""Jobs over the event history, against sequential models."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import activity, quantiles, summaries
from fleetlens.operators import dimension as dimops
from fleetlens.plans import history, inputs, lateness, streams, telemetry
from fleetlens.session import fresh_dir, prepare_session
from fleetlens.sources.topics import stream_records
from fleetlens.streaming import ingest
from fleetlens.streaming.aligned import AlignedMetricsJob
from fleetlens.streaming.metrics_job import MetricsStreamJob, run_to_end
from tests import model

START = datetime(2027, 10, 5, 17)
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def known(folder):
    events = model.events_frame(f"{folder}/agent_messages.parquet")
    ids = set(pd.read_parquet(f"{folder}/agent_types.parquet")["id"])
    return events[(events["type_id"] > 0) & (events["latency_ms"] > 0) & events["type_id"].isin(ids)]


def test_exact_percentiles_equal_a_sorted_list(spark, folder, known):
    want = {}
    for type_id, own in known.groupby("type_id"):
        values = sorted(own["latency_ms"])
        want[type_id] = (len(values), *(values[-(-len(values) * p // 100) - 1] for p in (50, 95, 99)))
    found = history.exact_quantiles_wide_values(spark, folder).collect()
    assert {r.type_id: tuple(r)[2:] for r in found} == want and len(found) == len(want)


def test_exact_percentiles_of_any_32_bit_value(spark):
    rng = random.Random(1)
    rows = [(1, rng.randrange(1, 1 << 31)) for _ in range(3000)] + [(2, 5)] * 19 + [(2, 1 << 30)] + [(3, (1 << 31) - 1), (4, 65536), (4, 65535)]
    found = quantiles.exact_percentiles(spark.createDataFrame(rows, "k int, v int"), "k", "v", (50, 95, 99), few_keys=False).collect()
    for r in found:
        values = sorted(v for k, v in rows if k == r.k)
        assert tuple(r)[1:] == (len(values), *(values[-(-len(values) * p // 100) - 1] for p in (50, 95, 99)))
    assert len(found) == 4


def test_summaries_answer_every_width_within_the_error(spark, folder, known):
    found = history.metrics_from_sketches(spark, folder).collect()
    count = 0
    for width in (5, 15, 60):
        groups = known.groupby([known["event_ts"].map(lambda t: model.floor_window(t, width)), "type_id"])
        count += len(groups)
        values = {key: own for key, own in groups}
        for r in (r for r in found if r.window_minutes == width):
            own = values[r.window_start, r.type_id]
            assert r.events == len(own) and math.isclose(r.mean_latency_ms, own["latency_ms"].mean())
            for column, q, value in (("tool_calls", 0.5, r.approx_median_tool_calls), ("latency_ms", 0.95, r.approx_p95_latency_ms)):
                low, high = (own[column] < value).sum() + 1, (own[column] <= value).sum()
                assert low <= high and low - 1 - 0.01 * len(own) <= q * len(own) <= high + 1 + 0.01 * len(own)
    assert len(found) == count


def test_a_summary_stays_small_and_within_the_error(spark):
    events = spark.range(300_000).select(F.lit(1).alias("type_id"), F.lit(START).alias("event_ts"), (F.xxhash64("id") % 1_000_000 + 1_000_000).cast("int").alias("latency_ms"),
                                         (F.col("id") % 1000).cast("int").alias("tool_calls"))
    stored = summaries.minute_summaries(events)
    assert stored.select(F.length("latency")).first()[0] < 60_000
    row = summaries.metrics_from_summaries(stored, [5]).first()
    assert abs(row.approx_median_tool_calls - 500) <= 10
    assert abs(events.where(F.col("latency_ms") <= row.approx_p95_latency_ms).count() / 300_000 - 0.95) < 0.01


def test_events_have_the_name_of_their_own_time(spark, folder):
    names = dict(pd.read_parquet(f"{folder}/agent_types.parquet").itertuples(index=False))
    updates = pd.read_parquet(f"{folder}/agent_type_updates.parquet")
    accepted = {r.batch_no for r in dimops.batch_verdicts(history.read_updates(spark, folder)).collect() if r.accepted}
    steps = [(datetime(2026, 3, 14, 22) + timedelta(minutes=25 * int(b)), dict(zip(own["id"], own["type_name"]))) for b, own in updates.groupby("batch_no") if b in accepted]
    found = history.enriched_events_as_of(spark, folder).collect()
    assert len(found) == telemetry.valid_events(spark, folder).count()
    for r in found:
        now = dict(names)
        for at, new in steps:
            if at <= r.event_ts:
                now |= new
        assert r.type_name == now.get(r.type_id)
    assert len({r.type_name for r in found if r.type_id in steps[0][1]}) > 1


def test_sessions_equal_a_walk_through_the_events(spark, folder, known):
    want = []
    for type_id, own in known.sort_values("event_ts").groupby("type_id"):
        spell = []
        for ts, latency in [*zip(own["event_ts"], own["latency_ms"]), (None, 0)]:
            if spell and (ts is None or ts - spell[-1][0] >= timedelta(minutes=5)):
                want.append((type_id, spell[0][0], spell[-1][0], len(spell), sum(v for _, v in spell) / len(spell)))
                spell = []
            spell.append((ts, latency))
    found = history.agent_type_sessions(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_a_gap_of_exactly_the_limit_parts_sessions(spark):
    prepare_session(spark)
    times = [START, START + 5 * MINUTE, START + 10 * MINUTE - timedelta(milliseconds=1), START + 16 * MINUTE]
    events = spark.createDataFrame([(1, t, 7) for t in times], "type_id int, event_ts timestamp, latency_ms int")
    assert [(r.session_start, r.events) for r in activity.activity_sessions(events).orderBy("session_start").collect()] == [(times[0], 1), (times[1], 2), (times[3], 1)]


def slow_flights(requests):
    """{minute: (peak, its first moment, mean)} of one type's (start, end) in milliseconds, moment by moment."""
    turns = Counter()
    for start, end in requests:
        turns[start] += 1
        turns[end] -= 1
    # Minute starts are moments too, as long as anything runs.
    moments, found, running = sorted(turns), {}, 0
    for at, until in zip(moments, [*moments[1:], moments[-1]]):
        running += turns[at]
        while at < until and running:
            minute = at // 60_000
            stop = min(until, (minute + 1) * 60_000)
            peak, first, time = found.get(minute, (0, 0, 0))
            found[minute] = (*((running, at) if running > peak else (peak, first)), time + running * (stop - at))
            at = stop
    return {minute: (peak, first, time / 60_000) for minute, (peak, first, time) in found.items()}


def millis(ts):
    return (ts - model.EPOCH) // timedelta(milliseconds=1)


def flights(rows):
    return {(r.type_id, millis(r.window_start) // 60_000): (r.peak_in_flight, millis(r.peak_at), r.mean_in_flight) for r in rows}


def test_requests_in_flight_equal_a_walk_through_time(spark, folder, known):
    once = known.drop_duplicates(["record_key", "value"])
    want = {(type_id, minute): row for type_id, own in once.groupby("type_id")
            for minute, row in slow_flights([(millis(t) - v, millis(t)) for t, v in zip(own["event_ts"], own["latency_ms"])]).items()}
    found = history.requests_in_flight(spark, folder).collect()
    assert flights(found) == want and len(found) == len(want)
    assert round(sum(r.mean_in_flight for r in found) * 60_000) == once["latency_ms"].sum()


def test_long_requests_and_turns_on_the_minute(spark):
    prepare_session(spark)
    # End (milliseconds after START) and latency: over many minutes, from minute to minute, a tie, before and after a gap.
    cases = {1: [(600_000, 500_000), (600_000, 60_000), (660_000, 60_000)], 2: [(60_000, 60_000)], 3: [(5, 5), (10, 5), (3_000_000, 1)], 4: [(0, (1 << 31) - 1), (7, 9)]}
    events = spark.createDataFrame([(t, START + timedelta(milliseconds=end), latency) for t, own in cases.items() for end, latency in own],
                                   "type_id int, event_ts timestamp, latency_ms int")
    at = millis(START)
    want = {(t, minute): row for t, own in cases.items() for minute, row in slow_flights([(at + end - latency, at + end) for end, latency in own]).items()}
    assert flights(activity.requests_in_flight(events).collect()) == want
    assert activity.requests_in_flight(events.where("false")).count() == 0


def slow_shifts(windows):
    """(direction, start, detected, end, peak) of one type's windows {start: latencies}."""
    every = [v for own in windows.values() for v in own]
    m = sum(every) / len(every)
    s = math.sqrt(sum((v - m) ** 2 for v in every) / len(every))
    for direction, sign in (("up", 1), ("down", -1)):
        score, run = 0.0, []
        for at in [*sorted(windows), None]:
            if at is not None:
                own = windows[at]
                score = max(0.0, score + sign * (sum(own) / len(own) - m) * math.sqrt(len(own)) / s - 0.5)
            if at is None or score <= 0:
                if run and max(run)[0] > 5:
                    yield direction, run[0][1], next(t for v, t in run if v > 5), run[-1][1], round(max(run)[0], 6)
                run = []
            else:
                run.append((score, at))


def test_shifts_equal_a_sequential_score(spark):
    prepare_session(spark)
    rng = random.Random(4)
    rows = [(t, START + i * MINUTE, int(rng.gauss(900 if t == 1 and 60 <= i < 90 else 500, 80))) for t in (1, 2, 3) for i in range(150) if i % 7 for _ in range(rng.randint(1, 4))]
    rows += [(4, START + i * MINUTE, 300) for i in range(50)]
    events = spark.createDataFrame(rows, "type_id int, window_start timestamp, latency_ms int")
    windows = defaultdict(lambda: defaultdict(list))
    for type_id, at, latency in rows:
        windows[type_id][at].append(latency)
    want = sorted((t, *shift) for t in (1, 2, 3) for shift in slow_shifts(windows[t]))
    found = sorted((*tuple(r)[:5], round(r.peak_score, 6)) for r in activity.change_points(events).collect())
    assert found == want and any(r[:2] == (1, "up") and abs(r[2] - START - 60 * MINUTE) <= 3 * MINUTE for r in found)


def test_shifts_use_the_published_windows(spark, small_dir):
    kept = lateness.kept_events(spark, small_dir)
    published = lateness.telemetry_metrics_replay_strict(spark, small_dir).select("window_start", "type_id")
    assert sorted(map(tuple, kept.select("window_start", "type_id").distinct().collect())) == sorted(map(tuple, published.collect()))


def test_turnover_of_many_keys(spark):
    prepare_session(spark)
    rng = random.Random(5)
    hours = [[f"k{rng.randrange(h * 3000, 20_000 + h * 9000)}" for _ in range(25_000)] for h in range(4)]
    rows = [(START + timedelta(hours=h, minutes=i % 60), key) for h, keys in enumerate(hours) for i, key in enumerate(keys)] + [(START, None), (START + timedelta(hours=9), None)]
    found = summaries.key_turnover(summaries.hourly_keys(spark.createDataFrame(rows, "broker_ts timestamp, record_key string"))).orderBy("hour_start").collect()
    seen = set()
    for r, keys in zip(found, map(set, hours), strict=True):
        want = len(keys), len(keys - seen), len(keys & seen)
        seen |= keys
        assert all(abs(a - b) <= 1 + 0.03 * len(seen) and a >= 0 for a, b in zip(tuple(r)[1:], want))
        assert r.new_keys + r.returning_keys == r.active_keys
    assert found[0].returning_keys == 0


def clean(events):
    return Counter(map(tuple, events.select(*ingest.EVENT_COLUMNS).collect()))


def test_retries_appear_once_also_across_a_restart(spark, small_dir):
    prepare_session(spark)
    records = inputs.event_records(spark, small_dir, to_parse=False)
    first = records.groupBy("record_key", "value").agg(F.min(F.struct("broker_ts", "topic_partition", "record_offset")).alias("at"), F.count("*").alias("n"))
    out = fresh_dir(spark, "once")
    # Made up for the test: every record that was sent again later also lies on both sides of the stop.
    cut = first.where("n > 1").agg(F.percentile_approx(F.unix_micros("at.broker_ts"), 0.5)).first()[0]
    for part in (F.unix_micros("broker_ts") <= cut, F.unix_micros("broker_ts") > cut):
        records.where(part).coalesce(1).write.mode("append").parquet(f"{out}/landed")
        source = stream_records(spark, f"{out}/landed", schemas.EVENT_RECORD)
        ingest.wait(ingest.start_events_without_retries(source, inputs.dimension(spark, small_dir), f"{out}/table", f"{out}/checkpoint"))
    once = clean(telemetry.known_events(spark, small_dir).join(first.select("at.*"), ["topic_partition", "record_offset"], "left_semi"))
    assert clean(ingest.read_landed(spark, f"{out}/table", ingest.EVENT_COLUMNS)) == once
    assert clean(streams.event_stream_without_retries(spark, small_dir)) == once


def test_late_records_correct_stored_windows(spark, small_dir):
    table = streams.metrics_incremental_correction(spark, small_dir).cache()
    backfill = telemetry.telemetry_metrics_backfill(spark, small_dir)
    columns = backfill.columns
    full, strict = set(map(tuple, backfill.collect())), set(map(tuple, lateness.telemetry_metrics_replay_strict(spark, small_dir).select(*columns).collect()))
    rows = set(map(tuple, table.select(*columns).collect()))
    assert rows <= full and set(map(tuple, table.where("late_events = 0").select(*columns).collect())) <= strict
    assert table.agg(F.sum("late_events")).first()[0] == lateness.late_events(spark, small_dir).count() > 0
    assert {r[:2] for r in strict} <= {r[:2] for r in rows}


def landing(spark, data_dir, steps):
    """The topic's records in files, one part after another, each followed by a run of the job."""
    records = inputs.event_records(spark, data_dir, to_parse=False)
    folder = fresh_dir(spark, "landing")
    for part in steps:
        records.where(part).coalesce(1).write.mode("append").parquet(folder)
        yield stream_records(spark, folder, schemas.EVENT_RECORD)


def test_a_replayed_batch_corrects_nothing_twice(spark, small_dir):
    prepare_session(spark)
    out = fresh_dir(spark, "corrected")
    job = MetricsStreamJob(spark, inputs.dimension(spark, small_dir), out, f"{out}/checkpoint", keep_partials=True)
    half = F.col("broker_ts") < F.lit("2026-03-15T00:00:00Z").cast("timestamp")
    for source in landing(spark, small_dir, [half, ~half]):
        run_to_end(job, source)
    before = sorted(map(tuple, job.corrected_metrics().collect()))
    job.process_batch(inputs.event_records(spark, small_dir, to_parse=False).where(~half), 1)
    assert sorted(map(tuple, job.corrected_metrics().collect())) == before
    assert before == sorted(map(tuple, streams.metrics_incremental_correction(spark, small_dir).collect()))


def test_a_slow_partition_loses_nothing(spark, small_dir):
    prepare_session(spark)
    out = fresh_dir(spark, "aligned")
    records = inputs.event_records(spark, small_dir, to_parse=False)
    ends = records.groupBy("topic_partition").agg(F.max("record_offset").alias("last_offset")).checkpoint()
    job = AlignedMetricsJob(spark, inputs.dimension(spark, small_dir), out, f"{out}/checkpoint", partitions=ends)
    part, early = F.col("topic_partition"), F.col("broker_ts") < F.lit("2026-03-14T23:30:00Z").cast("timestamp")
    published = []
    for source in landing(spark, small_dir, [part == 1, (part > 1) & early, (part > 1) & ~early, part == 0]):
        run_to_end(job, source)
        published.append(job.metrics_table().count())
    want = lateness.telemetry_metrics_replay_strict(spark, small_dir)
    assert published[:3] == [0, 0, 0]
    assert sorted(map(tuple, job.metrics_table().select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
