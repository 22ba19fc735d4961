import json

from pyspark.sql import functions as F

from fleetlens.functions.wire import metric_message_value
from fleetlens.operators import events as ev
from fleetlens.plans import publishing, telemetry
from fleetlens.session import prepare_session


def test_event_publish_round_trip(spark, odd_dir):
    published = publishing.event_publish(spark, odd_dir)
    back = ev.parse_events(published.select("topic_partition", "record_offset", "value"))
    original = telemetry.valid_events(spark, odd_dir)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    for r in published.limit(200).collect():
        d = json.loads(r.value)
        assert list(d) == ["type_id", "event_time", "latency_ms", "tool_calls_count"]
        assert r.key == str(d["type_id"])
        assert json.dumps(d) == r.value


def test_metric_wire_text_matches_python_json(spark, small_dir):
    rows = publishing.metrics_wire_records(spark, small_dir).collect()
    full = {(r.window_start, r.type_id): r for r in telemetry.telemetry_metrics_backfill(spark, small_dir).collect()}
    for r in rows:
        m = full[(r.window_start, r.type_id)]
        expected = json.dumps({"time": m.time, "type_name": m.type_name, "avg_latency_ms": m.avg_latency_ms,
                               "median_tool_calls_count": m.median_tool_calls_count}, ensure_ascii=False)
        assert r.value == expected


def test_metric_wire_escapes(spark):
    prepare_session(spark)
    # Made-up names exercising JSON escapes and non-ASCII text.
    names = ['a"b\\c', "tab\there", "Résumé critic ", "会議メモ要約", "Планировщик"]
    vals = [(n, 1234567.8, 0.5) for n in names] + [("big", 98765432.1, 12.0)]
    df = spark.createDataFrame(vals, "type_name STRING, a DOUBLE, m DOUBLE")
    got = df.select("type_name", "a", "m", metric_message_value(F.lit("23:05"), F.col("type_name"), F.col("a"),
                                                                F.col("m")).alias("v")).collect()
    for r in got:
        assert r.v == json.dumps({"time": "23:05", "type_name": r.type_name, "avg_latency_ms": r.a,
                                  "median_tool_calls_count": r.m}, ensure_ascii=False)
