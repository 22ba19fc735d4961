import statistics
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators.windows import window_metrics
from fleetlens.session import prepare_session

groups = st.lists(
    st.lists(st.tuples(st.integers(1, 200_000), st.integers(-1, 40)), min_size=1, max_size=12),
    min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_window_metrics_match_python(spark, gs):
    prepare_session(spark)
    base = datetime(2026, 3, 14, 23, 59)
    rows = []
    for g, members in enumerate(gs):
        for i, (lat, tc) in enumerate(members):
            # Each group is one type in one minute; minutes straddle midnight.
            rows.append((g + 1, f"t{g}", base + timedelta(minutes=g, milliseconds=i), lat, tc))
    df = spark.createDataFrame(rows, "type_id INT, type_name STRING, event_ts TIMESTAMP, latency_ms INT, tool_calls INT")
    got = {r.type_id: r for r in window_metrics(df).collect()}
    for g, members in enumerate(gs):
        lats = [m[0] for m in members]
        tcs = [m[1] for m in members]
        r = got[g + 1]
        assert r.avg_latency_ms == round(sum(lats) / len(lats), 1)
        assert r.median_tool_calls_count == float(statistics.median(tcs))
        assert r.time == (base + timedelta(minutes=g)).strftime("%H:%M")
