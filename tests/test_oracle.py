import math
import os

import duckdb
import pytest

from fleetlens.plans import dimension, oracle, reports

JOBS = {
    "partition_load_report": reports.partition_load_report,
    "redelivered_messages": reports.redelivered_messages,
    "dimension_name_collisions": dimension.dimension_name_collisions,
    "agent_types_snapshot": dimension.agent_types_snapshot,
}


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, tuple):
        return list(v)
    return v


@pytest.mark.parametrize("name", sorted(oracle.ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_oracle_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("agent_messages", "agent_types", "agent_type_updates", "metric_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    cur = con.execute(oracle.ORACLE_SQL[name])
    cols = [c[0] for c in cur.description]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    expected = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=key)
    df = JOBS[name](spark, d)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=key)
    assert got == expected
