import os
import tempfile

import pandas as pd

from fleetlens import schemas
from fleetlens.operators import dimension as dimops
from fleetlens.plans import dimension


def _model_seed(d):
    cur = dict(pd.read_parquet(os.path.join(d, "agent_types.parquet"))[["id", "type_name"]].itertuples(index=False))
    upd = pd.read_parquet(os.path.join(d, "agent_type_updates.parquet"))
    verdicts = {}
    for b, rows in sorted(upd.groupby("batch_no"), key=lambda x: x[0]):
        names = list(rows.type_name)
        if any(n is None for n in names):
            reason = "null_name"
        elif any(len(n) > 100 for n in names):
            reason = "name_too_long"
        elif rows.id.duplicated().any():
            reason = "repeated_id"
        else:
            reason = None
        ins = ren = 0
        if reason is None:
            for i, n in zip(rows.id, rows.type_name):
                if i not in cur:
                    ins += 1
                elif cur[i] != n:
                    ren += 1
                cur[i] = n
        verdicts[b] = (len(rows), reason is None, reason, ins, ren)
    return cur, verdicts


def test_seed_and_batch_check_match_sequential_model(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        final, verdicts = _model_seed(d)
        got = {r.id: r.type_name for r in dimension.agent_types_seed(spark, d).collect()}
        assert got == final
        checks = {r.batch_no: (r.rows, r.accepted, r.reason, r.inserts, r.renames)
                  for r in dimension.dimension_batch_check(spark, d).collect()}
        assert checks == verdicts


def test_upsert_is_idempotent_and_never_overwrites_its_input(spark, small_dir):
    updates = dimension.read_updates(spark, small_dir)
    root = tempfile.mkdtemp(prefix="fleetlens-dim-")
    first = dimension.seed_dimension(spark, updates, None, f"{root}/v1")
    second = dimension.seed_dimension(spark, updates, f"{root}/v1", f"{root}/v2")
    assert first.snapshot.exceptAll(second.snapshot).count() == 0
    assert second.snapshot.exceptAll(first.snapshot).count() == 0
    assert {r.reason for r in first.rejected.collect()} == {"null_name", "name_too_long", "repeated_id"}
    try:
        dimension.seed_dimension(spark, updates, f"{root}/v2", f"{root}/v2")
        raise AssertionError("overwrote the snapshot being read")
    except ValueError:
        pass


def test_changes_and_snapshot(spark, small_dir):
    before = dict(pd.read_parquet(os.path.join(small_dir, "agent_types.parquet"))[["id", "type_name"]].itertuples(index=False))
    after, _ = _model_seed(small_dir)
    got = {r.id: (r.before_name, r.after_name, r.change) for r in dimension.dimension_changes(spark, small_dir).collect()}
    for i in set(before) | set(after):
        b, a = before.get(i), after.get(i)
        change = "inserted" if b is None else ("renamed" if b != a else "unchanged")
        assert got[i] == (b, a, change)
    snap = dimension.agent_types_snapshot(spark, small_dir).orderBy("position").collect()
    assert [r.id for r in snap] == sorted(before) and [r.position for r in snap] == list(range(1, len(snap) + 1))


def test_snapshot_rejects_repeated_ids(spark):
    import pytest
    from fleetlens.sources.dimension import DimensionError, freeze
    bad = spark.createDataFrame([(1, "a"), (1, "b")], schemas.AGENT_TYPES)
    with pytest.raises(DimensionError):
        freeze(bad)
    with pytest.raises(DimensionError):
        freeze(spark.createDataFrame([(1, None)], schemas.AGENT_TYPES))


def test_name_folding(spark):
    dim = spark.createDataFrame([(1, "Inbox triage"), (2, " inbox TRIAGE\t"), (3, "Résumé"), (4, "résumé"),
                                 (5, "Other")], schemas.AGENT_TYPES)
    got = {r.folded_name: (r.ids, r.names, r["count"]) for r in dimops.name_collisions(dim).collect()}
    assert got == {"inbox triage": ([1, 2], ["Inbox triage", " inbox TRIAGE\t"], 2),
                   "résumé": ([3, 4], ["Résumé", "résumé"], 2)}
