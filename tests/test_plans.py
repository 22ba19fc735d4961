from fleetlens.plans import lateness, telemetry


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_dimension_and_uses_no_python(spark, small_dir):
    plan = _plan(telemetry.telemetry_metrics_backfill(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_json_is_parsed_once_per_record(spark, small_dir):
    plan = _plan(telemetry.valid_events(spark, small_dir))
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(telemetry.valid_events(spark, small_dir))
    assert "record_key" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_strict_replay_joins_the_lateness_index_by_broadcast(spark, small_dir):
    plan = _plan(lateness.telemetry_metrics_replay_strict(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
