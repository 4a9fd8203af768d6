"""Plan shape: filters reach the scan, rules stay on the JVM, no cross products."""

from cardwatch.plans import jobs
from frames import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_parquet_scan(spark):
    plan = _plan(jobs.entity_lookup(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,user_13)" in plan


def test_rules_run_without_python(spark):
    for fn in (jobs.risk_alerts, jobs.rule_backtest, jobs.alert_reconciliation,
               jobs.throughput_gauge_series, jobs.parse_alerts):
        plan = _plan(fn(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, fn.__name__


def test_projection_is_pruned(spark):
    plan = _plan(jobs.late_arrivals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp_ms:bigint,ingested_at:timestamp>" in plan


def test_stored_clean_table_prunes_days_and_accounts(spark, tmp_dir):
    from pyspark.sql import functions as F

    from cardwatch.plans.jobs import store_clean_transactions
    from cardwatch.sources.tables import read_latest, read_table

    landed = read_table(spark, data_dir("sf0.001"), "card_transactions")
    store_clean_transactions(landed, f"{tmp_dir}/clean", f"{tmp_dir}/rejects")
    table = read_latest(spark, f"{tmp_dir}/clean")
    one_day = table.where((F.col("event_date") == "2026-03-03") & (F.col("user_id") == "user_13"))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-03" in plan
    assert "EqualTo(user_id,user_13)" in plan
    assert one_day.count() == table.where("event_date = '2026-03-03' AND user_id = 'user_13'").count()


def test_export_bound_reaches_the_scan(spark):
    from cardwatch.operators import prepare
    from cardwatch.sources.tables import read_table

    landed = read_table(spark, data_dir("sf0.001"), "card_transactions")
    plan = _plan(prepare.clean_transactions(prepare.landed_since(landed, 1773014400000)))
    assert "GreaterThanOrEqual(timestamp_ms,1773014400000)" in plan
