"""Serving from stored tables gives the rows that the jobs compute from the landing."""

import pytest

from cardwatch.plans import jobs, stored
from frames import data_dir


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    stored.refresh(spark, data_dir("sf0.001"), root)
    return root


def test_stored_tables_answer_like_the_landing(spark, root):
    folder, now = data_dir("sf0.001"), jobs.REPORT_NOW
    pairs = {
        "summary": (stored.throughput_summary(spark, root, now), jobs.throughput_summary(spark, folder)),
        "lag": (stored.freshness_lag(spark, root, now), jobs.freshness_lag(spark, folder)),
        "account": (stored.entity_lookup(spark, root, "user_13"), jobs.entity_lookup(spark, folder)),
        "alerts": (stored.user_risk_history(spark, root), jobs.user_risk_history(spark, folder)),
        "hours": (stored.merchant_hours(spark, root), jobs.merchant_hourly_rollup(spark, folder)),
    }
    for name, (a, b) in pairs.items():
        found = sorted(map(repr, a.collect()))
        assert found and found == sorted(map(repr, b.select(a.columns).collect())), name


def test_stored_lookup_neither_shuffles_nor_reads_other_accounts(spark, root):
    plan = stored.entity_lookup(spark, root, "user_13")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
    assert "EqualTo(user_id,user_13)" in plan


def test_merchant_hours_ranked_from_the_latest(spark, root):
    top = stored.merchant_stats(spark, root, 2)
    hours = {}
    for r in stored.merchant_hours(spark, root).collect():
        hours.setdefault(r.merchant_id, []).append(r.hour)
    expected = {(m, h, k + 1) for m, all_hours in hours.items()
                for k, h in enumerate(sorted(all_hours, reverse=True)[:2])}
    assert {(r.merchant_id, r.hour, r["rank"]) for r in top.collect()} == expected
