"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from cardwatch.plans import jobs, stored
from cardwatch.plans.reference_sql import reference_sql, reference_sql_names
from frames import assert_same_rows, data_dir, duckdb_rows, spark_rows

FRAGMENTS = {"scored_windows", "incidents"}
STORED = {"account_overview": stored.overview_of_landed}
NAMES = [n for n in reference_sql_names() if n not in FRAGMENTS]
FLAGSHIP = ["clean_transactions", "risk_alerts", "rule_backtest", "ingest_alert_messages",
            "merge_hourly_partials", "throughput_gauge_series"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, name):
    folder = data_dir("odd")
    job = STORED.get(name) or getattr(jobs, name)
    assert_same_rows(spark_rows(job(spark, folder)),
                     duckdb_rows(reference_sql(name), folder))


@pytest.mark.parametrize("name", FLAGSHIP)
def test_smallest_scale(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)),
                     duckdb_rows(reference_sql(name), folder))
