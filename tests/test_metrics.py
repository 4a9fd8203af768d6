"""Request-log metrics and gauge series against brute-force Python."""

import datetime as dt
import math
import random

import pytest

from builders import UTC
from cardwatch.operators import metrics

START = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        ts = START + dt.timedelta(seconds=rng.randrange(0, 3 * 3600), microseconds=rng.choice([0, 5]))
        d = None if i % 37 == 0 else rng.choice([0.001, 0.005, 0.02, 0.3, 0.3, 2.0, 12.0])
        rows.append((f"r{i}", ts, rng.choice(["GET", "POST"]), rng.choice(["/a", "/b"]),
                     rng.choice(["200", "404", "500", "x"]), d))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "request_id string, ts timestamp, method string, "
                                       "path string, status string, duration_s double")


def _brute_p95(durations):
    bounds = metrics.DEFAULT_BOUNDS
    n = len(durations)
    rank = 0.95 * n
    cum = [sum(1 for d in durations if d <= b) for b in bounds]
    idx = next(i for i, c in enumerate(cum) if c >= rank)
    if math.isinf(bounds[idx]):
        return 10.0
    lower = 0.0 if idx == 0 else bounds[idx - 1]
    below = 0 if idx == 0 else cum[idx - 1]
    return lower + (bounds[idx] - lower) * (rank - below) / (cum[idx] - below)


def test_latency_quantile_matches_brute_force(spark, log):
    end = START + dt.timedelta(hours=3)
    got = {(r.ts.replace(tzinfo=UTC), r.path): r.p95_s
           for r in metrics.latency_quantile(_df(spark, log), START, end).collect()}
    expected = {}
    t = START
    while t <= end:
        for path in ("/a", "/b"):
            ds = [d for _, ts, _, p, _, d in log
                  if p == path and d is not None and t - dt.timedelta(minutes=5) < ts <= t]
            if ds:
                expected[(t, path)] = _brute_p95(ds)
        t += dt.timedelta(minutes=1)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_request_rate_matches_brute_force(spark, log):
    end = START + dt.timedelta(hours=3)
    got = {(r.ts.replace(tzinfo=UTC), r.path, r.status): r.rate
           for r in metrics.request_rate(_df(spark, log), START, end).collect()}
    expected = {}
    for _, ts, _, p, s, _ in log:
        t = START + dt.timedelta(minutes=math.ceil((ts - START).total_seconds() / 60))
        expected[(t, p, s)] = expected.get((t, p, s), 0) + 1 / 60
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_histogram_is_cumulative(spark, log):
    rows = metrics.latency_histogram(_df(spark, log)).collect()
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r.method, r.path), []).append((r.le, r.bucket_count, r.duration_count))
    for buckets in by_pair.values():
        buckets.sort()
        counts = [c for _, c, _ in buckets]
        assert counts == sorted(counts) and counts[-1] == buckets[-1][2]
        assert math.isinf(buckets[-1][0])


@pytest.mark.parametrize("hours", [1, 50])
def test_gauge_series_matches_brute_force(spark, hours):
    rng = random.Random(3)
    events = [START + dt.timedelta(seconds=rng.randrange(-4000, 3600 * hours + 3600)) for _ in range(300)]
    stamps = [START + dt.timedelta(seconds=rng.randrange(-7200, 3600 * hours + 3600)) for _ in range(80)]
    tx = spark.createDataFrame([(e,) for e in events], "event_time timestamp")
    hist = spark.createDataFrame([(c,) for c in stamps], "calculated_at timestamp")
    end = START + dt.timedelta(hours=hours)
    got = metrics.throughput_gauge_series(spark, tx, hist, START, end).collect()
    assert len(got) == 360 * hours + 1
    for r in got[::17]:
        t = r.tick.replace(tzinfo=UTC)
        assert r.transactions_total == sum(1 for e in events if e < t)
        assert r.transactions_last_minute == sum(
            1 for e in events if t - dt.timedelta(minutes=1) <= e < t)
        assert r.anomalies_last_hour == sum(1 for c in stamps if t - dt.timedelta(hours=1) <= c < t)


def test_latest_gauge_prefers_larger_value_and_nan(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("g", "i1", t, 1.0), ("g", "i1", t, 5.0), ("g", "i1", t - dt.timedelta(seconds=1), 9.0),
            ("g", "i2", t, float("nan")), ("g", "i2", t, 3.0), ("g", "i3", t, None)]
    df = spark.createDataFrame(rows, "metric string, instance string, ts timestamp, value double")
    got = {r.instance: r.value for r in metrics.latest_gauge(df).collect()}
    assert got["i1"] == 5.0 and math.isnan(got["i2"]) and "i3" not in got
