"""Rule boundary cases: one user per case, the window [12:00, 12:10) of 2024-01-01."""

import datetime as dt

import pytest

from builders import UTC, landed
from cardwatch.config import RiskConfig
from cardwatch.operators import features, prepare, rules

BASE = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
# (case, offsets in seconds, amounts, latitudes, longitudes, devices, reason, score)
CASES = [
    ("quiet", [0, 60], [20, 30], [0], [0], ["a"], None, None),
    ("under_amount", [0], [7999.99], [0], [0], ["a"], None, None),
    ("at_amount", [0], [8000], [0], [0], ["a"], "high_amount", 38.0),
    ("at_count", [0, 60, 120, 180, 240], [10], [0], [0], ["a"], "high_transaction_velocity",
     20.1875),
    ("end_excluded", [0, 60, 120, 180, 600], [10], [0], [0], ["a"], None, None),
    ("amount_and_count", [0, 60, 120, 180, 240], [1700], [0], [0], ["a"],
     "high_amount_and_velocity", 51.875),
    ("three_devices", [0, 60, 120], [10], [0], [0], ["a", "b", "c"], "device_fanout", 24.1125),
    ("structuring_9000", [0, 60, 120], [3000], [0], [0], ["a"], "structuring_burst", 100.0),
    ("peak_10000", [0, 60, 120], [10000, 10, 10], [0], [0], ["a"], "high_amount", 51.575),
    ("travel_1110", [0, 360], [10], [0, 1], [0], ["a"], "impossible_travel", 99.875),
    ("travel_740", [0, 540], [10], [0, 1], [0], ["a"], None, None),
    ("same_second_far", [0.1, 0.9], [10], [0, 0.1], [0], ["a"], "impossible_travel", 100.0),
    ("same_second_near", [0.1, 0.9], [10], [0, 0.05], [0], ["a"], None, None),
    ("antimeridian", [0, 540], [10], [0], [179.9, -179.9], ["a"], "impossible_travel", 100.0),
    ("structuring_beats_devices", [0, 60, 120], [3000], [0], [0], ["a", "b", "c"],
     "structuring_burst", 100.0),
    ("travel_beats_all", [0, 60, 120], [3000], [0, 0, 1], [0], ["a", "b", "c"],
     "impossible_travel", 100.0),
]


def _pick(values, i):
    return values[i] if len(values) > 1 else values[0]


@pytest.fixture(scope="module")
def alerts(spark):
    rows = []
    for case, offsets, amounts, lats, lons, devs, _, _ in CASES:
        for i, off in enumerate(offsets):
            rows.append({"transaction_id": f"{case}-{i}", "user_id": case,
                         "time": BASE + dt.timedelta(seconds=off),
                         "amount": float(_pick(amounts, i)), "latitude": float(_pick(lats, i)),
                         "longitude": float(_pick(lons, i)),
                         "device_fingerprint": _pick(devs, i)})
    clean = prepare.clean_transactions(landed(spark, rows))
    out = rules.risk_alerts(clean).where(f"window_start = timestamp'{BASE:%Y-%m-%d %H:%M:%S}'")
    return {r.user_id: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_reason_and_score(alerts, case):
    name, *_, reason, score = case
    if reason is None:
        assert name not in alerts
    else:
        assert alerts[name].reason == reason
        assert alerts[name].risk_score == pytest.approx(score, rel=1e-9)


def test_every_event_lies_in_ten_windows(spark):
    rows = [{"transaction_id": "x", "time": BASE + dt.timedelta(seconds=30)}]
    f = features.user_window_features(prepare.clean_transactions(landed(spark, rows)))
    assert f.count() == 10
    starts = sorted(r.window_start for r in f.collect())
    assert starts[0] == dt.datetime(2024, 1, 1, 11, 51) and starts[-1] == dt.datetime(2024, 1, 1, 12, 0)


def test_thresholds_come_from_config(spark):
    rows = [{"transaction_id": "x", "amount": 5000.0}]
    clean = prepare.clean_transactions(landed(spark, rows))
    assert rules.risk_alerts(clean).count() == 0
    lowered = RiskConfig(amount_threshold=5000.0)
    assert {r.reason for r in rules.risk_alerts(clean, lowered).collect()} == {"high_amount"}


def test_config_rejects_non_positive_thresholds():
    with pytest.raises(ValueError):
        RiskConfig(amount_threshold=0)


def test_exact_sums_do_not_depend_on_order(spark):
    # 0.1 + 0.2 + ... in doubles drifts; the exact sum reaches the threshold exactly.
    rows = [{"transaction_id": f"t{i}", "amount": a, "time": BASE + dt.timedelta(seconds=i)}
            for i, a in enumerate([2999.99, 3000.005, 3000.005, 0.0])]
    f = features.user_window_features(prepare.clean_transactions(landed(spark, rows)))
    totals = {r.total_amount for r in f.collect()}
    assert totals == {9000.0}


def test_approximate_devices_close_to_exact(spark):
    rows = [{"transaction_id": f"t{i}", "device_fingerprint": f"d{i % 40}",
             "time": BASE + dt.timedelta(seconds=i)} for i in range(200)]
    clean = prepare.clean_transactions(landed(spark, rows))
    exact = {r.window_start: r.distinct_devices
             for r in features.user_window_features(clean).collect()}
    approx = features.approx_distinct_devices(clean).collect()
    assert {r.window_start for r in approx} == set(exact)
    for r in approx:
        d = exact[r.window_start]
        assert abs(r.distinct_devices_approx - d) <= max(1, 0.15 * d)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_windows_equal_those_of_sparks_window_function(spark, scale):
    from pyspark.sql import functions as F

    from cardwatch.plans import jobs
    from frames import data_dir

    clean = jobs.clean(spark, data_dir(scale))
    expected = (clean.groupBy("user_id", F.window("event_time", "10 minutes", "1 minute"))
                .agg(F.count("*"), F.count_distinct("device_fingerprint"), F.max("amount"),
                     F.max("latitude") - F.min("latitude"), F.max("longitude") - F.min("longitude"),
                     F.unix_seconds(F.max("event_time")) - F.unix_seconds(F.min("event_time"))))
    found = features.user_window_features(clean).drop("window_end", "total_amount")
    assert sorted(map(tuple, found.collect())) == sorted((r[0], r[1].start, *r[2:]) for r in expected.collect())


def test_one_accounts_burst_in_a_single_hour(spark):
    # 3,000 payments of one account on 3 devices within 5 minutes, each of an amount near the largest real ones.
    rows = [{"transaction_id": f"b{i}", "amount": 9.9e13, "device_fingerprint": f"d{i % 3}",
             "time": BASE + dt.timedelta(seconds=i % 300)} for i in range(3000)]
    clean = prepare.clean_transactions(landed(spark, rows))
    found = {r.window_start: r for r in features.user_window_features(clean).collect()}
    full = found[BASE.replace(tzinfo=None)]
    assert (full.transaction_count, full.distinct_devices, full.total_amount) == (3000, 3, 3000 * 9.9e13)
    assert len(found) == 14


def test_approximate_devices_job_within_bounds(spark):
    from pyspark.sql import functions as F

    from cardwatch.plans import jobs
    from frames import data_dir

    folder = data_dir("odd")
    exact = jobs.user_window_features(spark, folder).select("user_id", "window_start",
                                                            "distinct_devices")
    approx = jobs.approx_distinct_devices(spark, folder)
    j = exact.join(approx, ["user_id", "window_start"], "full_outer")
    d, a = F.col("distinct_devices"), F.col("distinct_devices_approx")
    r = j.agg(F.count(F.lit(1)), F.count_if(d.isNull() | a.isNull()),
              F.count_if(F.abs(a - d) > F.greatest(F.lit(1), 0.15 * d)),
              F.count_if((a < 0.5 * d) | (a > 1.5 * d))).first()
    assert r[1] == 0 and r[2] <= 0.01 * r[0] and r[3] == 0


def test_devices_that_return_count_once_for_each_window(spark):
    from pyspark.sql import functions as F

    # Minutes around a full hour; gaps of 5, 6, 7 and more minutes between payments from one device.
    minutes = {"d0": [-12, -7, -1, 0, 6, 13, 25], "d1": [-6, 0, 7, 8], "d2": [1, 1, 30], "d3": [-1]}
    rows = [{"transaction_id": f"{d}-{i}", "device_fingerprint": d, "amount": 1.25 * i, "latitude": float(m),
             "time": BASE + dt.timedelta(minutes=m, seconds=7 * i)}
            for d, found in minutes.items() for i, m in enumerate(found)]
    clean = prepare.clean_transactions(landed(spark, rows))
    expected = (clean.groupBy("user_id", F.window("event_time", "6 minutes", "2 minutes"))
                .agg(F.sum("amount"), F.count("*"), F.count_distinct("device_fingerprint"), F.max("amount"),
                     F.max("latitude") - F.min("latitude")))
    config = RiskConfig(window_minutes=6, slide_minutes=2)
    for devices in features.DEVICE_COUNTS:
        found = features.user_window_features(clean, config, devices).drop("window_end", "lon_spread", "time_span_s")
        assert (sorted(map(tuple, found.collect()))
                == sorted((r[0], r[1].start, *r[2:]) for r in expected.collect()))


@pytest.mark.parametrize("devices", features.DEVICE_COUNTS)
def test_windows_are_never_held_in_memory(spark, capsys, devices):
    clean = prepare.clean_transactions(landed(spark, [{"transaction_id": "x"}]))
    features.user_window_features(clean, RiskConfig(), devices).explain()
    plan = capsys.readouterr().out
    # Steps above the one that lists window starts work on whole windows: they may only pass rows on.
    after_starts = plan[:plan.index("Generate explode(sequence(")]
    assert not any(step in after_starts for step in ("Aggregate", "Sort", "Window", "Exchange"))


def test_window_points_are_sorted_before_their_values_are_unpacked(spark, capsys):
    clean = prepare.clean_transactions(landed(spark, [{"transaction_id": "x"}]))
    features.user_window_features(clean, RiskConfig()).explain()
    lines = capsys.readouterr().out.splitlines()
    by_time = next(i for i, line in enumerate(lines) if "Sort [" in line and "_at#" in line)
    assert "._units AS _units#" in lines[by_time - 1]
