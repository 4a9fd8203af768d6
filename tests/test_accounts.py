"""Linked accounts against a plain union-find, and the overview's plan."""

import random
from collections import defaultdict

from cardwatch.operators import accounts, hot_keys, prepare
from cardwatch.operators.components import components
from cardwatch.plans import jobs, stored
from cardwatch.sources.tables import read_table
from frames import data_dir


def expected_groups(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x
    for user, device in pairs:
        parent[root(("u", user))] = root(("d", device))
    members = defaultdict(lambda: (set(), set()))
    for user, device in pairs:
        members[root(("u", user))][0].add(user)
        members[root(("u", user))][1].add(device)
    return sorted((u, min(us), len(us), len(ds)) for us, ds in members.values() for u in us)


def groups_of(spark, pairs):
    payments = spark.createDataFrame(pairs, "user_id string, device_fingerprint string")
    return sorted(map(tuple, accounts.linked_accounts(payments).collect()))


def test_chains_hubs_and_single_accounts(spark):
    rng = random.Random(1)
    chain = [(f"c{k:03d}", f"link{j}") for k in range(300) for j in (k, k + 1)]
    hub = [(f"h{k}", "terminal") for k in range(4000)] + [("h7", "own"), ("lone", "x"), ("LONE", "X"), ("lone", "y")]
    loose = [(f"r{rng.randrange(80)}", f"d{rng.randrange(90)}") for _ in range(90)]
    pairs = chain + hub + loose + loose
    assert groups_of(spark, pairs) == expected_groups(pairs)
    assert groups_of(spark, []) == []


def test_hot_and_ordinary_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 4)
    rows = spark.createDataFrame([("hot", k) for k in range(50)] + [(f"k{k}", k) for k in range(40)], "k string, n int")
    table = spark.createDataFrame([("hot", "a"), ("k3", "b"), ("k4", "c"), ("none", "d")], "k string, v string")
    found = hot_keys.join_table(rows, table, "k")
    assert sorted(map(tuple, found.collect())) == sorted(
        [("hot", k, "a") for k in range(50)] + [("k3", 3, "b"), ("k4", 4, "c")])


def test_given_accounts(spark):
    folder = data_dir("odd")
    both = [prepare.clean_transactions(read_table(spark, folder, f"{t}_transactions")) for t in ("card", "terminal")]
    pairs = [(r.user_id, r.device_fingerprint) for t in both for r in t.collect()]
    assert sorted(map(tuple, jobs.linked_accounts(spark, folder).collect())) == expected_groups(pairs)


def test_overview_shuffles_no_payments(spark, tmp_dir):
    stored.refresh(spark, data_dir("odd"), tmp_dir)
    overview = stored.account_overview(spark, tmp_dir)
    plan = overview._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan
    physical = overview._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k, line in enumerate(physical) if "FileScan" in line and "merchant_id" in line)
    above = [line for line in physical[:scan] if "Exchange" in line or "Aggregate" in line]
    assert "Aggregate" in above[-1]  # what is exchanged has been combined per account before
    totals = overview.groupBy().sum("payments", "alerts").first()
    assert tuple(totals) == (stored.transactions(spark, tmp_dir).count(), stored.alerts(spark, tmp_dir).count())


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    links = chain + [(7, k) for k in range(8, 30)] + [(3, 3), (29, 2)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 100 for k in range(100, 141)} | {k: 2 for k in [2, *range(7, 30)]}
    assert {r.node: r.component for r in rows} == expected
    assert len(rows) == len(expected)
