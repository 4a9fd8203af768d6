"""Tables built by micro-batches: few segments a day, batches that run again."""

import datetime as dt
import random

from cardwatch.operators.prepare import keep_latest
from cardwatch.streaming import segments
from cardwatch.streaming.segments import SegmentedTable, settle

DDL = "id long, version long, day date"
DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3)]


def table_at(spark, root):
    return SegmentedTable(spark, root, DDL, "day", ["id"], lambda rows: keep_latest(rows, ["day", "id"], ["version"]))


def test_a_day_keeps_few_segments():
    kept, written = [], 0
    for k in range(1000):
        kept, taken = settle([*kept, (0, str(k))], f"merged-{k}")
        written += bool(taken)
        assert len(kept) <= 4 * (segments.FULL - 1)
    assert written == 1000 // segments.FULL


def test_rows_equal_those_of_a_plain_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(segments, "FULL", 2)
    table, rng, latest = table_at(spark, tmp_dir), random.Random(5), {}
    assert table.read().count() == 0
    for batch in range(6):
        rows = [(rng.randrange(8), batch, rng.choice(DAYS[:1 + batch % 3])) for _ in range(10 if batch != 2 else 0)]
        earlier = {k for k in latest if k[1] == DAYS[0]}
        assert {(r.id, r.day) for r in table.before(batch, [DAYS[0].isoformat()]).collect()} == earlier
        for _ in range(1 + batch % 2):  # every second batch runs again after a restart
            table.append(spark.createDataFrame(rows, DDL), batch)
        latest |= {(i, day): version for i, version, day in rows}
        if batch in (0, 2, 5):
            assert {(r.id, r.day): r.version for r in table.read().collect()} == latest
            assert table.read().count() == len(latest)
