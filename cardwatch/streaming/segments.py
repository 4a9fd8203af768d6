"""Tables that micro-batches append to and that readers open with few files.

Every batch adds a segment: a folder with its rows by day. When a day has ``FULL``
segments of one level, the batch merges them into one of the next level. A day thus
keeps few segments however long the stream runs, and a row is written again only
once a level. A manifest, written last, names the segments of every day. The next
batch starts from that manifest and opens only the days it touches, so the folders
of earlier batches are never listed.

A batch that runs again after a restart writes another segment and another manifest.
Each manifest of a batch names all rows once, so readers take any of them, and nothing
is deleted. One stream with one checkpoint writes to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import commit, committed

FULL = 8

#: A segment's level and name.
Segment = tuple[int, str]


def settle(segments: list[Segment], merged: str) -> tuple[list[Segment], list[str]]:
    """A day's segments with all full levels replaced by ``merged``, and the names of those that go into it."""
    taken: list[str] = []
    level = 0
    while sum(at == level for at, _ in segments) + bool(taken) >= FULL:
        taken += [name for at, name in segments if at == level]
        segments = [s for s in segments if s[0] != level]
        level += 1
    return ([*segments, (level, merged)] if taken else segments), taken


@dataclass(frozen=True)
class SegmentedTable:
    """The table below ``root`` with the columns of ``schema`` (DDL).

    ``day`` names a date column without nulls, ``key`` the columns to sort by.
    ``merge`` turns the rows of several segments into those that count.
    """
    spark: SparkSession
    root: str
    schema: str
    day: str
    key: list[str]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; batches are numbered from 0 without gaps."""
        days = self._manifest(batch_id - 1)
        if days is None:
            if batch_id:
                raise FileNotFoundError(f"batch {batch_id - 1} has left no manifest in {self.root}")
            days = {}
        new, merged = uuid.uuid4().hex, uuid.uuid4().hex
        self._write(rows, new)
        full = {}
        for (day,) in self._files([f"segment={new}"]).select(self.day).distinct().collect():
            name = day.isoformat()
            days[name], taken = settle([*days.get(name, []), (0, new)], merged)
            if taken:
                full[name] = taken
        if full:
            self._write(self.merge(self._segments(full).repartitionByRange(self.day, *self.key)), merged)
        commit(self.spark, self._manifests(batch_id), days=json.dumps(days))

    def before(self, batch_id: int, days: Iterable[str]) -> DataFrame:
        """The rows of some days (ISO dates) as earlier batches left them."""
        known = self._manifest(batch_id - 1) or {}
        return self.merge(self._segments({d: [name for _, name in known[d]] for d in days if d in known}))

    def read(self) -> DataFrame:
        """All rows up to the last complete batch."""
        days = self._manifest(self._last_batch()) or {}
        return self.merge(self._segments({d: [name for _, name in kept] for d, kept in days.items()}))

    def _last_batch(self) -> int:
        """The number of the last complete batch, or -1, found by doubling and halving."""
        beyond = 1
        while self._manifest(beyond - 1) is not None:
            beyond *= 2
        last, beyond = beyond // 2 - 1, beyond - 1
        while beyond - last > 1:
            middle = (last + beyond) // 2
            last, beyond = (last, middle) if self._manifest(middle) is None else (middle, beyond)
        return last

    def _manifests(self, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/manifests/batch={batch_id}"

    def _manifest(self, batch_id: int) -> dict[str, list[Segment]] | None:
        """The segments of every day after a batch; None if it is not complete."""
        written = committed(self.spark, self._manifests(batch_id), "days string") if batch_id >= 0 else None
        row = written.first() if written is not None else None
        return row and {day: [(at, name) for at, name in kept] for day, kept in json.loads(row.days).items()}

    def _write(self, rows: DataFrame, segment: str) -> None:
        (rows.sortWithinPartitions(self.day, *self.key).write.partitionBy(self.day)
         .parquet(f"{self.root.rstrip('/')}/segments/segment={segment}"))

    def _segments(self, days: dict[str, list[str]]) -> DataFrame:
        return self._files([f"segment={name}/{self.day}={day}" for day, names in sorted(days.items()) for name in names])

    def _files(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        base = f"{self.root.rstrip('/')}/segments"
        return (self.spark.read.schema(f"{self.schema}, segment string").option("basePath", base)
                .parquet(*[f"{base}/{f}" for f in folders]).drop("segment"))
