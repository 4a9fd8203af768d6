"""Loading landed payments day by day into a stored table.

A load takes the rows that landed on one UTC day and merges them into the table by
payment key; the copy that landed last stays. Only the event days it touches are
written anew, with their hourly merchant totals, below a folder of its own. A
commit record then says which folder holds these days from now on, how many rows
they have and what they add up to, so readers open each day once, totals of the whole
table need no scan, and a load that stops halfway leaves no trace in the table.

The records have one entry for each load and event day, few enough for the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.money import MONEY_SCALE, money_parts
from cardwatch.functions.timecols import event_time_from_ms, utc_date
from cardwatch.operators import prepare, rollups
from cardwatch.sources.tables import commit, committed

REPORT = ("load_date date, landed_rows bigint, rejected_rows bigint, inserted_rows bigint, replaced_rows bigint, "
          "event_dates bigint, table_rows bigint, table_amount double")
HOURS = (StructType().add("merchant_id", "string").add("hour", "timestamp").add("total_amount", "double")
         .add("transaction_count", "long").add("event_date", "date"))
RECORD = "number long, load_date string, load string, days string, report string, schema string"


@dataclass(frozen=True)
class Day:
    """Where an event day of the table is stored, and what it holds."""
    folder: str
    rows: int
    units: int  # of exact money, see functions.money
    rest: float


class LoadedTable:
    """The payments table below ``root``, its merchant totals and the loads that made them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _records(self) -> list[Row]:
        records = committed(self.spark, f"{self.root}/_commits", RECORD)
        return records.orderBy("number").collect() if records is not None else []

    @staticmethod
    def _days(records: list[Row]) -> dict[str, Day]:
        """Every event day as the last load that touched it left it."""
        return {day: Day(r.load, *kept) for r in records for day, kept in json.loads(r.days).items()}

    def _read(self, kind: str, days: dict[str, Day], schema: StructType) -> DataFrame:
        base = f"{self.root}/{kind}"
        paths = [f"{base}/load={d.folder}/event_date={day}" for day, d in sorted(days.items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        return rows.select(schema.names)

    def transactions(self) -> DataFrame:
        """The clean payments of all loads."""
        records = self._records()
        if not records:
            raise FileNotFoundError(f"nothing has been loaded into {self.root}")
        return self._read("transactions", self._days(records), _schema(records)).select(*prepare.CLEAN_COLUMNS)

    def merchant_hours(self) -> DataFrame:
        """The hourly merchant totals of the table."""
        return (self._read("merchant_hours", self._days(self._records()), HOURS)
                .select(*rollups.ROLLUP_COLUMNS))

    def report(self) -> DataFrame:
        """What the first load of every landing day changed."""
        first: dict[str, str] = {}
        for r in self._records():
            first.setdefault(r.load_date, r.report)
        rows = [(dt.date.fromisoformat(day), *json.loads(report)) for day, report in sorted(first.items())]
        return self.spark.createDataFrame(rows, REPORT)

    def load_new(self, landed: DataFrame) -> None:
        """Load every landing day that no complete load has covered yet, oldest first."""
        done = {r.load_date for r in self._records()}
        days = landed.select(utc_date("ingested_at").alias("day")).where("day is not null").distinct().collect()
        for day in sorted(r.day for r in days):
            if day.isoformat() not in done:
                self.load(landed, day)

    def load(self, landed: DataFrame, day: dt.date) -> None:
        """Merge the rows that landed on ``day``; doing it again changes nothing in the table."""
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        rows = landed.where((F.col("ingested_at") >= F.lit(start))
                            & (F.col("ingested_at") < F.lit(start + dt.timedelta(days=1))))
        accepted, rejects = prepare.check_rows(rows)
        accepted = accepted.select(*prepare.CLEAN_COLUMNS, *prepare.LANDED_ORDER)
        event_day = F.when(prepare.reject_reason().isNull(), utc_date(event_time_from_ms("timestamp_ms")))
        tally = {r.day: r["count"] for r in rows.groupBy(event_day.alias("day")).count().collect()}
        rejected = tally.pop(None, 0)
        touched = {d.isoformat() for d in tally}
        records = self._records()
        before = self._days(records)
        folder = f"{day.isoformat()}-{uuid.uuid4().hex}"

        schema = accepted.schema
        stored = self._read("transactions", {d: k for d, k in before.items() if d in touched}, schema)
        _write(_merge(stored, accepted), f"{self.root}/transactions/load={folder}")
        if rejected:
            rejects.write.parquet(f"{self.root}/rejects/load={folder}")

        written = self._read("transactions", {d: Day(folder, 0, 0, 0.0) for d in touched},
                             StructType(list(schema.fields)).add("change", "string"))
        _write(rollups.merchant_hourly(written).withColumn("event_date", utc_date("hour")),
               f"{self.root}/merchant_hours/load={folder}")
        sums = written.groupBy("event_date").agg(
            F.count("*").alias("rows"), *money_parts("amount"), F.count_if(F.col("change") == "inserted").alias("new"),
            F.count_if(F.col("change") == "replaced").alias("replaced")).collect()
        days = {r.event_date.isoformat(): [r.rows, int(r._units or 0), r._rest or 0.0] for r in sums}
        after = before | {d: Day(folder, *kept) for d, kept in days.items()}
        amount = sum(d.units for d in after.values()) / MONEY_SCALE + sum(d.rest for d in after.values())
        report = [sum(tally.values()) + rejected, rejected, sum(r.new for r in sums), sum(r.replaced for r in sums), len(touched),
                  sum(d.rows for d in after.values()), amount]
        commit(self.spark, f"{self.root}/_commits", number=len(records), load_date=day.isoformat(), load=folder,
               days=json.dumps(days), report=json.dumps(report), schema=schema.json())


def _schema(records: list[Row]) -> StructType:
    return StructType.fromJson(json.loads(records[-1].schema))


def _merge(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The last landed copy of every key, and whether the load ``inserted``, ``replaced`` or left it.

    One shuffle by day and key serves the merge and the write.
    """
    key = ["event_date", *prepare.CLEAN_KEY]
    both = (stored.withColumn("_new", F.lit(False)).unionByName(accepted.withColumn("_new", F.lit(True)))
            .repartitionByRange(*key))
    copies = Window.partitionBy(*key)
    change = (F.when(F.min("_new").over(copies), "inserted").when(F.max("_new").over(copies), "replaced")
              .otherwise("left"))
    order = [F.col(c).desc_nulls_last() for c in prepare.LANDED_ORDER]
    return (both.withColumn("change", change).withColumn("_rank", F.row_number().over(copies.orderBy(*order)))
            .where("_rank = 1").drop("_rank", "_new").sortWithinPartitions(*key))


def _write(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("event_date").parquet(path)
