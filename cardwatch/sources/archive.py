"""Parquet archive exports and their audit reads.

An export holds eight columns of the transactions of a time range, newest
first, and is named by that range. Every run writes to a new folder and records
itself when done; of several runs for one range, readers take the last, so a rerun
replaces an export without deleting it. Exports of different ranges overlap and
carry no transaction id, so reads union all files by column name and keep every copy.

Files in one archive folder may disagree on types (a decimal amount beside a
double one) or lack a column. Reading the folder with one forced schema
would misread decimals, so files are grouped by their own schema, each group
is read with it and cast by value, and the groups are unioned by name.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.ids import check_id_param, check_range_param
from cardwatch.operators.hot_keys import join_table
from cardwatch.sources.tables import commit, committed, new_version, staged, write_version

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

#: Where finished export runs are recorded, and how the files of a run are found.
RUNS = "_exports"
RUN_PATH = re.compile(r"/(?P<run>v\d+-[0-9a-f]+)/(?P<name>[^/]+\.parquet)/[^/]+$")
WRITE_ID = re.compile(r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$")


def conform_archive(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the archive columns by name, casting by value; absent columns become null."""
    cols = [F.col(c) for c in (extra or [])]
    for f in ARCHIVE_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _replaced(spark: SparkSession, folder: str, files: list[str]) -> list[str]:
    """``files`` without those of exports that a later run replaced or that no run completed."""
    done = committed(spark, f"{folder.rstrip('/')}/{RUNS}", "name string, run string")
    last = {r.name: r.run for r in done.groupBy("name").agg(F.max("run").alias("run")).collect()} if done else {}
    run_of = {f: RUN_PATH.search(f) for f in files}
    return [f for f, found in run_of.items() if not found or last.get(found["name"]) == found["run"]]


def schema_groups(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """``files`` grouped by schema.

    Spark puts the id of a write into the names of its files, which all have one schema, so
    one footer is read for each write, however many files it left.
    """
    writes: dict[str, list[str]] = {}
    for path in files:
        found = WRITE_ID.search(path)
        writes.setdefault(found[1] if found else path, []).append(path)
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for paths in writes.values():
        schema = spark.read.parquet(paths[0]).schema
        groups.setdefault(schema.json(), (schema, []))[1].extend(paths)
    return list(groups.values())


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every Parquet export in ``folder``, with its file name.

    The driver lists names and reads one footer for each export; rows are read by
    the executors, one scan for each distinct schema.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet")
               .load(folder).select("path"))
    files = _replaced(spark, folder, sorted(r.path for r in listing.collect()))
    parts = []
    for schema, paths in schema_groups(spark, files):
        df = spark.read.schema(schema).parquet(*paths)
        parts.append(conform_archive(df.withColumn("_file", F.col("_metadata.file_path")),
                                     ["_file"]))
    if not parts:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("export_file", T.StringType())] + ARCHIVE_SCHEMA.fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The export name: the Parquet file itself, or the folder Spark wrote for it.
    parts_of_path = F.split(F.col("_file"), "/")
    leaf = F.element_at(parts_of_path, -1)
    parent = F.element_at(parts_of_path, -2)
    name = F.when(parent.endswith(".parquet"), parent).otherwise(leaf)
    return out.select(name.alias("export_file"), *ARCHIVE_COLUMNS)


def user_audit(archive: DataFrame, user_id: str) -> DataFrame:
    """All archived rows of one user, every copy, newest first."""
    check_id_param(user_id, "user_id")
    return (archive.where(F.col("user_id") == F.lit(user_id))
                   .select(*ARCHIVE_COLUMNS)
                   .orderBy(F.col("event_time").desc()))


def consolidate(archive: DataFrame) -> DataFrame:
    """Each payment of overlapping exports once, with the number of ``exports`` that hold it.

    Rows that agree in account, merchant, amount, position and time are copies (NaN
    equals NaN, -0.0 equals 0.0). Of a payment's exports one wins, and all its
    copies stay as they are, since an export lists equal payments as often as they were
    made: the export with most copies, then fewest absent currencies, then the latest.

    ``archive`` has the archive columns, ``export_file`` and ``exported_at``.
    """
    def number(name: str) -> Column:
        return F.when(F.isnan(name), F.lit(float("nan"))).otherwise(F.col(name) + F.lit(0.0)).alias(name)

    copy = F.struct("user_id", "merchant_id", "event_time", *map(number, ("amount", "latitude", "longitude")))
    rows = staged(archive.select("*", copy.alias("_copy")), "archive-copies")
    of_export = rows.groupBy("_copy", "exported_at", "export_file").agg(
        F.count("*").alias("n"), F.count_if(F.col("currency").isNull()).alias("absent"))
    best = F.max(F.struct("n", -F.col("absent"), "exported_at", "export_file"))
    chosen = of_export.groupBy("_copy").agg(best.alias("_best"), F.count("*").alias("exports"))
    return (join_table(rows, chosen, "_copy")
            .where("exported_at <=> _best.exported_at AND export_file <=> _best.export_file")
            .select(*ARCHIVE_COLUMNS, "exports"))


def write_consolidated(archive: DataFrame, root: str) -> str:
    """Consolidate ``archive`` into a new version below ``root``, sorted by account and time for audits.

    Returns the version's folder, which reads like any folder of exports.
    """
    return write_version(consolidate(archive), root, ["user_id", "event_time"])


@dataclass(frozen=True)
class ExportResult:
    path: str
    records: int
    minutes: int


def export_name(start: dt.datetime, end: dt.datetime) -> str:
    """File name of an export covering [start, end), in UTC."""
    fmt = "%Y%m%dT%H%M%SZ"
    return (f"transactions_{start.astimezone(dt.timezone.utc).strftime(fmt)}"
            f"_{end.astimezone(dt.timezone.utc).strftime(fmt)}.parquet")


def recent_for_export(tx: DataFrame, now: dt.datetime, minutes: int) -> DataFrame:
    """The archive columns of rows with event_time >= now - minutes (no upper bound)."""
    check_range_param(minutes, 1, 1440, "minutes")
    if now.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    since = (now - dt.timedelta(minutes=minutes)).astimezone(dt.timezone.utc)
    return tx.where(F.col("event_time") >= F.lit(since).cast("timestamp")).select(*ARCHIVE_COLUMNS)


def export_recent(tx: DataFrame, folder: str, now: dt.datetime, minutes: int = 60) -> ExportResult:
    """Write the last ``minutes`` of transactions, newest first, as one export named by its range.

    An empty range still writes a file with the eight columns. An earlier export
    of the same range stays, but is no longer read with the folder. The row count
    is gathered while writing, through an observation, not by a second scan.
    """
    from pyspark.sql import Observation

    rows = recent_for_export(tx, now, minutes)
    name = export_name(now - dt.timedelta(minutes=minutes), now)
    path = f"{new_version(folder)}/{name}"
    obs = Observation("export")
    # Observed above the sort, so the sort's sampling pass does not count rows too.
    (rows.orderBy(F.col("event_time").desc())
         .observe(obs, F.count(F.lit(1)).alias("records"))
         .write.parquet(path))
    commit(tx.sparkSession, f"{folder.rstrip('/')}/{RUNS}", name=name, run=path.split("/")[-2])
    records = obs.get.get("records", 0) if obs.get else 0
    return ExportResult(path, int(records), minutes)
