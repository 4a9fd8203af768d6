"""Reading the named input tables of a folder, and writing stored tables as versions.

Input tables are Parquet files named ``<folder>/<table>.parquet``.

A stored table lives under a root folder as a series of versions
(``v<millis>-<id>``). A write always goes to a new version and never deletes
anything; when the data is written, a one-row commit record naming the
version is added under ``_commits``. Readers take the newest committed
version, so a rerun replaces what readers see, whole or not at all, and
never duplicates rows. Files are laid out so readers prune:
day partitions, and rows sorted by the lookup key so row-group statistics
skip most of a file for one account.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cardwatch.session import fresh_dir


def table_path(folder: str, name: str) -> str:
    """Path of a named input table in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named input table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for a job that uses it several times.

    What follows reads files that outlive any executor instead of computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(root: str) -> str:
    """Path of a new, unused version folder under a table root."""
    return f"{root.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, folder: str, **fields: object) -> None:
    """Record a finished write: one JSON row in a new file under ``folder``."""
    row = spark.createDataFrame([tuple(fields.values())], list(fields))
    row.coalesce(1).write.mode("errorifexists").json(f"{folder.rstrip('/')}/{uuid.uuid4().hex}")


def committed(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame | None:
    """The commit records under ``folder``, or None when there are none."""
    try:
        return spark.read.schema(schema_ddl).option("recursiveFileLookup", "true").json(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(spark: SparkSession, root: str) -> Row:
    commits = committed(spark, f"{root.rstrip('/')}/_commits", "version string, schema string")
    newest = commits.orderBy(F.desc("version")).first() if commits is not None else None
    if newest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return newest


def latest_version(spark: SparkSession, root: str) -> str:
    """Path of the newest committed version under a table root."""
    return f"{root.rstrip('/')}/{_latest(spark, root).version}"


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a stored table.

    The schema comes from the commit record, so a version without rows, and
    hence without files, is an empty table.
    """
    newest = _latest(spark, root)
    schema = StructType.fromJson(json.loads(newest.schema))
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{newest.version}")


def write_version(df: DataFrame, root: str, sort_cols: Sequence[str],
                  partition_col: str | None = None, presorted: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``root``; return the version path.

    Rows are range-partitioned on (partition column, sort columns) unless
    ``presorted`` says the frame already is, so each task writes a contiguous
    key range, and a hot key is split across tasks by the later sort columns.
    """
    keys = ([partition_col] if partition_col else []) + list(sort_cols)
    out = df if presorted else df.repartitionByRange(*keys)
    writer = out.sortWithinPartitions(*keys).write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    path = new_version(root)
    writer.parquet(path)
    commit(df.sparkSession, f"{root.rstrip('/')}/_commits", version=path.rsplit("/", 1)[1],
           schema=df.schema.json())
    return path


def write_plain_version(df: DataFrame, root: str) -> str:
    """Write ``df`` unsorted as a new version (quarantines and reject lists)."""
    path = new_version(root)
    df.write.mode("errorifexists").parquet(path)
    commit(df.sparkSession, f"{root.rstrip('/')}/_commits", version=path.rsplit("/", 1)[1],
           schema=df.schema.json())
    return path
