"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: what follows reads files that outlive any executor
    instead of computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys``, gathered over batch borders.

    Yields tables that end where a key ends; each may hold many keys. The
    rows must come sorted by ``keys``, whose columns are integers.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = key_starts(batch, keys)
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if same and len(starts) == 1:
            held.append(batch)
            continue
        first = starts[1] if same else 0
        if first:
            held.append(batch.slice(0, first))
        if held:
            yield pa.Table.from_batches(held).combine_chunks()
        if starts[-1] > first:
            yield pa.Table.from_batches([batch.slice(first, starts[-1] - first)])
        held = [batch.slice(starts[-1])]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def key_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new key begins, 0 first."""
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        values = rows.column(k).to_numpy() if isinstance(rows, pa.Table) \
            else rows.column(k).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
