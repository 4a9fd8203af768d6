"""Dealing documents out to shards of nearly equal size.

Karmarkar-Karp differencing for indivisible groups: documents with equal
texts stay together. Starting from one partial partition per item, the two
with the largest spread between their fullest and emptiest shard are combined
in opposite order, so that one's large shards meet the other's small ones,
until a single partition remains.

Texts are first dealt by hash into parcels, at most ``PARCELS`` of them at any
data size; a small corpus has about one text per parcel. Only the parcels'
byte totals reach the driver, and the answer goes back as a table of at most
as many rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

PARCELS = 50_000
ROW_BYTES = 8


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by differencing; ties go by position."""
    if not sizes:
        return []
    empty = [None] * (shards - 1)
    heap = [(-size, k, [size] + [0] * (shards - 1), [k, *empty]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, loads, members = heapq.heappop(heap)
        _, _, other_loads, other_members = heapq.heappop(heap)
        joined = [(a + b, m if n is None else n if m is None else (m, n))
                  for a, b, m, n in zip(loads, reversed(other_loads), members, reversed(other_members))]
        joined.sort(key=lambda x: -x[0])
        loads = [x[0] for x in joined]
        heapq.heappush(heap, (loads[-1] - loads[0], k, loads, [x[1] for x in joined]))
    shard_of = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3]):
        todo = [] if tree is None else [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo.extend(node)
            else:
                shard_of[node] = shard
    return shard_of


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document with its shard and its place in it.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text
    has none), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each
    shard. Null and empty texts count as equal. A group of copies larger than
    a fair share fills a shard by itself. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(PARCELS)).cast("int").alias("parcel"),
    ), "shard-sizes")
    parcels = sorted(map(tuple, sized.groupBy("parcel").agg(F.sum("size")).collect()))
    dealt = difference([size for _, size in parcels], shards)
    plan = spark.createDataFrame([(p, s) for (p, _), s in zip(parcels, dealt)],
                                 "parcel int, shard int")
    # A row's place follows from its file and its position there, so that no shard is sorted as a whole.
    placed = (sized.select("*", F.col("_metadata.file_name").alias("file"),
                           F.col("_metadata.row_index").alias("row"))
              .join(F.broadcast(plan), "parcel"))
    before = (placed.groupBy("shard", "file").count()
              .select("shard", "file",
                      (F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
                       - F.col("count")).alias("before")))
    in_file = F.row_number().over(Window.partitionBy("shard", "file").orderBy("row")) - 1
    return (placed.withColumn("in_file", in_file).join(before, ["shard", "file"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("in_file")).alias("slot")))
