"""Packing documents into as few sequences of a fixed length as possible.

Only lengths matter for where a document goes, and there are no more of them
than a sequence has tokens. So the plan is made for a table of how many pieces
have each length, which is as small for a trillion documents as for a thousand:
it says which lengths share a sequence, and how many sequences are filled that way.
Pieces then find their place by length and rank.

The plan comes from bin completion (Korf, 2002). The longest piece left opens a
sequence. Its undominated fillings are tried, those that waste least first; a
branch ends once its waste could no longer lead to fewer sequences than the best
plan known. The search stops at the lower bound or after ``TRIES`` branches.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import Encoder, for_this_process
from cardwatch.llm.tables import stored

LENGTH = 1024
END_ID = 2
TRIES = 3_000
FILLINGS = 4  # tried for each sequence
STEPS = 100  # of the search for them
PIECES = "part int, nth long, doc_id long, piece int, start long, length int, ids_crc32 long"


def least_sequences(counts: np.ndarray) -> int:
    """No plan needs fewer sequences than this, for ``counts[n]`` pieces of each length ``n``."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    best = 0
    for k in range(half + 1):
        # Pieces over capacity - k stand alone among those of k and more; the other long ones share with short ones.
        long = number[-1] - number[half]
        room = (number[capacity - k] - number[half]) * capacity - (tokens[capacity - k] - tokens[half])
        short = tokens[half] - (tokens[k - 1] if k else 0)
        best = max(best, long + max(0, -(-(short - room) // capacity)))
    return int(best)


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, tuple[int, ...]]]:
    """The ``FILLINGS`` best ways found to fill ``room``: tokens wasted, and the lengths, longest first.

    Where a single piece fills what is left, several that do the same are not tried.
    When the search ends within a filling, the longest lengths that fit complete it.
    """
    sizes = np.arange(room + 1)
    # For every length the longest one available up to it.
    below = np.maximum.accumulate(np.where(counts[:room + 1] > 0, sizes, 0)).tolist()
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def grow(left: int, top: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        size, fits = below[min(left, top)], False
        while size and steps < STEPS and not (len(found) >= FILLINGS and found[FILLINGS - 1][0] == 0):
            steps += 1
            if chosen.count(size) < counts[size]:
                fits = True
                grow(left - size, size, (*chosen, size))
                if size == left:
                    return
            size = below[size - 1]
        if not fits:
            size = below[min(left, top)] if steps >= STEPS else 0
            while size:
                more = min(left // size, int(counts[size]) - chosen.count(size))
                left, chosen = left - more * size, chosen + (size,) * more
                size = below[min(left, size - 1)]
            found.append((left, chosen))
            found.sort(key=lambda f: (f[0], len(f[1])))
    grow(room, room, ())
    return found[:FILLINGS]


def plan(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """How many sequences to fill with which lengths, for ``counts[n]`` pieces of each length ``n``."""
    counts = counts.copy()
    capacity = len(counts) - 1
    total, least = int((counts * np.arange(capacity + 1)).sum()), least_sequences(counts)
    best, fewest = [], None
    waste = used = tries = 0
    path: list[tuple[int, Counter, int]] = []
    open_ways: list[Iterator] = []

    def ways() -> Iterator[tuple[int, Counter, int]]:
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        options = fillings(counts, capacity - longest)
        counts[longest] += 1
        for lost, lengths in options:
            lengths = Counter((longest, *lengths))
            yield min(int(counts[n]) // k for n, k in lengths.items()), lengths, lost

    while True:
        if not counts.any():
            if fewest is None or used < fewest:
                best, fewest = [(times, lengths) for times, lengths, _ in path], used
            if fewest == least:
                break
        elif fewest is None or waste <= (fewest - 1) * capacity - total:
            open_ways.append(ways())
        # Go on with the next way to fill the sequence opened last, or go back to an earlier one.
        step = None
        while open_ways and step is None:
            if len(path) == len(open_ways):
                times, lengths, lost = path.pop()
                used, waste = used - times, waste - times * lost
                for n, k in lengths.items():
                    counts[n] += times * k
            step = next(open_ways[-1], None)
            if step is None:
                open_ways.pop()
        tries += 1
        if step is None or fewest is not None and tries > TRIES:
            break
        times, lengths, lost = step
        path.append(step)
        used, waste = used + times, waste + times * lost
        for n, k in lengths.items():
            counts[n] -= times * k
    return best


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int,
            keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of every document, each with its number among the task's pieces of its length."""
    encoder = for_this_process(f"words {tokenizer}", lambda: Encoder(tokenizer))
    end = np.array([end_id], encoder.dtype).tobytes()
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows, ids_of = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.frombuffer(encoder.encode(text.as_py()) + end, encoder.dtype).astype("<u4")
            edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                rows.append((part, seen[b - a], doc_id, k, a, b - a, zlib.crc32(ids[a:b])))
                seen[b - a] += 1
                if keep_ids:
                    ids_of.append(ids[a:b].astype(np.int32))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]
        if keep_ids:
            columns.append(pa.array(ids_of, pa.list_(pa.int32())))
            names.append("input_ids")
        yield pa.record_batch(columns, names)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = LENGTH, end_id: int = END_ID,
                   keep_ids: bool = False) -> DataFrame:
    """The place of every piece of every document.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``sequence_id``, ``offset`` (where it begins in its sequence) and,
    if ``keep_ids``, ``input_ids``.

    ``end_id`` closes every document, so a null or empty text has that one token.
    Only documents of more than ``capacity`` tokens are cut, into pieces of that
    length after a first one with the rest. Repeated rows are packed each. Other
    columns are ignored, and no documents need no sequences.
    """
    spark = docs.sparkSession
    schema = PIECES + (", input_ids array<int>" if keep_ids else "")
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        lambda b: _pieces(b, tokenizer, capacity, end_id, keep_ids), schema), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n

    # Which ranks of each length go to which sequences.
    spans, first, taken = [], 0, Counter()
    for times, lengths in plan(counts) if counts.any() else []:
        offset = 0
        for length, k in sorted(lengths.items(), reverse=True):
            spans.append((length, taken[length], taken[length] + times * k, k, first, offset))
            taken[length] += times * k
            offset += length * k
        first += times
    spans = spark.createDataFrame(spans, "length int, low long, high long, each long, first long, begin int")

    tasks = pieces.groupBy("length", "part").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = (pieces.join(tasks.select("length", "part", earlier.alias("earlier")), ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("nth")))
    # The plan has a few thousand rows at any data size: each sequence it names uses up some length.
    placed = ranked.join(F.broadcast(spans), "length").where("low <= rank and rank < high")
    within = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("first") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + within % F.col("each") * F.col("length")).alias("offset"),
        *(["input_ids"] if keep_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``input_ids`` and ``starts``, where its documents begin, from pieces packed with their ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "input_ids")))
    return (packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
            .select("sequence_id", F.flatten(F.transform("pieces", lambda p: p["input_ids"])).alias("input_ids"),
                    F.transform("pieces", lambda p: p["offset"]).alias("starts")))
