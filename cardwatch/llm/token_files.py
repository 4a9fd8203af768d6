"""Token files: documents as equal-length id sequences in Arrow files.

Documents in ascending ``doc_id`` order are encoded, each closed by an end id,
and strung together. Every part of the range goes to two Arrow IPC files:
``*.sequences.arrow`` holds fixed-size lists of ids and of a mask (true for an
id, false for padding after the part's last id), ``*.documents.arrow`` the
place of each document. The files are uncompressed, so a reader maps them into
memory and takes any sequence without copying.

Every attempt of a task writes files under a name of its own; the manifest,
written when all tasks are done, lists the ones that count.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import Encoder, for_this_process

LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
MANIFEST = "part int, path string, documents long, tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """One batch of sequences, the last padded with zeros."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, dtype=ids.dtype)
    padded[:len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.record_batch({"input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length)})


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, length: int,
                end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = for_this_process(f"words {tokenizer}", lambda: Encoder(tokenizer))
    end = np.array([end_id], dtype=encoder.dtype).tobytes()
    part = TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    name = f"part-{part:06d}-{uuid.uuid4().hex}"
    block = length * SEQUENCES_PER_BATCH * encoder.dtype.itemsize
    written, count, held, held_bytes, out = 0, 0, [], 0, None
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}.documents.arrow") as places, \
            store.open_output_stream(f"{root}/{name}.sequences.arrow") as lists, \
            pa.ipc.new_file(places, DOCUMENTS) as index:
        for batch in batches:
            starts, sizes = [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py()) + end
                starts.append(written)
                sizes.append(len(ids) // encoder.dtype.itemsize)
                written += sizes[-1]
                held.append(ids)
                held_bytes += len(ids)
                if held_bytes >= block:
                    packed = b"".join(held)
                    whole = len(packed) - len(packed) % block
                    for k in range(0, whole, block):
                        rows = _sequences(np.frombuffer(packed[k:k + block], encoder.dtype), length)
                        out = out or pa.ipc.new_file(lists, rows.schema)
                        out.write_batch(rows)
                    held, held_bytes = [packed[whole:]], len(packed) - whole
            count += len(starts)
            index.write_batch(pa.record_batch(
                [batch.column("doc_id"), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                schema=DOCUMENTS))
        rows = _sequences(np.frombuffer(b"".join(held), encoder.dtype), length)
        out = out or pa.ipc.new_file(lists, rows.schema)
        if rows.num_rows:
            out.write_batch(rows)
        out.close()
    yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                           "documents": pa.array([count], pa.int64()),
                           "tokens": pa.array([written], pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = LENGTH,
                      end_id: int = END_ID) -> None:
    """Write ``docs`` as token files under ``folder``, a new folder that all executors reach.

    Null texts count as empty and give the end id alone. Documents without a
    ``doc_id`` come first; repeated ids stay next to each other. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    tie = F.xxhash64("text")
    rows = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), tie)
            .sortWithinPartitions(F.col("doc_id"), tie))
    (rows.mapInArrow(lambda b: _write_part(b, folder, tokenizer, length, end_id), MANIFEST)
     .write.parquet(f"{folder}/manifest"))


def read_sequence(path: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence ``k`` of a part's file and its mask; the ids are a view of the mapped file."""
    with pa.memory_map(f"{path}.sequences.arrow") as source:
        file = pa.ipc.open_file(source)
        rows = file.get_batch(k // SEQUENCES_PER_BATCH)
        k %= SEQUENCES_PER_BATCH
        return (rows.column("input_ids")[k].values.to_numpy(),
                rows.column("mask")[k].values.to_numpy(zero_copy_only=False))


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(part["path"])
            with store.open_input_file(f"{path}.documents.arrow") as places, \
                    store.open_input_file(f"{path}.sequences.arrow") as lists:
                index, file = pa.ipc.open_file(places), pa.ipc.open_file(lists)
                held, first, following = np.array([], dtype=np.uint16), 0, 0
                for k in range(index.num_record_batches):
                    rows = index.get_batch(k)
                    crcs = []
                    for start, size in zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist()):
                        pieces = [held[start - first:]]
                        have = len(pieces[0])
                        while have < size:
                            sequences = file.get_batch(following)
                            following += 1
                            pieces.append(sequences.column("input_ids").flatten().to_numpy())
                            have += len(pieces[-1])
                        held = pieces[0] if len(pieces) == 1 else np.concatenate(pieces)
                        first = start
                        crcs.append(zlib.crc32(held[:size].astype("<u4").tobytes()))
                    yield pa.record_batch({
                        "doc_id": rows["doc_id"],
                        "start": pa.array(rows["start"].to_numpy() + part["before"], pa.int64()),
                        "n_tokens": rows["n_tokens"], "ids_crc32": pa.array(crcs, pa.int64())})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files under ``folder``, read back from them.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers).
    """
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # The manifest has one row per file.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = parts.select("part", "path", before.alias("before"))
    files = max(1, parts.count())
    return (placed.repartitionByRange(files, "part")
            .mapInArrow(_read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long"))
