"""Encoding and decoding with chunks that documents share encoded once.

A rolling hash over the last characters cuts each text where its content says
so, so a passage that many documents carry yields the same chunks in all of
them. A worker encodes a chunk on its first sight and reuses its ids after that,
in later tasks too.

A cut may fall inside a word. Each join is repaired by re-encoding the text
around it, widened on both sides, over whole chunks if need be, to the nearest
place that no token spans: there the ids of the chunk and those of the whole
text agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm.encoding import BREAK, Encoder, for_this_process

WINDOW_DOUBLINGS = 5  # the hash covers 2 ** 5 characters
LEAST_CHUNK = 256
CACHE_BYTES = 64 << 20


def cut_places(text: str) -> list[int]:
    """Where to cut ``text``: after characters whose rolling hash ends in zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    h = codes * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    for k in range(WINDOW_DOUBLINGS):
        # The hash of 2w characters from those of w: the older half counts times 3 ** w.
        w = 1 << k
        older = h[:-w] * np.uint32(pow(3, w, 1 << 32))
        h = h.copy()
        h[w:] += older
    h ^= h >> np.uint32(16)
    cuts, last = [], 0
    for place in (np.flatnonzero((h * np.uint32(0x85EBCA6B)) >> np.uint32(22) == 0) + 1).tolist():
        if place - last >= LEAST_CHUNK and place < len(text):
            cuts.append(place)
            last = place
    return cuts


class ChunkEncoder:
    """Exact ids of whole texts, packed, through chunks encoded once."""

    def __init__(self, tokenizer: str):
        self.words = Encoder(tokenizer)
        self.dtype = self.words.dtype
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.size = 0
        self.reused = 0

    def _chunk(self, text: str) -> tuple[str, bytes, str] | None:
        """The text before the chunk's first agreed place, the ids from there to the last, the rest."""
        if text in self.chunks:
            self.reused += 1
            return self.chunks[text]
        first = BREAK.search(text)
        found = None
        if first:
            last = first.start()
            for m in BREAK.finditer(text, max(last, len(text) - 200)):
                last = m.start()
            found = text[:first.start()], self.words.encode(text[first.start():last]), text[last:]
        if self.size > CACHE_BYTES:
            self.chunks.clear()
            self.size = 0
        self.chunks[text] = found
        self.size += 6 * len(text)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null and empty texts have none."""
        if not text:
            return b""
        out, open_text, start = [], "", 0
        for end in [*cut_places(text), len(text)]:
            chunk = self._chunk(text[start:end])
            if chunk is None:
                open_text += text[start:end]
            else:
                head, ids, tail = chunk
                out += [self.words.encode(open_text + head), ids]
                open_text = tail
            start = end
        return b"".join([*out, self.words.encode(open_text)])


class Decoder:
    """Texts from packed ids, special tokens included."""

    def __init__(self, tokenizer: str):
        encoder = Encoder(tokenizer)
        self.dtype, self.tokens = encoder.dtype, encoder.token_bytes()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encode_batches(batches: Iterator[pa.RecordBatch],
                   tokenizer: str) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids of every document, batch by batch, beside the ``doc_id`` column."""
    encoder = for_this_process(f"chunks {tokenizer}", lambda: ChunkEncoder(tokenizer))
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            rows = batch.slice(k, 500)
            yield rows.column("doc_id"), [np.frombuffer(encoder.encode(t.as_py()), encoder.dtype)
                                          for t in rows.column("text")]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``input_ids`` of every document.

    Null and empty texts have no ids. Repeated rows are encoded each; other
    columns are ignored.
    """
    def run(batches):
        for doc_ids, encoded in encode_batches(batches, tokenizer):
            ends = np.cumsum([0, *map(len, encoded)])
            ids = np.concatenate(encoded).astype(np.int32)
            yield pa.record_batch({
                "doc_id": doc_ids, "n_tokens": pa.array(np.diff(ends), pa.int64()),
                "input_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, input_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents given as ``doc_id`` and ``input_ids``."""
    def run(batches):
        decoder = for_this_process(f"decoder {tokenizer}", lambda: Decoder(tokenizer))
        for batch in batches:
            texts = [decoder.decode(x.as_py() or []) for x in batch.column("input_ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})
    return encoded.select("doc_id", "input_ids").mapInArrow(run, "doc_id long, text string")


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8).
    Encoding and decoding run in one task, so no ids are moved.
    """
    def run(batches):
        from hashlib import sha256

        decoder = for_this_process(f"decoder {tokenizer}", lambda: Decoder(tokenizer))
        decimal = [str(k) for k in range(len(decoder.tokens))]
        for doc_ids, encoded in encode_batches(batches, tokenizer):
            lists = [ids.tolist() for ids in encoded]
            yield pa.record_batch({
                "doc_id": doc_ids, "n_tokens": pa.array(map(len, lists), pa.int64()),
                "ids_sha256": [sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in lists],
                "decoded_sha256": [sha256(decoder.decode(x).encode()).hexdigest() for x in lists]})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
