"""Quality rules for documents: plain text counts and compression bands.

A text that zstandard shrinks far more than prose repeats itself; one that it
barely shrinks is noise. How far prose shrinks depends on its length, so each
length band has limits of its own. They hold for the whole document and for
chunks of fixed size, which show a repetitive stretch inside a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class CompressionRules:
    """Limits on bytes before over bytes after compression.

    ``bands``: (bytes from which it holds, least ratio, largest ratio). Chunks
    are held to the band of their own length; a document fails when more than
    ``bad_chunk_share`` of its bytes lie in chunks outside it.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 6.0), (300, 1.1, 3.0), (1_000, 1.3, 3.5), (3_000, 1.4, 4.0), (10_000, 1.4, 5.0),
        (40_000, 1.4, 6.0))
    chunk_bytes: int = 4_096
    bad_chunk_share: float = 0.3
    level: int = 3

    def fits(self, size: int, packed: int) -> bool:
        least, most = next((a, b) for start, a, b in reversed(self.bands) if size >= start)
        return least * packed <= size <= most * packed


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more, first ones included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    width = 1
    while width < WINDOW:
        # Windows of twice the width, numbered by their two halves.
        pairs = ids[:-width] * (len(words) + 1) + ids[width:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        width *= 2
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None, rules: CompressionRules, compress) -> tuple:
    """The counts of one text and its verdict, as ``quality_counts`` names them."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # of bytes: at ASCII white space only
    repeated = repeated_words(words)
    seen: set[bytes] = set()
    again = 0
    for line in raw.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    fits = rules.fits(len(raw), len(compress(raw)))
    if fits and len(raw) > rules.chunk_bytes:
        chunks = [raw[k:k + rules.chunk_bytes] for k in range(0, len(raw), rules.chunk_bytes)]
        bad = sum(len(c) for c in chunks if not rules.fits(len(c), len(compress(c))))
        fits = bad <= rules.bad_chunk_share * len(raw)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), chars, sum(map(raw.count, (bytes([s]) for s in SYMBOLS))), again, repeated,
            failed, not failed and fits)


def _measured(texts: pa.Array, rules: CompressionRules) -> list[tuple]:
    import zstandard

    compress = zstandard.ZstdCompressor(level=rules.level).compress
    return [measure(t.as_py(), rules, compress) for t in texts]


COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean")


def quality_counts(docs: DataFrame, rules: CompressionRules = CompressionRules()) -> DataFrame:
    """Counts and verdict for every document.

    Columns: ``doc_id``, ``n_words`` (split at ASCII white space),
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an
    earlier one), ``n_repeat_words``, ``base_failed`` (under 20 words, or over
    30 % of them in repeated windows) and ``kept``. Null and empty texts have
    no words and fail. Other columns are ignored.
    """
    names = [x.split()[0] for x in COUNTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*_measured(batch.column("text"), rules))) or [()] * len(names)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.record_batch({"doc_id": batch.column("doc_id")}
                                  | {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {COUNTS}")


def keep_good(docs: DataFrame, rules: CompressionRules = CompressionRules()) -> DataFrame:
    """The documents that pass, with all their columns.

    Null and empty texts have too few words and go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([row[-1] for row in _measured(batch.column("text"), rules)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
