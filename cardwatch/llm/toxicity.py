"""Toxicity scores from a sparse logistic regression.

Features are hashed words, word pairs and pairs with one word between them.
FTRL-proximal learning (McMahan et al., 2013) gives every weight a rate of its
own and holds weights without evidence at exactly zero, so what goes to the
scoring tasks is a short list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import WordHashes

WORD = re.compile(r"\w+")
BITS = 22


@dataclass(frozen=True)
class Learning:
    """``sample_documents`` bounds how many labelled documents are learned from, on average."""

    sample_documents: int = 20_000
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct feature numbers of a text, below ``2 ** BITS``."""
    words = WORD.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    grams = [h, h[:-1] * np.uint64(3) + h[1:], h[:-2] * np.uint64(5) + h[2:]]
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int64)


def fit(examples: list[tuple[int, np.ndarray]], how: Learning) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the weights that are not zero; number ``2 ** BITS`` is the constant."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(k):
        raw = np.sign(z[k]) * np.maximum(np.abs(z[k]) - how.l1, 0)
        return -raw / ((how.beta + np.sqrt(n[k])) / how.alpha + how.l2)

    for _ in range(how.passes):
        for label, found in examples:
            k = np.append(found, 1 << BITS)
            w = weights(k)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[k] += error - (np.sqrt(n[k] + error * error) - np.sqrt(n[k])) / how.alpha * w
            n[k] += error * error
    every = weights(slice(None))
    used = np.flatnonzero(every)
    return used, every[used]


def learn(labelled: DataFrame, how: Learning = Learning()) -> tuple[np.ndarray, np.ndarray]:
    """Weights from ``doc_id``, ``text`` and ``toxic`` (0 or 1; null rows teach nothing).

    Features are taken where the texts are; one task sees the feature numbers
    of the bounded sample.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            hashes.trim()
            found = [features(t.as_py(), hashes).astype(np.int32).tobytes() for t in batch.column("text")]
            yield pa.record_batch({"place": batch.column("place"), "toxic": batch.column("toxic"),
                                   "found": pa.array(found, pa.binary())})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(label.as_py(), np.frombuffer(found.as_py(), np.int32).astype(np.int32))
                    for b in batches for label, found in zip(b.column("toxic"), b.column("found"))]
        k, w = fit(examples, how)
        yield pa.record_batch({"k": pa.array(k, pa.int64()), "w": pa.array(w, pa.float64())})

    rows = labelled.select(F.xxhash64("doc_id", "text").alias("place"), F.col("toxic").cast("int"), "text")
    found = rows.where("toxic is not null").mapInArrow(extract, "place long, toxic int, found binary")
    model = (found.repartition(1).sortWithinPartitions("place", "found", "toxic")
             .mapInArrow(train, "k long, w double").toPandas())
    return model["k"].to_numpy(), model["w"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document from its text alone.

    Null and empty texts get the score of a text without features. Repeated
    rows are scored each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS) + 1, dtype=np.float32)
        weights[model[0]] = model[1]
        hashes = WordHashes()
        for batch in batches:
            hashes.trim()
            sums = np.array([weights[features(t.as_py(), hashes)].sum() for t in batch.column("text")], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -35, 35)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
