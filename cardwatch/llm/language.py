"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a public tokenizer's fixed vocabulary; each language
has its own probability for every piece. A word's probability in a language is
the sum over all ways to cut it into pieces, which a forward pass computes
without listing them. The piece probabilities are learned by expectation
maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
SECTION = 32  # letters of a word taken at once
SAMPLE_DOCUMENTS = 1_500  # of each language
PASSES = 4
SMOOTHING = 0.1
NONE, UNKNOWN = 0, 1
MAX_SCORES = 4_000_000


def vocabulary(path: str) -> dict[str, int]:
    """Numbers of a SentencePiece model's text pieces, a word's start written as a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k).replace("▁", " ").lower() for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)))
    return {p: k + 2 for k, p in enumerate(dict.fromkeys(pieces))}


def words_of(text: str | None) -> list[str]:
    """The words of a text; none if it has no letter, as with fractions and Roman numeral signs alone."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def widest(pieces: dict[str, int]) -> int:
    """The length of the longest piece."""
    return max(map(len, pieces), default=1)


def _spans(words: list[str], pieces: dict[str, int], width: int, start: int, end: int) -> np.ndarray:
    """Numbers of the pieces that end after each of the letters ``start`` to ``end``: ``[word, letter, length - 1]``."""
    cuts = [(j, j - i, slice(i, j + 1)) for j in range(start, end) for i in range(max(0, j + 1 - width), j + 1)]
    get, places = pieces.get, [s for _, _, s in cuts]
    flat = np.array([get(w[s], NONE) for w in words for s in places], dtype=np.int32)
    spans = np.zeros((len(words), end - start, width), dtype=np.int32)
    spans[:, [j - start for j, _, _ in cuts], [n for _, n, _ in cuts]] = flat.reshape(len(words), -1)
    single = spans[:, :, 0]
    single[single == NONE] = UNKNOWN
    return spans


def forward(spans: np.ndarray, p: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Probability of every start of the words, ``[word, end, language]``; ``p`` is ``[piece, language]``.

    The first ends, as many as a piece is wide, are those ``before`` the spans; without them the words begin here.
    """
    width = spans.shape[2]
    ahead = np.zeros((len(spans), width + spans.shape[1], p.shape[1]))
    if before is None:
        ahead[:, width - 1] = 1
    else:
        ahead[:, :width] = before
    for j in range(spans.shape[1]):
        for n in range(width if before is not None else min(j + 1, width)):
            ahead[:, width + j] += ahead[:, width + j - n - 1] * p[spans[:, j, n]]
    return ahead


def log_probabilities(words: list[str], pieces: dict[str, int], width: int, p: np.ndarray) -> np.ndarray:
    """Log probabilities of equally long words, ``[word, language]``.

    Each section of a long word goes on from the ends of the one before, so pieces may cross its border;
    scaling them in between keeps the product of many small numbers from vanishing.
    """
    words = [" " + w for w in words]
    total, before = np.zeros((len(words), p.shape[1])), None
    for start in range(0, len(words[0]), SECTION):
        spans = _spans(words, pieces, width, start, min(start + SECTION, len(words[0])))
        before = forward(spans, p, before)[:, -width:]
        top = before.max(axis=1)
        total += np.log(top)
        before = before / top[:, None]
    return total + np.log(before[:, -1])


def by_length(words: list[str]) -> Iterator[list[str]]:
    words = sorted(words, key=len)
    start = 0
    for k in range(1, len(words) + 1):
        if k == len(words) or len(words[k]) != len(words[start]) or k - start == 20_000:
            yield words[start:k]
            start = k


def learn_pieces(counts: Counter, pieces: dict[str, int]) -> np.ndarray:
    """Piece probabilities of one language from its word counts; of long words, each section is learned by itself."""
    parts = Counter()
    for word, times in counts.items():
        for k in range(0, len(word) + 1, SECTION):
            parts[f" {word}"[k:k + SECTION]] += times
    size, width = len(pieces) + 2, widest(pieces)
    p = np.full(size, 1 / size)
    p[NONE] = 0
    groups = [(_spans(w, pieces, width, 0, len(w[0])), np.array([parts[x] for x in w], dtype=float))
              for w in by_length(list(parts))]
    for _ in range(PASSES):
        expected = np.zeros(size)
        for spans, times in groups:
            ahead = forward(spans, p[:, None])[:, :, 0]
            behind = np.zeros_like(ahead)
            behind[:, -1] = times / ahead[:, -1]
            for j in range(spans.shape[1] - 1, -1, -1):
                for n in range(min(j + 1, width)):
                    used = p[spans[:, j, n]] * behind[:, width + j]
                    behind[:, width + j - n - 1] += used
                    expected += np.bincount(spans[:, j, n], used * ahead[:, width + j - n - 1], size)
        expected[NONE] = 0
        p = (expected + SMOOTHING) / (expected.sum() + SMOOTHING * (size - 1))
        p[NONE] = 0
    return p


def learn(labelled: DataFrame, vocabulary_path: str) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities from ``lang`` and ``text``.

    The caller bounds the sample; each language is learned in a task of its
    own. Rows with a null language teach nothing.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = Counter()
        for text in rows["text"]:
            counts.update(words_of(text))
        p = learn_pieces(counts, vocabulary(vocabulary_path))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "p": [p.tobytes()]})

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    # Sorted here: Spark would learn every language twice, once to find the ranges to sort by.
    model = sorted(rows.groupBy("lang").applyInPandas(fit, "lang string, p binary").collect())
    return [r.lang for r in model], np.array([np.frombuffer(r.p) for r in model]).T


class WordScores:
    """Log probabilities of words in every language, each word computed once."""

    def __init__(self, p: np.ndarray, pieces: dict[str, int]):
        self.p, self.pieces, self.width = p, pieces, widest(pieces)
        self.numbers: dict[str, int] = {}
        self.scores = np.zeros((max(1, MAX_SCORES // p.shape[1]), p.shape[1]), dtype=np.float32)

    def add(self, words: set[str]) -> None:
        new = words.difference(self.numbers)
        if len(self.numbers) + len(new) > len(self.scores):
            self.numbers.clear()
            new = words
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), self.p.shape[1]), dtype=np.float32)
        for group in by_length(list(new)):
            start = len(self.numbers)
            self.scores[start:start + len(group)] = log_probabilities(
                group, self.pieces, self.width, self.p)
            self.numbers.update(zip(group, range(start, start + len(group))))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the language's posterior) from the text alone.

    A null text or one without letters is ``und`` with score 0, as is every
    text when no language was learned. Ties go to the first language by name.
    Repeated rows are judged each; other columns are ignored.
    """
    names, p = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(p, vocabulary(vocabulary_path)) if names else None
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                predicted, scores = [], []
                texts = [words_of(t.as_py()) if names else [] for t in rows.column("text")]
                if names:
                    known.add(set().union(*texts))
                for words in texts:
                    if not words:
                        predicted.append("und")
                        scores.append(0.0)
                        continue
                    total = known.scores[list(map(known.numbers.__getitem__, words))].sum(axis=0, dtype=float)
                    best = int(total.argmax())
                    predicted.append(names[best])
                    scores.append(1 / float(np.exp(total - total[best]).sum()))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(predicted, pa.string()),
                                       "score": pa.array(scores, pa.float64())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
