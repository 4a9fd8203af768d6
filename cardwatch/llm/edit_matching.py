"""Finding benchmark items in documents, small edits included.

Pigeonhole: a passage within k edits of an item leaves at least one of the
item's k + 1 pieces untouched. One pass of an Aho-Corasick automaton finds all
pieces; the text around each hit is then held against the whole item with
Myers' bit-parallel edit distance. A short item could stand inside longer words
by chance, so its passage must begin and end where words do.

Texts are compared in lower case with white space collapsed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

EDIT_SHARE = 0.06
LEAST_CHARS = 40  # of an item that may begin or end within a word
ITEM_BYTES = 4 << 20
# Thai, Lao, Burmese, Khmer, Chinese and Japanese put no space between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u31a0-\u9fff\uf900-\ufaff"
                      "\uff66-\uff9f\U00020000-\U0003ffff]")


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some substring of ``text`` (Myers, 1999)."""
    places: dict[str, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    every = (1 << len(item)) - 1
    top = every ^ every >> 1
    # Bits of up and down: rows in which the distance grows or falls by one against the row above.
    up, down, score = every, 0, len(item)
    best = score
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = ((equal & up) + up ^ up) | equal
        grows = down | every & ~(horizontal | up)
        falls = up & horizontal
        score += bool(grows & top) - bool(falls & top)
        grows, falls = grows << 1 & every, falls << 1 & every
        up, down = falls | every & ~(vertical | grows), grows & vertical
        best = min(best, score)
    return best


def is_border(text: str, k: int) -> bool:
    """Whether a word may begin or end before character ``k``."""
    around = text[k - 1:k + 1] if k else ""
    return (len(around) < 2 or UNSPACED.search(around) is not None
            or not all(c.isalnum() or unicodedata.category(c)[0] == "M" for c in around))


def distance_between_borders(item: str, text: str, start: int, end: int) -> int:
    """The fewest edits that turn ``item`` into whole words of ``text`` between ``start`` and ``end``."""
    never = len(item) + end - start + 1
    borders = [is_border(text, k) for k in range(start, end + 1)]
    row = [0 if b else never for b in borders]
    for a in item:
        new = [row[0] + 1]
        for k, b in enumerate(text[start:end]):
            new.append(min(row[k] + (a != b), row[k + 1] + 1, new[k] + 1))
        row = new
    return min((d for d, b in zip(row, borders) if b), default=never)


class Matcher:
    """Items of one bounded slice of the benchmark, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for item_id, text in items:
            budget = int(edit_share * len(text))
            edges = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """The edit distance of every item found in ``text``, by ``item_id``."""
        starts: dict[int, set[int]] = {}
        for end, (length, owners) in self.automaton.iter(text):
            for k, offset in owners:
                starts.setdefault(k, set()).add(end + 1 - length - offset)
        found: dict[int, int] = {}
        for k, places in starts.items():
            item_id, item, budget = self.items[k]
            best, covered = budget + 1, -len(text) - len(item)
            short = len(item) < LEAST_CHARS
            for start in sorted(places):
                if best == 0:
                    break
                if start >= 0 and text.startswith(item, start) and (
                        not short or is_border(text, start) and is_border(text, start + len(item))):
                    best = 0
                elif budget and start > covered:
                    # Edits shift a passage by at most the budget either way; near starts share a window.
                    covered = start + budget
                    first, last = max(0, start - budget), min(len(text), covered + len(item) + budget)
                    distance = distance_within(item, text[first:last])
                    if short and distance < best:
                        distance = distance_between_borders(item, text, first, last)
                    best = min(best, distance)
            if best <= budget:
                found[item_id] = min(best, found.get(item_id, best))
        return found


def _slices(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, str]], bool]]:
    """The distinct items in slices of at most about ``ITEM_BYTES``, each with whether it is the last."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // ITEM_BYTES)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield sorted((r.item_id, t) for r in rows if (t := normal(r.text))), k == count - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the edit ``distance`` of the best passage.

    An item may differ from a passage by ``edit_share`` of its length. Items
    of under 40 characters are found as whole words only. Items without an id
    are left out. Null and empty texts match nothing. Repeated
    documents are reported once per row. A benchmark too large for one task's
    memory is taken slice by slice, each against all documents; results are
    stored in between, so neither the driver nor a task holds two slices.
    """
    def finder(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, edit_share)
            for batch in batches:
                rows = [(doc, item, d) for doc, text in zip(*(batch.column(c) for c in ("doc_id", "text")))
                        for item, d in sorted(matcher.search(normal(text.as_py())).items())]
                doc, item, d = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch({"doc_id": pa.array([x.as_py() for x in doc], pa.int64()),
                                       "item_id": pa.array(item, pa.int64()),
                                       "distance": pa.array(d, pa.int32())})
        return run

    columns = "doc_id long, item_id long, distance int"
    found = docs.sparkSession.createDataFrame([], columns)
    for items, last in _slices(benchmark):
        if items:
            part = docs.select("doc_id", "text").mapInArrow(finder(items), columns)
            found = found.union(part if last else stored(part, "leaks"))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Documents with a null or empty text stay.
    """
    def filter_by(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, edit_share)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.search(normal(t.as_py())) for t in batch.column("text")],
                                            pa.bool_()))
        return run

    for items, last in _slices(benchmark):
        if items:
            docs = docs.mapInArrow(filter_by(items), docs.schema)
            docs = docs if last else stored(docs, "without-leaks")
    return docs
