"""Aligning two tokenizers over a corpus: which tokens of one stand where which of the other do.

Both tokenizers cut the same bytes. Places where both cut divide a text into
groups, the smallest stretches in which the tokens of one side cover those of the
other exactly. They are found by pointer jumping: every token points to the
token that overlaps it and reaches farthest to the right, and pointers are
replaced by their pointers' pointers until all tokens of a group point to its last
one. All texts of a block, some ``BLOCK_BYTES`` of them, are aligned at once.

Two ids are linked where they share a group. How many documents link them is
counted over the corpus: each block lists its distinct pairs once, with how
many of its documents have them, so what is shuffled is one row for each pair
and block rather than one for each link. The totals return to their blocks in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import Encoder, for_this_process
from cardwatch.llm.tables import stored

BLOCK_BYTES = 2 << 20
MANY_LINKS = 256  # of a group, above which its repeated ids are merged before they are paired

FIELDS = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links binary, times binary, pairs array<long>, documents array<int>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Side:
    """One tokenizer: ids of texts, the bytes of each id, and how ids are written."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in self.tokens])
        # Each id as it is written within a group and as the last of its side.
        self.inner, self.last = (np.array([f"{k}{end}".encode() for k in range(len(self.tokens))], dtype=object)
                                 for end in self.ends)

    def ids(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def exact_ids(self, text: str, written: bytes) -> np.ndarray | None:
        """The ids of ``text``, or none if their bytes are not those of ``written``."""
        ids = self.ids(text)
        return np.array(ids, dtype=np.int64) if b"".join(map(self.tokens.__getitem__, ids)) == written else None


class ByteLevel(Side):
    ends = (",", "|")

    def __init__(self, path: str):
        encoder = Encoder(path)
        self.encoder = encoder
        super().__init__(encoder.tokens)

    def ids(self, text: str) -> list[int]:
        return np.frombuffer(self.encoder.encode(f" {text}", plain=True), self.encoder.dtype).tolist()


class Pieces(Side):
    ends = (",", ";")

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        super().__init__({k: bytes([int(piece(k)[3:5], 16)]) if self.model.is_byte(k) else
                          piece(k).replace("▁", " ").encode() for k in range(self.model.get_piece_size())})

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text)


def group_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every token of both sides, ``a`` first, the last token of its group.

    ``a`` and ``b`` hold where each token ends, over the same bytes. A group's
    last token is the one of ``a`` that ends it.
    """
    ends = np.concatenate([a, b])
    own = np.arange(len(ends))
    # The token of the other side that covers a token's last byte is the overlapping one that reaches farthest.
    across = np.concatenate([np.searchsorted(b, a) + len(a), np.searchsorted(a, b)])
    to = np.where((ends[across] > ends) | (own >= len(a)), across, own)
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def _merged(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, ids and how often: repeats of an id within a large group become one row."""
    many = large[group]
    if not many.any():
        return group, ids, np.ones(len(ids), dtype=np.int64)
    keys, times = np.unique(group[many] << 32 | ids[many], return_counts=True)
    group = np.concatenate([group[~many], keys >> 32])
    ids = np.concatenate([ids[~many], keys & 0xFFFFFFFF])
    times = np.concatenate([np.ones(np.count_nonzero(~many), dtype=np.int64), times])
    order = np.argsort(group, kind="stable")
    return group[order], ids[order], times[order]


def _align(texts: list[str | None], a: Side, b: Side) -> dict[str, list | np.ndarray]:
    """The columns of a block's documents, and its distinct pairs with how many documents have each."""
    n = len(texts)
    ids: tuple[list[np.ndarray], list[np.ndarray]] = [], []
    for text in texts:
        written = f" {text}".encode()
        both = [side.exact_ids(text, written) for side in (a, b)] if text else [None]
        for found, own in zip(ids, both if all(x is not None for x in both) else [np.array([], np.int64)] * 2):
            found.append(own)
    counts = [np.array([len(x) for x in side], dtype=np.int64) for side in ids]
    ids_a, ids_b = (np.concatenate([np.array([], np.int64), *side]) for side in ids)
    out = {"n_a": counts[0], "n_b": counts[1]}
    last = group_ends(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))[:len(ids_a)] if len(ids_a) else ids_a
    is_last = last == np.arange(len(ids_a))
    groups = np.count_nonzero(is_last)
    group_a = np.cumsum(is_last) - is_last
    cuts = np.cumsum(a.sizes[ids_a])[is_last]
    ends_b = np.cumsum(b.sizes[ids_b])
    group_b = np.searchsorted(cuts, ends_b)
    doc_of = np.repeat(np.arange(n), counts[0])[is_last]
    out["n_groups"] = np.bincount(doc_of, minlength=n)
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    out["n_links"] = np.bincount(doc_of, weights=in_a * in_b, minlength=n).astype(np.int64)

    # Written out: each group's ids of a, then those of b.
    parts = np.empty(len(ids_a) + len(ids_b), dtype=object)
    before_a, before_b = np.cumsum(in_a), np.cumsum(in_b) - in_b
    parts[np.arange(len(ids_a)) + before_b[group_a]] = np.where(is_last, a.last[ids_a], a.inner[ids_a])
    parts[np.arange(len(ids_b)) + before_a[group_b]] = np.where(np.isin(ends_b, cuts, assume_unique=True),
                                                                b.last[ids_b], b.inner[ids_b])
    parts, edges = parts.tolist(), np.cumsum([0, *(counts[0] + counts[1])]).tolist()
    out["groups_sha256"] = [sha256(b"".join(parts[s:e])[:-1]).hexdigest() if e > s else ""
                            for s, e in zip(edges, edges[1:])]

    # Every id of a with every id of b in its group.
    large = in_a * in_b > MANY_LINKS
    (group_a, ids_a, times_a), (group_b, ids_b, times_b) = _merged(group_a, ids_a, large), _merged(group_b, ids_b, large)
    in_b = np.bincount(group_b, minlength=groups)
    repeats = in_b[group_a]
    left = np.repeat(np.arange(len(ids_a)), repeats)
    right = (np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
             + (np.cumsum(in_b) - in_b)[group_a[left]])
    pairs, links = np.unique(ids_a[left] << 32 | ids_b[right], return_inverse=True)
    # A document's distinct pairs and how often it has each.
    keys, place = np.unique(doc_of[group_a[left]] * max(1, len(pairs)) + links, return_inverse=True)
    times = np.bincount(place, weights=times_a[left] * times_b[right], minlength=len(keys)).astype("<i4")
    doc, pair = np.divmod(keys, max(1, len(pairs)))
    edges = np.searchsorted(doc, np.arange(n + 1)).tolist()
    pair = pair.astype("<i4")
    out["links"] = [pair[s:e].tobytes() for s, e in zip(edges, edges[1:])]
    out["times"] = [times[s:e].tobytes() for s, e in zip(edges, edges[1:])]
    return out | {"pairs": pairs, "documents": np.bincount(pair, minlength=len(pairs))}


def _aligned(batches: Iterator[pa.RecordBatch], level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """Every block's documents, and one row with its pairs."""
    a = for_this_process(f"side {level}", lambda: ByteLevel(level))
    b = for_this_process(f"side {pieces}", lambda: Pieces(pieces))
    schema = pa.schema([(f, pa.int64()) for f in ("block", *FIELDS)] + [
        ("groups_sha256", pa.string()), ("links", pa.binary()), ("times", pa.binary()),
        ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32()))])
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum([len(t) if (t := x.as_buffer()) else 0 for x in batch.column("text")])
        edges = np.flatnonzero(np.diff(size // BLOCK_BYTES, prepend=0, append=-1)).tolist() if len(size) else []
        for s, e in zip([0, *edges], edges):
            if s == e:
                continue
            rows = batch.slice(s, e - s)
            found = _align(rows.column("text").to_pylist(), a, b)
            pairs, documents = ([found.pop("pairs")], [found.pop("documents")])
            columns = {"block": [block] * len(rows), "doc_id": rows.column("doc_id")} | found
            yield pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else
                                   pa.nulls(len(rows), f.type) for f in schema], schema=schema)
            columns = {"block": [block], "pairs": pairs, "documents": documents}
            yield pa.record_batch([pa.array(columns.get(f.name, [None]), f.type) for f in schema], schema=schema)
            block += 1


def _counted(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with the corpus-wide counts of its pairs added up over their links."""
    place = counts["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    sums, n_best = [], []
    for links, times in zip(documents["links"], documents["times"]):
        links, times = np.frombuffer(links.as_buffer(), "<i4"), np.frombuffer(times.as_buffer(), "<i4")
        sums.append(int(count[links] @ times))
        n_best.append(int(best[links] @ times))
    return pa.table({f: documents[f] for f in FIELDS} | {"n_best": pa.array(n_best, pa.int64()),
                    "count_sum": pa.array(sums, pa.int64()), "groups_sha256": documents["groups_sha256"]})


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers match, per document and per pair of ids.

    ``byte_level`` is a file of the tokenizers library, side a, and ``pieces`` one
    of sentencepiece, side b. Both encode a text with a space before it, special
    tokens' strings as plain text.

    The first result has, for every document, ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, ``n_best`` (links whose pair no other pair
    of the same a id exceeds in documents), ``count_sum`` (documents of each link's
    pair, added up) and ``groups_sha256`` of all groups written out. The second has ``a``, ``b``
    and the number of ``documents`` that link them.

    Null and empty texts, and those that one side can't give back byte for byte,
    have no tokens. Repeated rows count as documents each. Other columns are ignored.
    """
    aligned = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_aligned, level=byte_level, pieces=pieces), ALIGNED), "aligned")
    listed = (aligned.where("pairs is not null")
              .select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p"))
              .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents")))
    # A pair has one row for each block that has it, so none is a hot key.
    total = F.sum("documents").over(Window.partitionBy("pair"))
    counted = stored(listed.select("block", "place", "pair", total.alias("count")), "pair-counts")
    a, b = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    most = counted.groupBy(a.alias("a")).agg(F.max("count").alias("most"))
    # One row for each id of a: as many as its vocabulary has at most.
    ranked = (counted.withColumn("a", a).join(F.broadcast(most), "a")
              .select("block", "place", "count", (F.col("count") == F.col("most")).cast("long").alias("best")))
    documents = aligned.where("pairs is null").select("block", *FIELDS, "groups_sha256", "links", "times")
    found = (documents.groupBy("block").cogroup(ranked.groupBy("block")).applyInArrow(_counted, RESULT))
    return found, counted.select(a.alias("a"), b.alias("b"), F.col("count").alias("documents")).distinct()
