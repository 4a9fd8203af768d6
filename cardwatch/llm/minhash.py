"""Near-duplicate documents by circulant MinHash and exact verification.

Two permutations give the whole signature: the first scatters the shingles,
the second, shifted by one place for each coordinate, ranks them. Reading a
shingle's ranks under all shifts is one contiguous copy.

1. Every document gets its set size, a digest of its set and its signature.
   Equal sets form one class from here on, so copies cost nothing.
2. Signatures are cut into bands. Within a bucket of classes that agree on a
   band, classes whose signatures look alike are linked, which gives families
   of candidates.
3. The families' full shingle sets are compared exactly. Links found there,
   and only they, make the components.

Where many classes, or large ones, meet in one bucket or family, each is dealt to a block, and
each pair of blocks is one piece of work, so that no task holds them all.
Within a piece, the first class is compared with all others; of the rest, only
those not yet in its component are. That finds every component without
comparing, or writing, all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import key_starts, runs, stored
from cardwatch.llm.words import WordHashes
from cardwatch.operators.components import components
from cardwatch.operators.hot_keys import join_table

WORDS = 5
SIMILAR = 75  # per cent
BANDS, ROWS = 32, 5
PLACES = 1 << 20
#: Signatures that agree on less than this share belong to sets less than 75 % alike, by over four deviations.
LOOKS_ALIKE = 0.6
BLOCK = 2_000
BLOCK_BYTES = 8 << 20


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's 5-word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return np.array([], dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    total = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - width + 1 + k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return np.unique(total)


def permutations() -> tuple[np.ndarray, np.ndarray]:
    """Where the first permutation puts a shingle, and all shifts of the second as overlapping rows."""
    random = np.random.default_rng(20_260_302)
    scatter = random.permutation(PLACES)
    ranks = random.permutation(PLACES).astype(np.uint32)
    ranks = np.concatenate([ranks, ranks[:BANDS * ROWS]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ranks, BANDS * ROWS)


def signature(found: np.ndarray, scatter: np.ndarray, shifted: np.ndarray) -> np.ndarray:
    """The smallest rank of a set's shingles under every shift."""
    places = scatter[(found & np.uint64(PLACES - 1)).astype(np.int64)]
    parts = [shifted[places[k:k + 2048]].min(axis=0) for k in range(0, len(places), 2048)]
    return np.minimum.reduce(parts)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    scatter, shifted = permutations()
    weights = np.random.default_rng(1).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        hashes.trim()
        sizes, digests, looks, bands = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py(), hashes)
            sizes.append(len(found))
            if not len(found):
                digests.append(None), looks.append(None), bands.append(None)
                continue
            ranks = signature(found, scatter, shifted)
            digests.append(digest_of(found))
            looks.append(ranks.astype(np.uint8).tobytes())
            keys = (ranks.reshape(BANDS, ROWS).astype(np.uint64) * weights).sum(axis=1)
            keys ^= keys >> np.uint64(29)
            bands.append((keys * weights[:, 0]).view(np.int64))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                               "text_key": batch.column("text_key"), "digest": pa.array(digests, pa.binary()), "looks": pa.array(looks, pa.binary()),
                               "bands": pa.array(bands, pa.list_(pa.int64()))})


def digest_of(found: np.ndarray) -> bytes:
    """Names a set of shingles."""
    return blake2b(found.tobytes(), digest_size=16).digest()


def in_blocks(members: DataFrame, key: str, payload: str | None = None) -> DataFrame:
    """``members`` with the pair of blocks (``i``, ``j``) of each piece of work they take part in.

    ``members`` has ``key``, ``node`` and more. A key of up to ``BLOCK`` members, with
    up to ``BLOCK_BYTES`` in the column ``payload``, is one piece; of a larger one,
    each pair of blocks is.
    """
    size = F.sum(F.octet_length(payload)) if payload else F.lit(0)
    sizes = (members.groupBy(key).agg(F.count("*").alias("count"), size.alias("size")).where("count > 1")
             .select(key, F.ceil(F.greatest(F.col("count") / BLOCK, F.col("size") / BLOCK_BYTES)).cast("int")
                     .alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own"))))
    return (members.join(sizes, key).withColumn("own", own).withColumn("other", other)
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("own", "other", "blocks"))


def spanning_links(count: int, alike: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``alike`` connects; ``alike(k)`` marks the members similar to ``k``."""
    if count == 2:
        return [(0, 1)] if alike(0)[1] else []
    label = np.arange(count)
    links = []
    for k in range(count):
        if k and label[k] == 0:
            continue  # its links to members outside the first component are found from their side
        near = np.flatnonzero(alike(k))
        groups, first = np.unique(label[near], return_index=True)
        for g, n in zip(groups, near[first]):
            if g != label[k]:
                links.append((k, int(n)))
        groups = np.append(groups, label[k])
        label[np.isin(label, groups)] = groups.min()
    return links


def _links(compare: Callable[[pa.Table], Callable], key: str) -> Callable:
    """A task that finds the links within each piece of work."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [key, "i", "j"]
        for rows in runs(batches, keys):
            nodes = rows.column("node").to_numpy()
            starts = [*key_starts(rows, keys).tolist(), rows.num_rows]
            alike, found = compare(rows), []
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    found += [(nodes[a + x], nodes[a + y]) for x, y in spanning_links(b - a, alike(a, b))]
            if found:
                a, b = zip(*found)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _look_alike(rows: pa.Table) -> Callable:
    looks = np.frombuffer(b"".join(rows.column("looks").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    least = int(LOOKS_ALIKE * looks.shape[1])

    def piece(a: int, b: int) -> Callable[[int], np.ndarray]:
        own = looks[a:b]
        return lambda k: np.count_nonzero(own == own[k], axis=1) >= least
    return piece


def _share_shingles(rows: pa.Table) -> Callable:
    sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]

    def piece(a: int, b: int) -> Callable[[int], np.ndarray]:
        own = sets[a:b]
        sizes = np.array([len(s) for s in own])
        names, ids = np.unique(np.concatenate(own), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])

        def alike(k: int) -> np.ndarray:
            marked = np.zeros(len(names), dtype=np.int64)
            marked[ids[starts[k]:starts[k] + sizes[k]]] = 1
            both = np.add.reduceat(marked[ids], starts)
            return 100 * both >= SIMILAR * (sizes + sizes[k] - both)
        return alike
    return piece


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each class; a text that only shares its ``doc_id`` with the class is left out."""
    hashes = WordHashes()
    for batch in batches:
        hashes.trim()
        for k in range(0, batch.num_rows, 500):
            rows = batch.slice(k, 500)
            sets = [shingles(t.as_py(), hashes) for t in rows.column("text")]
            own = pa.array([digest_of(s) == d.as_py() for s, d in zip(sets, rows.column("digest"))], pa.bool_())
            yield pa.record_batch({"family": rows.column("family"), "node": rows.column("node"),
                                   "shingles": pa.array([s.tobytes() for s in sets], pa.large_binary())}).filter(own)


def _components(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` with ``text_key``, a hash of the row's text."""
    prints = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _fingerprints, "doc_id long, n_shingles long, text_key long, digest binary, looks binary, bands array<long>"),
        "prints")
    known = prints.where("digest is not null and doc_id is not null")
    # A class has a number of its own, since rows with one doc_id may belong to several.
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")
    alone = known.join(classes, ["digest", "doc_id"]).dropDuplicates(["node"])
    buckets = alone.select("node", F.explode("bands").alias("band"))
    meeting = in_blocks(buckets, "band").join(alone.select("node", "looks"), "node")
    order = ["band", "i", "j"]
    candidates = (meeting.repartition(*order).sortWithinPartitions(*order, "node")
                  .select(*order, "node", "looks").mapInArrow(_links(_look_alike, "band"), "a long, b long"))
    families = components(candidates).withColumnRenamed("component", "family").join(classes, "node")
    # The families grow with the corpus: they are joined by key at every size, never broadcast.
    texts = docs.select("doc_id", "text").join(families.hint("merge"), "doc_id")
    sets = stored(texts.select("family", "node", "digest", "text").mapInArrow(
        _full_sets, "family long, node long, shingles binary").dropDuplicates(["node"]), "sets")
    order = ["family", "i", "j"]
    verified = (in_blocks(sets, "family", "shingles").repartition(*order).sortWithinPartitions(*order, "node")
                .select(*order, "node", "shingles").mapInArrow(_links(_share_shingles, "family"), "a long, b long"))
    grouped = stored(classes.join(components(verified), "node", "left")
                     .select("digest", "doc_id", F.coalesce("component", "node").alias("group")), "groups")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    final = join_table(grouped, smallest, "group").select("digest", "component_id")
    columns = ["doc_id", "n_shingles", "text_key"]
    has_id = F.col("doc_id").isNotNull()
    return (join_table(known, final, "digest").select(*columns, "component_id")
            .union(prints.where("digest is null or doc_id is null").select(*columns, "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), ~has_id)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of every document.

    Columns: ``doc_id``, ``n_shingles`` (distinct 5-word shingles, ASCII
    letters in lower case), ``component_id`` (the smallest ``doc_id`` reachable
    over links of at least 75 % Jaccard similarity) and ``kept``, true for the
    document that stands for its component.

    A text without words is linked with nothing and kept. So is a row without
    ``doc_id``, whose component is null. Repeated rows get one row each, and rows
    that share a ``doc_id`` but not a text are judged by their own texts. Other
    columns are ignored.
    """
    return _components(docs).drop("text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, with all its columns; repeated rows of it count once."""
    dropped = (_components(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .distinct())
    stays = docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_key"]), "left_anti")
    return (stays.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
            .union(stays.where("doc_id is null")))
