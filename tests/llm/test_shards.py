import random
import zlib
from collections import Counter, defaultdict
from itertools import product

from cardwatch.llm.shards import difference, shard_documents


def loads(sizes, shard_of, shards):
    total = [0] * shards
    for size, s in zip(sizes, shard_of, strict=True):
        total[s] += size
    return total


def test_differencing_comes_near_the_best_split():
    rng = random.Random(1)
    for _ in range(30):
        sizes = [rng.randrange(1, 100) for _ in range(8)]
        best = min(max(loads(sizes, p, 3)) for p in product(range(3), repeat=8))
        assert max(loads(sizes, difference(sizes, 3), 3)) <= 1.17 * best
    assert difference([8, 7, 6, 5, 4], 2).count(0) in (2, 3)  # the textbook case: 16 and 14
    assert sorted(loads([8, 7, 6, 5, 4], difference([8, 7, 6, 5, 4], 2), 2)) == [14, 16]
    assert difference([], 5) == []


def test_equal_texts_stay_together_and_bytes_are_even(spark, make_docs):
    rng = random.Random(2)
    texts = ["é" * rng.randrange(2000) + str(k) for k in range(900)] + ["copy" * 20] * 60 + [None, "", None]
    rng.shuffle(texts)
    rows = shard_documents(make_docs(enumerate(texts)), 7).collect()
    assert len(rows) == len(texts)
    shard_of, bytes_in, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shard_of[text].add(r.shard)
        bytes_in[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert sorted(bytes_in) == list(range(7))
    assert max(bytes_in.values()) - min(bytes_in.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_group_beyond_a_fair_share_stays_alone(spark, make_docs):
    texts = ["hot" * 400] * 50 + [f"text {k} " * 9 for k in range(300)]
    rows = shard_documents(make_docs([*enumerate(texts), (5, texts[5])]), 4).collect()
    hot = {r.shard for r in rows if texts[r.doc_id] == texts[0]}
    assert len(hot) == 1 and len(rows) == 351
    assert not [r for r in rows if r.shard in hot and texts[r.doc_id] != texts[0]]
    assert shard_documents(make_docs([])).count() == 0
