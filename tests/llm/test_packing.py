"""Packing against the fewest sequences that an exhaustive search finds, and round trips of the ids."""

import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cardwatch.llm import packing


def counts_of(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1)


def fewest(sizes, capacity):
    """The least number of sequences, over all ways to put the sizes into them."""
    @lru_cache(maxsize=None)
    def best(left, room):
        if not left:
            return 0
        return min(best(left[:k] + left[k + 1:], room - s) if s <= room else
                   1 + best(left[:k] + left[k + 1:], capacity - s) for k, s in enumerate(left))
    return best(tuple(sorted(sizes)), 0)


def sequences_of(sizes, capacity):
    """How many sequences the plan needs, once it is seen to hold every size and overfill nothing."""
    plan = packing.plan(counts_of(sizes, capacity))
    held = Counter()
    for times, lengths in plan:
        assert times > 0 and sum(n * k for n, k in lengths.items()) <= capacity
        held.update({n: times * k for n, k in lengths.items()})
    assert held == Counter(sizes)
    return sum(times for times, _ in plan)


def test_small_plans_are_the_best_possible():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.randrange(6, 30)
        sizes = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 9))]
        least = packing.least_sequences(counts_of(sizes, capacity))
        assert least <= fewest(sizes, capacity) == sequences_of(sizes, capacity)


def test_large_plans_are_close_to_the_bound():
    rng = random.Random(6)
    sizes = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000)]
    least = packing.least_sequences(counts_of(sizes, 1024))
    assert sequences_of(sizes, 1024) <= 1.002 * least
    assert sequences_of([7] * 1_000_000, 1024) == -(-1_000_000 // 146)


def test_documents_are_whole_again(spark, make_docs, tokenizer, odd_texts):
    plain = Tokenizer.from_file(tokenizer)
    texts = [*odd_texts, *odd_texts, *(f"word {k} " * (k % 90) for k in range(300)), "long text " * 90_000]
    packed = packing.pack_documents(make_docs(enumerate(texts)).repartition(5), tokenizer, 64, keep_ids=True)
    rows = packed.collect()
    of, places = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.input_ids, "<u4").tobytes())
    for k, text in enumerate(texts):
        pieces = sorted(of[k], key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [i for r in pieces for i in r.input_ids] == ids
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64
    joined = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id].input_ids[r.offset:r.offset + r.length] == r.input_ids
        assert r.offset in joined[r.sequence_id].starts


def test_no_documents(spark, make_docs, tokenizer):
    assert packing.pack_documents(make_docs([]), tokenizer).collect() == []
