import random
import re
from itertools import combinations

from cardwatch.llm import minhash


def shingle_set(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))


def expected_components(rows):
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            label[root(a)] = root(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[root(k)] = min(doc_id, least.get(root(k), doc_id))
    return {doc_id: (len(sets[k]), least[root(k)]) for k, (doc_id, _) in enumerate(rows)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def sample(rng, families=12):
    """Made-up documents: families of edited copies around the limit, exact copies, and short texts."""
    texts = []
    for _ in range(families):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 300))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 18)) for _ in range(rng.randrange(1, 16))]
        texts += [texts[-1]] * rng.randrange(3)
    texts += ["A b c", "a  B\tc", "a b", "", " \n", "É é", "é é"]
    rng.shuffle(texts)
    return [(3 * k + 5, t) for k, t in enumerate(texts)]


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}


def test_components_equal_those_of_all_pairs(spark, make_docs):
    rows = sample(random.Random(1))
    assert found(make_docs(rows)) == expected_components(rows)


def test_large_families_are_split_into_blocks(spark, make_docs, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    rows = sample(random.Random(2), families=5)
    assert found(make_docs(rows)) == expected_components(rows)


def test_one_document_of_each_group_stays(spark, make_docs):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text), (2, text + " more"), (2, text + " more"), (3, None), (4, ""), (None, text), (5, "other"),
            (5, "other")]
    docs = make_docs(rows)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, text), (3, None), (4, ""), (0, text), (5, "other")], key=str)
    by_row = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()]
    assert sorted(by_row, key=str) == sorted(
        [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (4, 4, True), (None, None, True), (5, 5, True),
         (5, 5, True)], key=str)


def test_no_documents(spark, make_docs):
    assert minhash.near_duplicates(make_docs([])).count() == 0
    assert minhash.drop_near_duplicates(make_docs([])).count() == 0


def test_texts_that_share_an_id_are_judged_by_themselves(spark, make_docs):
    text = " ".join(f"w{k}" for k in range(40))
    other = " ".join(f"v{k}" for k in range(40))
    kept = minhash.drop_near_duplicates(make_docs([(1, text), (2, text + " more"), (2, other), (3, other + " more")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (2, other)]
