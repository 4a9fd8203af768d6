import random
import re
import string
from collections import Counter

from cardwatch.llm import quality


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(k, k + 8))
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), failed)


def prose(rng, n):
    """Made-up prose: words of varying length from a wide vocabulary."""
    syllables = ["the", "an", "tion", "er", "ou", "st", "ing", "re", "ha", "ble", "or", "ti", "wh", "es"]
    return " ".join("".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3)))) for _ in range(n))


def texts():
    rng = random.Random(5)
    few = [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 15, 16, 40)]
    passage = prose(rng, 12)
    return [prose(rng, 30), prose(rng, 4000), f"{passage} x {passage} {prose(rng, 100)}", "a\na\n a\n\n\na \na b",
            "## $% <b>|&*", "\x1c \x85 word\x0bword"] + few


def test_counts(spark, make_docs, odd_texts):
    rows = list(enumerate(odd_texts + texts()))
    found = quality.quality_counts(make_docs(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:7] == expected_counts(rows[r.doc_id][1]), rows[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_compression_bands(spark, make_docs):
    rng = random.Random(7)
    noise = lambda n: " ".join("".join(rng.choices(string.printable[:94], k=60)) for _ in range(n))
    good = {n: prose(rng, n) for n in (25, 60, 200, 800, 3000, 20000)}
    numbered = " ".join(f"item{k % 10} has price {k}" for k in range(2000))
    bad = {1: noise(40), 2: noise(400), 3: numbered, 4: prose(rng, 1500) + " " + numbered}
    rows = quality.quality_counts(make_docs([*good.items(), *bad.items()])).collect()
    assert {r.doc_id for r in rows if r.kept} == set(good)


def test_kept_documents_keep_their_columns(spark, make_docs, odd_texts):
    rng = random.Random(9)
    docs = make_docs([*enumerate(odd_texts), (50, prose(rng, 100)), (50, prose(rng, 100)), (None, prose(rng, 90))])
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 50, 50]
    assert quality.keep_good(make_docs([])).count() == 0
