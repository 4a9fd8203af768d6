import random

from cardwatch.llm import edit_matching as em


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for k, b in enumerate(text):
            new.append(min(row[k] + (a != b), row[k + 1] + 1, new[k] + 1))
        row = new
    return min(row)


def test_distance_equals_the_plain_table():
    rng = random.Random(4)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randrange(0, 120)))
        assert em.distance_within(item, text) == plain_distance(item, text)


def edited(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "z", text[k] + "q"]) + text[k + 1:]
    return text


def sample():
    """Made-up benchmark items, and documents with edited copies of them."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(n))
    items = [(k, prose(rng.randrange(12, 60))) for k in range(12)] + [(50, "too short"), (51, None), (None, prose(30)),
                                                                     (52, "")]
    docs = [(0, None), (1, ""), (2, prose(3000))]
    for k in range(40):
        _, item = items[rng.randrange(12)]
        passage = edited(rng, item, rng.randrange(0, len(item) // 8))
        docs.append((10 + k, f"{prose(rng.randrange(60))} {passage.upper()}\n\n{prose(rng.randrange(60))}"))
    docs += [(10, docs[3][1]), (90, items[3][1]), (91, f"{items[4][1]} {edited(rng, items[4][1], 3)} {items[5][1]}")]
    return items, docs


def test_leaks_equal_a_search_of_every_pair(spark, make_docs, monkeypatch):
    items, docs = sample()
    expected = sorted((d, i, distance) for d, text in docs for i, raw in items
                      if i is not None and len(item := em.normal(raw)) >= em.LEAST_CHARS
                      and (distance := plain_distance(item, em.normal(text))) <= int(em.EDIT_SHARE * len(item)))
    assert len(expected) > 15
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = make_docs(docs)
    assert sorted(map(tuple, em.find_leaks(frame, benchmark).collect())) == expected
    monkeypatch.setattr(em, "ITEM_BYTES", 900)  # several slices
    assert sorted(map(tuple, em.find_leaks(frame, benchmark).collect())) == expected
    kept = em.drop_leaks(frame, benchmark)
    assert kept.schema == frame.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in {e[0] for e in expected})


def test_short_items_are_found_as_whole_words(spark, make_docs):
    # Made-up items and documents.
    items = [(1, "Who wrote Hamlet?"), (2, "art"), (3, "今天天气很好"), (4, "name the largest moon of saturn")]
    docs = [(1, "Quiz: who  wrote hamlet? Nobody knows"), (2, "a party of artists"), (3, "modern art."),
            (4, "我说今天天气很好吗"), (5, "now name the largest moons of saturn"), (6, "rename the largest moon of saturn"),
            (7, "surname the largest moon of saturnalia"), (8, "who wrote hamlets")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, em.find_leaks(make_docs(docs), benchmark).collect()))
    assert found == [(1, 1, 0), (3, 2, 0), (4, 3, 0), (5, 4, 1), (8, 1, 1)]
    assert sorted(r.doc_id for r in em.drop_leaks(make_docs(docs), benchmark).collect()) == [2, 6, 7]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs([(1, "text")])
    assert em.find_leaks(docs, none).count() == 0
    assert em.drop_leaks(docs, none).count() == 1
    assert em.find_leaks(make_docs([]), spark.createDataFrame([(1, "word " * 30)], none.schema)).count() == 0
