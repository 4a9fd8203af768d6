import os
import random
from collections import Counter
from math import log

import numpy as np
import pytest

from cardwatch.llm import language, queries, toxicity


@pytest.fixture(scope="session")
def pieces_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_segmentations(word, pieces, p):
    """The word's probability, summed over every segmentation one by one."""
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        k = pieces.get(word[:n], language.UNKNOWN if n == 1 else None)
        if k is not None:
            total += p[k] * all_segmentations(word[n:], pieces, p)
    return total


def test_forward_sums_all_segmentations(pieces_file):
    pieces = language.vocabulary(pieces_file)
    p = np.random.default_rng(1).random((len(pieces) + 2, 2))
    p[language.NONE] = 0
    scores = language.WordScores(p, pieces)
    words = ["the", "nation", "übergabe", "x漢字", "a", "élan", "government", "transportation"]
    scores.add(set(words))
    for w in words:
        for lang in (0, 1):
            expected = log(all_segmentations(" " + w, pieces, p[:, lang]))
            assert abs(scores.scores[scores.numbers[w], lang] - expected) < 1e-4


def test_long_words_are_summed_over_all_segmentations(pieces_file):
    pieces = language.vocabulary(pieces_file)
    p = np.random.default_rng(2).random((len(pieces) + 2, 1)) / 100
    p[language.NONE] = 0
    scores = language.WordScores(p, pieces)
    word = "donaudampfschifffahrtsgesellschaft" * 20  # made up; its probability is below the least double
    scores.add({word})
    # The same sum with exact integers instead of doubles, scaled by 2^60 for each letter.
    numbers = [int(x * 2**60) for x in p[:, 0]]
    ends = [1]
    for j in range(1, len(word) + 2):
        run = f" {word}"[:j]
        ends.append(sum(ends[j - n] * numbers[k] << 60 * (n - 1) for n in range(1, min(j, 20) + 1)
                        if (k := pieces.get(run[-n:], language.UNKNOWN if n == 1 else None)) is not None))
    assert abs(scores.scores[0, 0] - (log(ends[-1]) - 60 * (len(word) + 1) * log(2))) < 0.01


def test_sample_keeps_rare_languages(spark):
    rows = spark.createDataFrame([(k, "en" if k % 500 else "is", "text") for k in range(5000)],
                                 "doc_id long, lang string, text string")
    found = {r.lang: r["count"] for r in queries.in_sample_of_each(rows, "lang", 100).groupBy("lang").count().collect()}
    assert found["is"] == 10 and 60 < found["en"] < 140


def test_learning_raises_the_likelihood(pieces_file, monkeypatch):
    pieces = language.vocabulary(pieces_file)
    counts = Counter({"station": 3000, "nation": 2000, "ration": 1200, "at": 4000, "on": 900})

    def likelihood(passes):
        monkeypatch.setattr(language, "PASSES", passes)
        scores = language.WordScores(language.learn_pieces(counts, pieces)[:, None], pieces)
        scores.add(set(counts))
        return sum(n * float(scores.scores[scores.numbers[w], 0]) for w, n in counts.items())
    assert likelihood(1) < likelihood(2) < likelihood(5)


def test_languages_of_odd_texts(spark, make_docs, pieces_file, odd_texts):
    learned = spark.createDataFrame([("en", "the house and the garden of words"), ("de", "das Haus und der Garten"),
                                     (None, "rien"), ("fr", None)], "lang string, text string")
    model = language.learn(learned, pieces_file)
    assert model[0] == ["de", "en"]
    rows = language.identify(make_docs(enumerate(odd_texts)), model, pieces_file).collect()
    for r in rows:
        letters = any(c.isalpha() for c in odd_texts[r.doc_id] or "")
        assert (r.lang_pred == "und") != letters and 0 <= r.score <= 1
    assert language.identify(make_docs([(1, "½ ²")]), model, pieces_file).first().lang_pred == "und"
    nothing = language.learn(learned.limit(0), pieces_file)
    assert {r.lang_pred for r in language.identify(make_docs([(1, "a b")]), nothing, pieces_file).collect()} == {"und"}
    assert language.identify(make_docs([]), model, pieces_file).count() == 0


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def toxic_sample(rng, n):
    """Made-up documents; a harmful one has the pair 'you fool' somewhere, a harmless one may have either word."""
    rows = []
    for k in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 400))]
        place = rng.randrange(len(words))
        toxic = k % 5 == 0
        words[place:place] = ["you", "fool"] if toxic else rng.choice((["you"], ["fool"], []))
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_toxicity_is_learned_from_word_pairs(spark, make_docs):
    rows = toxic_sample(random.Random(1), 2500)
    labelled = spark.createDataFrame(rows[:2000] + [(9000, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(labelled)
    assert len(model[0]) < 20_000
    held_out = {k: toxic for k, _, toxic in rows[2000:]}
    scores = toxicity.score(make_docs([(k, t) for k, t, _ in rows[2000:]]), model).collect()
    assert np.mean([(r.score >= 0.5) == held_out[r.doc_id] for r in scores]) > 0.95


def test_toxicity_of_odd_texts(spark, make_docs, odd_texts):
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    rows = toxicity.score(make_docs(enumerate(odd_texts)), toxicity.learn(labelled)).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(make_docs([]), toxicity.learn(labelled)).count() == 0
