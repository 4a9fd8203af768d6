import math
import random
import re

from cardwatch.llm import disclosure
from cardwatch.llm.tables import stored

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(spans))


# Made-up personal data.
TEXTS = [None, "", "plain words", "write to ann.b@mail.example.com or x@y.z_c@d.ef, a@b", "é😀 +1 (499) 555-6503 ok",
         "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 0010.1.1.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+4111111111111111 9 +12", "@@a@b.c@d.e", "1" * 5000, "a" * 5000 + "@b.cd", "1 2 " * 4000, "+1 (" * 300,
         "x@y.z" * 50, "a@b.c\n1.1.1.1\n+49 30 1234567\n5500 0000 0000 0004", "٣.٣.٣.٣ 1.2.3.٤"]


def run(docs):
    return disclosure.find_personal_data(docs, stored(disclosure.mark(docs), "marked"))


def test_patterns_find_what_plain_search_finds(spark, make_docs):
    rows = {r.doc_id: r for r in run(make_docs(enumerate(TEXTS))).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert rows[k].base == expected(text), text
        assert rows[k].n_email == expected(text).count("email")
        assert rows[k].n_card == expected(text).count("card")


def disclosed_corpus():
    """Made-up documents in which one rare word keeps appearing beside one address."""
    rows = [(k, f"common words number{k} here the skipper writes from bo@sea.example every week{k}") for k in range(6)]
    rows += [(100 + k, f"common words about the every week here from item{k}") for k in range(200)]
    copies = "the lonely anagram sits by jo@hill.example today"
    return rows + [(400 + k, copies) for k in range(9)]


def test_terms_that_give_an_address_away(spark, make_docs):
    docs = make_docs(disclosed_corpus())
    text_of = dict(disclosed_corpus())
    for r in run(docs).collect():
        terms = [text_of[r.doc_id][int(a):int(b)] for kind, a, b in (s.split(":") for s in r.spans.split(",") if s)
                 if kind == "term"]
        assert terms == (["skipper", "writes"] if r.doc_id < 6 else []), r


def test_terms_are_found_at_any_distance_and_in_every_document(spark, make_docs):
    # Made-up documents: a rare name far from an address, twice in a text, and once without the address.
    filler = "common words about the every week here from item " * 12
    rows = [(k, f"Skipper {filler} day{k} bo@sea.example {filler} skipper") for k in range(6)]
    rows += [(50, "common words about the Skipper here")] + [(100 + k, filler) for k in range(200)]
    docs = make_docs(rows)
    texts = {r.doc_id: r.text for r in disclosure.sanitise(docs, stored(disclosure.mark(docs), "marked")).collect()}
    assert texts == {k: re.sub("(?i)skipper", "[TERM]", t).replace("bo@sea.example", "[EMAIL]") for k, t in rows}
    spans = {r.doc_id: r.spans for r in run(docs).collect()}
    assert spans[50] == "term:23:30" and spans[0].count("term") == 2 and spans[100] == ""


def test_sanitised_texts(spark, make_docs):
    rows = disclosed_corpus() + [(None, "call +49 30 1234567!"), (7000, None), (7001, "same"), (7001, "same")]
    docs = make_docs(rows)
    clean = disclosure.sanitise(docs, stored(disclosure.mark(docs), "marked"))
    assert clean.columns == docs.columns
    found = {(r.doc_id, r.text) for r in clean.collect()}
    assert clean.count() == len(rows)
    assert (0, "common words number0 here the [TERM] [TERM] from [EMAIL] every week0") in found
    assert {(None, "call [PHONE]!"), (7000, None), (7001, "same"), (105, dict(rows)[105])} <= found


def test_no_documents(spark, make_docs):
    docs = make_docs([])
    assert run(docs).count() == 0
    assert disclosure.sanitise(docs, disclosure.mark(docs)).count() == 0


def test_main_path_has_no_python(spark, make_docs):
    plan = run(make_docs([(1, "a@b.c")]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
    assert "CartesianProduct" not in plan


def test_disclosing_terms_equal_a_plain_count(spark, make_docs):
    # Made-up documents, short enough that all of a text surrounds its address; some names keep to one address.
    rng = random.Random(3)
    words = [f"word{k}" for k in range(25)]
    rows = []
    for k in range(300):
        person = rng.randrange(12)
        text = rng.sample(words, 4)
        if person < 6:
            text += [f"p{person}@sea.example"] + ([f"name{person}"] if rng.random() < 0.9 else [])
        elif rng.random() < 0.2:
            text += [f"name{person - 6 if rng.random() < 0.3 else 2}"]
        rng.shuffle(text)
        rows.append((k, " ".join(text)))
    texts = [t for _, t in rows]
    expected = set()
    for entity in {w for t in texts for w in t.split() if "@" in w}:
        having = [t for t in texts if entity in t.split()]
        for term in {w for t in having for w in t.split() if "@" not in w}:
            both = [t for t in having if term in t.split()]
            revealed = math.log(len(texts) * len(both) / (len(having) * sum(term in t.split() for t in texts)))
            if (len(set(both)) >= disclosure.LEAST_CONTEXTS
                    and revealed >= disclosure.DISCLOSED * math.log(len(texts) / len(having))):
                expected.add(term)
    marked = stored(disclosure.mark(make_docs(rows)), "marked")
    assert {r.term for r in disclosure.disclosing_terms(marked).collect()} == expected
    assert 2 <= len(expected) < 6


def test_long_texts_and_columns_with_known_names(spark):
    # A made-up log with 20,000 addresses; its other columns have names that the steps use themselves.
    log = "".join(f"{'é ' * (k % 50)} u{k}@x.example 10.0.0.{k % 200}\n" for k in range(20_000))
    docs = spark.createDataFrame([(1, log, "a", 2, "b"), (2, None, "c", 3, None)],
                                 "doc_id long, text string, spans string, key int, terms string")
    assert {r.doc_id: r.base for r in run(docs).collect()} == {1: expected(log), 2: ""}
    clean = {r.doc_id: r for r in disclosure.sanitise(docs, stored(disclosure.mark(docs), "marked")).collect()}
    found = re.sub(r"10\.0\.0\.[0-9]+", "[IP]", re.sub(r"u[0-9]+@x\.example", "[EMAIL]", log))
    assert clean[1].text == found and (clean[1].spans, clean[1].key, clean[1].terms) == ("a", 2, "b")
