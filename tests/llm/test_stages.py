"""What holds for every stage that keeps documents with all their columns."""

from pyspark.sql import functions as F

from cardwatch.llm import disclosure, edit_matching, minhash, quality
from cardwatch.llm.tables import stored

#: Names that the stages use for columns of their own.
CLASHING = ["key", "row", "spans", "found", "terms", "node", "kept", "digest", "component_id", "text_key", "_id", "_key", "d", "m"]

STAGES = {
    "quality": lambda docs, items: quality.keep_good(docs),
    "near duplicates": lambda docs, items: minhash.drop_near_duplicates(docs),
    "decontamination": edit_matching.drop_leaks,
    "personal data": lambda docs, items: disclosure.sanitise(docs, stored(disclosure.mark(docs), "marked")),
}


def test_columns_of_any_name_pass_through(spark, make_docs):
    prose = [" ".join(f"{w}{k}" for w in ("river", "stone", "cloud", "maple", "lantern") for k in range(n, n + 9))
             for n in (0, 100, 200)]  # made-up documents, one with a made-up address
    docs = make_docs([(1, prose[0]), (2, prose[0]), (3, prose[1] + " write to ann@example.org"), (4, prose[2]), (5, None)])
    items = spark.createDataFrame([(1, prose[2][20:120])], "item_id long, text string")
    named = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))
    for stage, run in STAGES.items():
        plain = {r.doc_id: r.text for r in run(docs, items).collect()}
        result = run(named, items)
        assert result.columns == named.columns, stage
        rows = result.collect()
        assert {r.doc_id: r.text for r in rows} == plain, stage
        assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in CLASHING), stage
