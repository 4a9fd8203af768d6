"""Proofs against a plain Merkle tree over the same rows."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from cardwatch.llm import merkle

DDL = "doc_id long, source string, text string, members string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[1], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level, at, value):
    """Hash ``level`` to its last node; the siblings of node ``at`` and what it folds to with ``value`` in its place."""
    siblings = []
    while len(level) > 1:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        k = at % 16
        siblings += run[:k] + run[k + 1:]
        value = digest("".join(run[:k] + [value] + run[k + 1:]))
        level = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        at //= 16
    return level[0], siblings, value


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {}
    for s in names:
        of = sorted(((r[0] is not None, r[0] or 0, leaf_of(r, r[2]), leaf_of(r, changed(r))), r[0]) for r in groups[s])
        leaves[s] = [(x[0][2], x[0][3], x[1]) for x in of]
    subroots = [climb([x[0] for x in leaves[s]], 0, "")[0] for s in names]
    out = []
    for k, s in enumerate(names):
        for i, (leaf, claimed, doc_id) in enumerate(leaves[s]):
            subroot, below, value = climb([x[0] for x in leaves[s]], i, claimed)
            root, above, value = climb(subroots, k, value)
            out.append((doc_id, leaf, subroot, root, digest("".join(below + above)), value, value == root))
    return out


def changed(row):
    return row[2] and row[2].replace("E", "e")


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, DDL)
    digest_of = lambda text: merkle.leaf_digest([F.col("doc_id"), F.col("source"), text])
    return merkle.prove(docs.withColumn("leaf", digest_of(F.col("text")))
                        .withColumn("claimed", digest_of(F.replace("text", F.lit("E"), F.lit("e"))))).collect()


def same(found, rows):
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_proofs_of_many_sources(spark):
    rows = [(k, "hot", f"tExt {k}" if k % 7 else f"text {k}", "x") for k in range(1200)]
    rows += [(5000 + k, "é", "Été E", None) for k in range(17)] + [(6000 + k, "b", "b", None) for k in range(16)]
    rows += [(7000 + k, f"single {k}", "onE" * (k % 2), None) for k in range(20)]
    rows += [(8000, None, None, None), (None, None, "E", None), (None, None, None, None), (8001, "", "", None)]
    rows += [(8002, "twice", "samE", "y")] * 3 + [(8002, "twice", "other", "y"), (8003, "long", "wordE " * 200_000, None)]
    found = proofs(spark, rows)
    same(found, rows)
    assert {r.verified for r in found} == {True, False}


def test_few_rows(spark):
    assert proofs(spark, []) == []
    for rows in ([(1, "a", "E", None)], [(1, "a", "x", None), (2, "a", "E", None)],
                 [(1, "a", "x", None), (2, None, "E", None)], [(k, "a", "E", None) for k in range(17)]):
        same(proofs(spark, rows), rows)
