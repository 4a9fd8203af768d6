"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row is a leaf. Within a source, leaves stand in ascending order of their
id, and every ``FAN`` consecutive nodes are hashed to their parent until one, the
subroot, remains; the subroots are hashed to the root in the same way. The levels
are stored as rows that name their parent.

To prove a row, a recursive query climbs from it to the root, gathers the
siblings at every level and folds the row's hash with them. The leaves of one run
share all siblings above it, so they climb as one row with the distinct hashes
that the run folds to, as bytes. A node that many runs
pass through is stored once for every ``CLIMBERS`` of them, so that no key of the
climb gathers more than a few rows however large the dataset is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

FAN = 16
CLIMBERS = 64
ROOT_TREE = 0  # the tree over the subroots; the sources' own trees are numbered from 1

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT run, hashes, X'' AS shared, subroot, parent, spot, copies FROM {{runs}}
    UNION ALL
    SELECT run, transform(hashes, h -> unhex(sha2(concat(before, lower(hex(h)), behind), 256))),
           concat(shared, unhex(before), unhex(behind)), subroot, parent, spot, copies
    FROM (SELECT c.run, c.hashes, c.shared, coalesce(c.subroot, n.subroot) AS subroot, n.parent, n.spot, n.copies,
                 array_join(slice(n.children, 1, c.spot), '') AS before,
                 array_join(slice(n.children, c.spot + 2, {FAN}), '') AS behind
          FROM climb c JOIN {{nodes}} n ON n.node = c.parent AND n.copy = pmod(c.run, c.copies))
)
SELECT run, hashes AS roots, shared, subroot FROM (SELECT * FROM climb LIMIT ALL) WHERE parent IS NULL
"""


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def _in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` among those of their ``tree``, from 0, and the tree's ``total``.

    A tree's rows are numbered by many tasks: each counts its own stretch, and
    the stretches' sizes say where each begins.
    """
    dealt = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("stretch", F.spark_partition_id())
                   .withColumn("at", F.monotonically_increasing_id()), "in-order")
    sizes = dealt.groupBy(tree, "stretch").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy(tree).orderBy("stretch")) - F.col("n")
    starts = sizes.select(tree, "stretch", (earlier - F.col("first")).alias("shift"),
                          F.sum("n").over(Window.partitionBy(tree)).alias("total"))
    return (dealt.join(starts, [tree, "stretch"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("stretch", "at", "shift"))


def _named(tree: Column, height: int, place: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(height), place.cast("string"))


def _level(nodes: DataFrame, height: int, sources: int) -> DataFrame:
    """``nodes`` of one height with their name and, unless they are the root, their parent and spot below it."""
    within, is_subroot = F.col("total") > 1, (F.col("total") == 1) & (F.col("tree") != ROOT_TREE)
    beside = F.when(within, F.col("place")).when(is_subroot & F.lit(sources > 1), F.col("tree") - 1)
    up = F.floor(beside / FAN)
    parent = F.when(within, _named(F.col("tree"), height + 1, up)).otherwise(_named(F.lit(ROOT_TREE), 1, up))
    return nodes.select(
        "*", _named(F.col("tree"), height, F.col("place")).alias("node"),
        F.when(beside.isNotNull(), parent).alias("parent"), (beside % FAN).cast("int").alias("spot"),
        F.when(is_subroot, F.col("digest")).alias("subroot"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes above those that are not the last of their tree."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
    return (nodes.where("total > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("up"))
            .agg(F.ceil(F.first("total") / FAN).alias("total"), F.sum("climbers").alias("climbers"),
                 children.alias("children"))
            .select("tree", F.col("up").alias("place"), "total", "climbers", "children",
                    F.sha2(F.array_join("children", ""), 256).alias("digest")))


def _heights(total: int) -> int:
    """How often ``total`` nodes must be hashed together until one remains."""
    steps = 0
    while total > 1:
        total, steps = -(-total // FAN), steps + 1
    return steps


def prove(leaves: DataFrame) -> DataFrame:
    """Hashes, proof and verdict of every leaf.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the hash in the manifest) and
    ``claimed`` (that of the row at hand). The result has ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (of all siblings from the leaf up, left
    to right), ``folded_root`` (the root that ``claimed`` and the siblings give) and
    ``verified``, whether that is the root.

    A source of null comes first, as does a ``doc_id`` of null; rows with equal ids
    stand in the order of their hashes, and repeated rows are leaves of their own.
    Other columns are ignored. No leaves give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    placed = _in_order(leaves.select(tree.alias("name"), "doc_id", "leaf", "claimed"), "name",
                       ["doc_id", "leaf", "claimed"])
    names = _in_order(placed.groupBy("name").agg(F.first("total").alias("leaves"))
                      .withColumn("all", F.lit(0)), "all", ["name"])
    names = stored(names.select("name", "leaves", (F.col("place") + 1).alias("tree")), "trees")
    sources, largest = names.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    if not sources:
        return leaves.sparkSession.createDataFrame([], (
            "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
            "verified boolean"))

    # Runs of leaves. A source's only leaf is its subroot as it stands.
    member = F.struct("place", "doc_id", "leaf", "claimed")
    run = (placed.groupBy("name", F.floor(F.col("place") / FAN).alias("up"))
           .agg(F.sort_array(F.collect_list(member)).alias("members"), F.first("total").alias("leaves"))
           .join(names.select("name", "tree"), "name"))
    hashes = F.transform("members", lambda m: m["leaf"])
    siblings = lambda i: (F.array_join(F.slice("hashes", 1, i), ""), F.array_join(F.slice("hashes", i + 2, FAN), ""))
    folded = F.transform("members", lambda m, i: F.sha2(F.concat(siblings(i)[0], m["claimed"], siblings(i)[1]), 256))
    alone = F.col("leaves") == 1
    bottom = _level(run.withColumn("hashes", hashes).select(
        "tree", F.col("up").alias("place"), F.ceil(F.col("leaves") / FAN).alias("total"), "members", "hashes",
        F.lit(1).cast("long").alias("climbers"),
        F.when(alone, F.col("hashes")[0]).otherwise(F.sha2(F.array_join("hashes", ""), 256)).alias("digest"),
        F.when(alone, F.array(F.col("members")[0]["claimed"])).otherwise(folded).alias("folded")), 1, sources)
    bottom = stored(bottom.withColumn("run", F.monotonically_increasing_id()), "manifest-runs")

    columns = ["tree", "place", "total", "climbers", "digest", "subroot"]
    level, levels = bottom, []
    for height in range(2, _heights(largest) + 1):
        level = stored(_level(_parents(level), height, sources), "manifest-level")
        levels.append(level)
    subroots = bottom.select(columns)
    for level in levels:
        subroots = subroots.union(level.select(columns))
    level = subroots.where("subroot is not null").select(
        F.lit(ROOT_TREE).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(sources).cast("long").alias("total"), "climbers", "digest")
    root = level
    for height in range(1, _heights(sources) + 1):
        level = root = stored(_level(_parents(level), height, sources), "manifest-level")
        levels.append(level)
    root = root.first()["digest"]

    climbs = _climbed(bottom, levels)
    own = F.concat(*siblings(F.col("i")))
    which = F.array_position(F.array_distinct("folded"), F.get("folded", F.col("i"))) - 1
    return (bottom.select("run", "members", "hashes", "folded").join(climbs, "run")
            .select("folded", "roots", "shared", "subroot", "hashes", F.posexplode("members").alias("i", "m"))
            .select("m.doc_id", "m.leaf", "subroot", F.lit(root).alias("root"),
                    F.sha2(F.concat(own, F.lower(F.hex("shared"))), 256).alias("proof_sha256"),
                    F.lower(F.hex(F.get("roots", which.cast("int")))).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _climbed(bottom: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The roots that every run's hashes lead to, the siblings above it and its subroot."""
    hashes = F.transform(F.array_distinct("folded"), F.unhex)
    runs = bottom.select("run", hashes.alias("hashes"), "subroot", "parent", "spot")
    if not levels:  # one run or one leaf is all there is
        return runs.select("run", F.col("hashes").alias("roots"), F.lit(b"").alias("shared"), "subroot")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    copies = F.ceil(F.col("climbers") / CLIMBERS)
    above = nodes.select(F.col("node").alias("parent"), copies.alias("copies"))
    linked = stored(nodes.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
                    .select("node", "copy", "parent", "spot", "subroot", "children")
                    .join(above, "parent", "left"), "manifest-nodes")
    start = stored(runs.join(above, "parent", "left"), "manifest-climb")
    return bottom.sparkSession.sql(CLIMB, runs=start, nodes=linked)
