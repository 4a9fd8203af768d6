"""Connected components of graphs too large for one machine.

The alternating star method (Kiveris et al., 2014): each round ties the larger
neighbours of every node, then its smaller ones, to its smallest neighbour. That
keeps components and shortens paths, chains included, until every component is
a star around its smallest node, after a number of rounds that grows with the
logarithm of the longest path. A hub's neighbours are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.hot_keys import join_table
from cardwatch.sources.tables import staged


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller end."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a``, ``b``.

    Nodes may be of any type with an order. Links to oneself and repeated links
    do no harm; a node that has no other link is not in the result.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = staged(_downward(links), "links")
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = staged(join_table(both.where("b > a"), least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (join_table(large, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        links = staged(_downward(small), "links")
        before, now = now, state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
