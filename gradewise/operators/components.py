"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): (node, root).

    Alternates two steps that replace links by links to the smallest neighbour
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each
    step keeps all nodes connected and adds no links, and the links end as one
    star per component after a number of rounds that grows with the logarithm of
    the graph. Links of a node with itself are ignored.
    """
    stars = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a != b").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))"))
                       .first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("root"))
        wide = (both.join(least, "a").where("b > a")
                    .select(F.col("b").alias("a"), F.least("a", "root").alias("b")).distinct())
        wide = checkpoint(wide)
        least = wide.groupBy("a").agg(F.min("b").alias("root"))
        stars = checkpoint(wide.join(least, "a")
                               .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                                         F.struct(F.col("b").alias("a"),
                                                                  F.col("root").alias("b"))))
                                       .alias("link"))
                               .select("link.*").where("a != b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
