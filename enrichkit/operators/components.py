"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has the columns ``a`` and ``b`` of one sortable type; direction, repeats and
    links of a node to itself don't matter.  Returns ``node`` and ``label``
    for each node that has a link to another.

    Every round first hangs the larger neighbours of a node, then its smaller
    ones, below the smallest node among them.  Chains shorten by a constant
    factor, so rounds grow with the logarithm of the longest chain, and no
    step gathers a component in one place: a node's smallest neighbour is an
    aggregate that combines before the shuffle.
    """
    links = stored(_downward(links), "links")
    before = None
    while True:
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = after
        links = stored(_hang_smaller(_hang_larger(links)), "links")


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return _downward(larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(moved.unionByName(low.withColumnRenamed("low", "b")))
