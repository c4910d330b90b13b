"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.workspace import staged


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """Replace every parent by the end of its chain. `parents`: node, parent; roots are their own parents."""
    moved = True
    while moved:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = staged(parents.join(up, "parent").select("node", F.col("grandparent").alias("parent"), (F.col("parent") != F.col("grandparent")).alias("moved")), "roots")
        moved = not parents.filter("moved").isEmpty()
        parents = parents.select("node", "parent")
    return parents


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    `links` has the columns a and b and should be a stored table. In each round every node takes the
    smallest label around it, and labels are followed to their ends, so chains shorten quickly.
    """
    both = staged(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent"))
    while True:
        labels = follow_to_roots(labels)
        near = both.join(labels.select(F.col("node").alias("b"), F.col("parent").alias("other")), "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        # A root moves below the smallest label that any of its members sees.
        seen = labels.join(near, "node").groupBy("parent").agg(F.min("other").alias("lower")).filter("lower < parent")
        seen = staged(seen, "merges")
        if seen.isEmpty():
            return labels.select("node", F.col("parent").alias("component"))
        labels = labels.join(seen, "parent", "left").select("node", F.coalesce("lower", "parent").alias("parent"))
