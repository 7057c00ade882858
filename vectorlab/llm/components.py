"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from undirected links ``a, b``.

    Returns ``id, component``. Every round ties each id's larger neighbours to its
    smallest one, then its neighbours to that, until all links are stars; the number of
    rounds grows with the logarithm of the longest path. Links and ids stay distributed,
    and an id with many links is combined before the shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = edges.distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours of every id go to the smallest id around it.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        # Every id and its smaller neighbours go to the smallest of them.
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lower, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = small.where("a <> b").distinct().checkpoint()
        changed = new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty()
        edges = new
        if changed:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
