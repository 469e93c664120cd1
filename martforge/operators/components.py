"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until every node points straight at the
smallest node it can reach.  A round has two steps, each a combinable minimum
followed by a join on the node: first every node hands its larger neighbours
to the smallest one it knows, then every node joins its own smaller
neighbours to the smallest of them.  The number of rounds grows with the
logarithm of the longest chain, not with its length, and no task ever needs
all neighbours of a node at once: minima combine before the shuffle, and
adaptive execution splits a join key that holds many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b, rewritten by one round of both steps."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _smallest(both).select("a", F.least("a", "m").alias("m"))
    larger = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    lowest = _smallest(larger)
    return (larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                    .alias("link"))
            .select("link.*").where(F.col("a") != F.col("b")).distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` for every node that has a link to another.

    ``component`` is the smallest node reachable, the node itself included.
    Both columns share one orderable type.  Links with a null end and links
    from a node to itself are ignored; repeated links count once; no links
    give no rows.  Every round is written with ``checkpoint()``.
    """
    a, b = F.col(left), F.col(right)
    links = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, links = now, _toward_minimum(links).checkpoint()
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
