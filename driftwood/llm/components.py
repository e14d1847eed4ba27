"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    """A checksum of a set of links that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (longs): the
    component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then ties its smaller neighbours and
    itself to the smallest. Both shorten all paths at once, so long chains
    need few steps; each step's links are stored, so that a lost executor
    costs one step. A hot node's links meet only in joins and partial minima.
    Nodes are as many as the links allow, so the hints keep them out of the
    driver, where Spark would gather them for a broadcast.
    """
    now = stored(links.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .distinct(), "components")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("lo", "hi")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        outward = stored(both.join(smallest.hint("merge"), "node").filter("other > node")
                         .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct(),
                         "components")
        least = outward.groupBy("hi").agg(F.min("lo").alias("least"))
        inward = (outward.join(least.hint("merge"), "hi").filter("lo != least").select("lo", "least")
                  .union(least.select("hi", "least")).distinct().toDF("hi", "lo"))
        now, before = stored(inward, "components"), state
        state = _state(now)
        if state == before:
            break
    return (now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(now.select("lo", "lo").distinct()))
