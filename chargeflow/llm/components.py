"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.tables import written


def _to_smallest(links: DataFrame, keep) -> DataFrame:
    """Link the kept neighbours ``b`` of each node ``a`` to the smallest of ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    return (links.join(smallest, F.col("a") == F.col("node")).filter(keep)
            .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b"))


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint).

    A component is named by its smallest node.  Alternating star contraction:
    each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours, until each component is a star.  A hub is a row per
    link throughout, never a group in one task.
    """
    both = lambda t: t.select("a", "b").union(t.select(F.col("b").alias("a"), F.col("a").alias("b")))
    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .filter("a <> b").distinct(), f"{name}_0")
    state, step = None, 0
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state, step = seen, step + 1
        larger = _to_smallest(both(current), F.col("b") > F.col("a")).distinct()
        smaller = _to_smallest(larger, F.lit(True))
        own = larger.groupBy("a").agg(F.min("b").alias("b"))
        current = written(smaller.union(own).distinct(), f"{name}_{step}")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
