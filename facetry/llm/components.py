"""Connected components of large graphs by alternating star contraction.

Edges are kept as (node, lower node). In turn, all higher neighbours and all
lower neighbours of each node are linked to the lowest node among them, until
nothing changes: then every node points at the lowest node of its component.
The number of turns grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.skew import join_spread
from facetry.session import shared_dir


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link each ``far`` to the lowest node that its ``node`` knows, itself included."""
    lowest = links.groupBy("node").agg(F.least(F.col("node"), F.min("far")).alias("root"))
    return join_spread(links, lowest, ["node"], "far")


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has an edge to another; root is its component's lowest node.

    Edges with a null end and loops are ignored. Without edges the result is empty.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("far")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("far"))
    ).distinct().checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("far").alias("node"), F.col("node").alias("far")))
        higher = _to_lowest(both).filter("far > node").select(F.col("far").alias("node"), F.col("root").alias("far")).distinct()
        lower = _to_lowest(higher)
        pairs = (
            lower.select("node", F.col("root").alias("far"))
            .unionByName(lower.filter("far != root").select(F.col("far").alias("node"), F.col("root").alias("far")))
            .distinct().checkpoint()
        )
        state = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, far))")).first()
        if state == seen:
            roots = pairs.select(F.col("far").alias("node"), F.col("far").alias("root")).distinct()
            return pairs.select("node", F.col("far").alias("root")).unionByName(roots)
        seen = state
