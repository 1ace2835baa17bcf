"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.session import checkpoint_root


def _stars(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang the neighbours of every node `u` on the smallest node of its neighbourhood.

    `pairs` holds (u, v) rows. With `keep_larger` only neighbours above `u` move, otherwise all.
    """
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    joined = pairs.join(lowest, "u").withColumn("low", F.least("u", "low"))
    if keep_larger:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return moved.where(F.col("u") > F.col("v")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest node.

    Alternates two steps that hang neighbours on ever smaller nodes until each component is
    one star, which takes a number of steps that grows with the logarithm of the longest
    chain. Every step is an aggregate and an equi-join, so a node linked to a large share of
    all nodes is combined before the shuffle and split by adaptive execution. Steps end in
    `checkpoint()`, so a lost executor never replays earlier ones. Edges with a NULL end and
    edges from a node to itself connect nothing and are left out.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    mark = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _stars(_stars(both, keep_larger=True), keep_larger=False).checkpoint()
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)


def components_by_link(rows: DataFrame, node: str, link: str) -> DataFrame:
    """(`node`, label) for every node; nodes that share a link value belong together.

    `label` is the smallest node of the component. Every link value ties its nodes to the
    smallest of them, so a value with many nodes adds one edge per node.
    """
    pairs = rows.select(node, link).distinct().checkpoint()
    first = pairs.groupBy(link).agg(F.min(node).alias("first"))
    groups = connected_components(pairs.join(first, link), node, "first").select(F.col("node").alias("own"), "component")
    return pairs.select(node).distinct().join(groups, F.col(node) == F.col("own"), "left").select(
        node, F.coalesce("component", node).alias("label"))
