"""Connected components as iterated DataFrame aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node, then the node, on its least neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
    least = large.groupBy("b").agg(F.min("a").alias("least"))
    small = large.join(least, "b")
    return (
        small.select(F.col("least").alias("a"), "b")
        .union(small.where("a <> least").select("least", "a"))
        .distinct()
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component_id) for every node that an edge links to another one.

    ``component_id`` is the least node of the component. Each round joins the
    neighbours of a node to its least neighbour, which shortens a chain by about
    half, so the rounds grow with the logarithm of the longest chain. Rounds end
    when the edges no longer change. Nulls and self-links are ignored.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    now = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    was, seen = None, now.select(mark).first()
    while seen != was:
        now = stored(_stars(now), "edges")
        was, seen = seen, now.select(mark).first()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component_id")).union(
        now.select("a", "a").distinct()
    )


def components_by_shared_key(
    edges: DataFrame, node: str, key: str, nodes: DataFrame | None = None
) -> DataFrame:
    """Group nodes that are linked, transitively, by sharing a ``key`` value.

    ``edges`` holds (node, key) pairs. Every node of a key is linked to the
    key's least node, which gives as many links as pairs, and the links are
    resolved by :func:`connected_components`. Returns (node, component_id,
    component_size) where component_id is the least node of the component.
    ``nodes`` adds nodes that may have no key (each is then a component of its
    own unless linked); pairs with a null key or node are ignored.
    """
    pairs = (
        edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
        .where(F.col("n").isNotNull() & F.col("k").isNotNull())
        .distinct()
    )
    ids = pairs.select("n")
    if nodes is not None:
        ids = ids.union(nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()))
    least = pairs.groupBy("k").agg(F.min("n").alias("least"))
    linked = connected_components(pairs.join(least, "k"), "least", "n")
    labels = (
        ids.distinct()
        .join(linked, F.col("n") == F.col("node"), "left")
        .select("n", F.coalesce("component_id", "n").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("component_id"), "component_size"
    )
