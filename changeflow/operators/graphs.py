"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor costs one iteration and
query plans stay small. Joins are salted or split to handle skew from high-degree nodes.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from changeflow.operators.skew import skew_left_join
from changeflow.session import Materializer, materialized

# A frontier this small cannot overload a task, so skip salting and take several hops per iteration.
_FEW_WALKS = 20_000
_SMALL_FRONTIER_HOPS = 3


def _extend_walks(walks: DataFrame, all_walks: DataFrame, salted: bool) -> DataFrame:
    """Extend each open walk with the walk in ``all_walks`` that starts at its ``next`` node."""
    successors = all_walks.select(
        col("node").alias("next"),
        struct("next", "end", "steps", "open").alias("_onward"),
    )
    if salted:
        joined = skew_left_join(walks, successors, ["next"], spread_by=col("node"))
    else:
        joined = walks.join(successors, "next", "left")
    successor = col("_onward")
    can_extend = col("open") & successor.isNotNull()
    return joined.select(
        "node",
        "label",
        when(can_extend, successor["next"]).otherwise(col("next")).alias("next"),
        when(can_extend, successor["end"]).otherwise(col("end")).alias("end"),
        (col("steps") + when(can_extend, successor["steps"] + 1).otherwise(0)).alias(
            "steps"
        ),
        (can_extend & successor["open"]).alias("open"),
    )


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow each node's ``next`` pointers to the end of its chain, using pointer jumping.

    ``links`` has one row per ``node``, with a nullable ``next`` node and an arbitrary ``label``.
    The result has ``node`` and ``label``, plus:

    * ``outcome``: ``ended`` at a null pointer, ``dangling`` at a missing node, or ``loop``;
    * ``end`` and ``steps``: the last node's label and the distance to it, null for a loop.
    """
    is_open = col("open")
    walks = links.select(
        "node",
        "label",
        "next",
        col("label").alias("end"),
        lit(0).cast("long").alias("steps"),
        col("next").isNotNull().alias("open"),
    )
    walks = materialized(walks, "walks")
    remaining = walks.where(is_open).count()
    finished: list[DataFrame] = []
    while remaining:
        all_walks = reduce(DataFrame.unionByName, finished, walks)
        finished.append(walks.where(~is_open))
        walks = walks.where(is_open)
        is_large_frontier = remaining > _FEW_WALKS
        for _ in range(1 if is_large_frontier else _SMALL_FRONTIER_HOPS):
            walks = _extend_walks(walks, all_walks, salted=is_large_frontier)
        walks = materialized(walks, "walks")
        open_count = walks.where(is_open).count()
        # The open walk nearest to an end always finishes. If none did, all lead into cycles.
        remaining = open_count if open_count < remaining else 0

    outcome = (
        when(is_open, "loop").when(col("next").isNull(), "ended").otherwise("dangling")
    )
    return reduce(DataFrame.unionByName, finished, walks).select(
        "node",
        "label",
        outcome.alias("outcome"),
        when(~is_open, col("end")).alias("end"),
        when(~is_open, col("steps")).alias("steps"),
    )


def merge_stars(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Rewrite ``(node, root)`` edges until each node points only to its component's minimum node.

    The minimum node itself has no row. Each iteration shortcuts a node's edge to its minimum
    neighbour by one hop and moves its other edges to that neighbour (Liu and Tarjan, 2019).
    Iterations are materialized with ``keep``, and the edges of high-degree nodes are only accessed
    through a join that Spark can split to handle skew.
    """
    node, root = col("node"), col("root")
    while True:
        oriented_edge = greatest(node, root).alias("node"), least(node, root).alias(
            "root"
        )
        edges = keep(edges.where(node != root).select(*oriented_edge).distinct())
        endpoints = edges.select(explode(array(node, root)).alias("end"), root).groupBy(
            "end"
        )
        endpoints = endpoints.agg(
            F.min(root).alias("least"), count("*").alias("degree")
        )
        internal_nodes = keep(
            endpoints.where("degree > 1 AND least < end").drop("degree")
        )
        if internal_nodes.isEmpty():
            return edges
        edges = edges.join(internal_nodes.toDF("node", "below_node"), "node", "left")
        edges = edges.join(
            internal_nodes.toDF("root", "below_root"), "root", "left"
        ).select(
            coalesce(nullif("below_node", root), node).alias("node"),
            coalesce("below_root", root).alias("root"),
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the minimum node in its component.

    Returns ``node`` and ``component`` for every node that has a neighbour.
    """
    edges = edges.select("a", "b").toDF("node", "root")
    stars = merge_stars(edges, partial(materialized, purpose="edges"))
    roots = stars.select("root").distinct().select("root", "root")
    return stars.union(roots).toDF("node", "component")
