"""Connected components, computed by rewiring both endpoints of every edge to their minimum neighbours.

Each iteration combines the connect, shortcut and alter steps of Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (SOSA 2019). The edge count never grows, and a chain of n nodes
converges in about log n iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from skyledger.runtime import materialize


def _normalize_edges(
    edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    pairs = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return materialize(pairs.filter(col("high") != col("low")).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a smaller neighbour and degree > 1, with its minimum neighbour as ``parent``.

    Only these nodes' edges can change. Once none remain, every component is a star around its minimum node.
    """
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    return materialize(nodes.filter("parent < node and degree > 1").drop("degree"))


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent. For other edges, connect the endpoints' parents."""
    for endpoint in ("low", "high"):
        edges = edges.join(
            parents.toDF(endpoint, f"{endpoint}_parent"), endpoint, "left"
        )
    high = when(col("high_parent") != col("low"), col("high_parent")).otherwise(
        col("high")
    )
    return _normalize_edges(edges, high, coalesce("low_parent", "low"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum node it is connected to.

    The minimum node of each component is omitted. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _normalize_edges(edge_list, *edge_list.columns)
    while not (parents := _find_unconverged_nodes(edges)).isEmpty():
        edges = _rewire_edges(edges, parents)
    return edges.toDF("node", "component")
