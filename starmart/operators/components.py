"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the path length and the number of edges never grows. Each step
is an aggregation and a salted join, so a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from starmart.operators.joins import salted_lookup
from starmart.storage.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Root nodes have no row of their own.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
    )
    edges = scratch.keep(edges.distinct())
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_lookup(edges, min_neighbours, "root", spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(lowest, root) as root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined = salted_lookup(edges, _min_neighbours(edges), "node", spread_by="root")
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (member, is_higher_end)"
    )
    node_status = endpoints.groupBy("member").agg(
        (bool_or("is_higher_end") & (count("*") > 1)).alias("tangled")
    )
    return node_status.filter("tangled").isEmpty()
