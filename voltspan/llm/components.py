"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neither operation increases
the edge count, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.operators.joins import salted_join
from voltspan.workspace import stage


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for the undirected edges ``(a, b)``.

    Each component is identified by its smallest node, which has no row of its own in the output.
    """
    edges = _orient_edges(undirected_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(*aliased_columns(node="high", component="low"))


def _orient_edges(undirected_edges: DataFrame) -> DataFrame:
    edges = undirected_edges.where("a != b").select(
        *aliased_columns(high="greatest(a, b)", low="least(a, b)")
    )
    return stage(edges.distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*aliased_columns(smallest="min(low)"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_join(edges, min_neighbours, "low", ["high"], "left")
    return _orient_edges(
        joined.select(*aliased_columns(a="high", b="coalesce(smallest, low)"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(smallest="min(low)"))
    joined = salted_join(edges, min_neighbours, "high", ["low"])
    return _orient_edges(
        joined.select(*aliased_columns(a="IF(low = smallest, high, low)", b="smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        *aliased_columns(unsettled="any(points_down) AND count(*) > 1")
    )
    return node_status.where("unsettled").isEmpty()
