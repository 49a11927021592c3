"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import truncate_lineage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``input_edges`` has two columns, the endpoints of an undirected edge.
    """
    endpoints = ", ".join(input_edges.columns)
    edges = input_edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    )
    edges = truncate_lineage(_clean_edges(edges))
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(truncate_lineage(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("high != low").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    return _clean_edges(
        joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(*aliased_columns(unsettled="bool_or(is_high) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
