"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The iteration count is logarithmic in component size, and the edge count never grows.
    To handle skew, a high-degree node's neighbours are reduced by partial aggregation and its edges are joined across
    many tasks. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    edges = materialize(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbour_lookup(edges: DataFrame, of: str) -> Lookup:
    return Lookup(edges.groupBy("node").agg(F.min("root")).toDF(of, "smallest"), of)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _min_neighbour_lookup(edges, of="root").attach(edges, spread_by=["node"])
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = _min_neighbour_lookup(edges, of="node").attach(edges, spread_by=["root"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, is_larger)")
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(is_larger) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
