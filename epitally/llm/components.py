"""Connected components of a graph, computed entirely with DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.joins import join_salted
from epitally.llm.workspace import Workspace


def connected_components(edges: DataFrame, ws: Workspace) -> DataFrame:
    """Return edges linking each component's minimum node (``low``) to every other node in it (``high``).

    ``edges`` must be materialised and satisfy ``low`` < ``high``. Each iteration rewires both endpoints of every edge
    to their minimum neighbours, combining the large-star and small-star steps of Kiveris et al. (2014) in one join.
    This halves the length of long paths.
    """
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("smallest")
        )
        endpoints = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        edges = ws.store(
            join_salted(endpoints, min_neighbours, ["node"])
            .selectExpr("other", "coalesce(smallest, node) AS moved")
            .filter("other != moved")
            .selectExpr("least(other, moved) AS low", "greatest(other, moved) AS high")
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
