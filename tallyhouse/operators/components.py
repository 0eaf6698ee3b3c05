"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the length of the longest chain, and no neighbourhood is
ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import prepare_for_skew_join
from tallyhouse.session import materialize


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node."""
    endpoints = f"{src_column}, {dst_column}"
    edges = links.selectExpr(
        f"greatest({endpoints}) AS child", f"least({endpoints}) AS parent"
    ).filter("child > parent")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.expr("child AS node")).agg(F.expr("min(parent) AS least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = edges.join(_find_min_parents(edges), F.expr("parent = node"), "left")
    return joined.selectExpr("child", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = edges.join(_find_min_parents(edges), F.expr("child = node"))
    return joined.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    degrees = roles.groupBy("node").agg(
        F.expr("sum(is_child) AS parents"), F.expr("count(*) AS edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()
