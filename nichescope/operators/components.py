"""Distributed connected components for graphs that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values in `column` using a `node` to `leader` mapping. Unmapped values are unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "leader AS _leader")
    columns = [
        f"coalesce(_leader, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return lookup_join(df, lookup, [column]).selectExpr(*columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, the `leader`. Leaders themselves are omitted.

    Edges have the columns `a` and `b`. Each iteration links nodes to their smallest neighbour and contracts the
    resulting trees, so the number of iterations is logarithmic in component size.
    """
    leaders = edges.selectExpr("a AS node", "b AS leader").limit(0)
    while True:
        edges = checkpointed(
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return leaders
        root_mapping = _compress_paths(aggregate(edges, ["a AS node"], leader="min(b)"))
        leaders = checkpointed(
            union_by_name([relabel(leaders, "leader", root_mapping), root_mapping])
        )
        edges = relabel(relabel(edges, "a", root_mapping), "b", root_mapping)


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        forest = checkpointed(forest)
        if lookup_join(
            forest, forest.selectExpr("node AS leader"), ["leader"], "left_semi"
        ).isEmpty():
            return forest
        forest = relabel(forest, "leader", forest)
