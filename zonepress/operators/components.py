"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.kernels.forest import condense
from zonepress.operators.joins import disable_broadcast, splittable_join
from zonepress.session import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its component's minimum node, as ``parent``.

    Root (minimum) nodes and isolated nodes are omitted. Each partition is contracted locally first, so components
    contained in a single input partition are resolved before the first shuffle. Neighbours are aggregated with
    ``min`` and never collected into a list, so high-degree nodes are not a bottleneck.
    """
    forest = checkpoint(
        _contract_partitions(edges.toDF("node", "parent").filter("node != parent"))
    )
    while not _is_star_forest(forest):
        forest = stage(_contract_partitions(_small_star(_large_star(forest))))
    return forest.groupBy("node").agg(F.expr("min(parent) AS parent"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(condense, "node bigint, parent bigint")


def _min_parents(forest: DataFrame) -> DataFrame:
    return disable_broadcast(
        forest.groupBy("node").agg(F.expr("min(parent) AS lowest"))
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(forest).withColumnRenamed("node", "parent")
    joined = splittable_join(forest, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(forest: DataFrame) -> DataFrame:
    """Reattach each node's other parents to its minimum parent."""
    joined = splittable_join(forest, _min_parents(forest), ["node"])
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has two distinct parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    unconverged_expr = "min(parent) != max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1 AS unfinished"
    return (
        endpoints.groupBy("node")
        .agg(F.expr(unconverged_expr))
        .filter("unfinished")
        .isEmpty()
    )
