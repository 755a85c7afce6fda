"""Compute the first leg of each document's longest paths, without materializing the full paths.

A *leg* is the segment of a path within one strongly connected component (SCC), usually a single document. ``onward``
holds the next document. A path cannot re-enter an SCC it has left, so it continues as a longest path from ``onward``.

All heights come from :mod:`zonepress.operators.heights`. Only the search for walks within a cyclic SCC, which is
NP-hard, runs in Python. The edges of one SCC must fit in a single task; its start nodes are distributed across tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.kernels.walks import walks_of_groups
from zonepress.operators.cycles import find_cycle_edges
from zonepress.operators.heights import heights_of_steps, solve_heights
from zonepress.operators.joins import (
    broadcast_if_small,
    size_aware_join,
    coalesce_if_small,
    splittable_join,
    union_all,
)
from zonepress.operators.reachability import distinct_steps
from zonepress.session import checkpoint_measuring, run_concurrently

# A cyclic SCC gets one partition per this many edges, capped at the number of shuffle partitions.
STEPS_PER_PARTITION = 16

PATH_BYTES = "56 + 8 * size(ids)"


def find_first_legs(edges: DataFrame) -> DataFrame:
    """Return the first legs of the longest paths, as ``ids``, ``onward`` and ``on_cycle``."""
    graph = _Graph(edges)
    sources = edges.filter(
        "ursprung IS NOT NULL AND nullif(hinweis, ursprung) IS NULL"
    ).selectExpr("ursprung AS via")
    sinks = graph.join(
        sources.distinct(), graph.steps.select("via").distinct(), "via", how="left_anti"
    )
    return graph.legs().union(sinks.selectExpr("array(via)", "NULL", "false"))


class _Graph:
    """Distinct edges from ``via`` to ``hinweis``. Their measured size bounds any DataFrame with one row per node."""

    def __init__(self, edges: DataFrame):
        self.spark = edges.sparkSession
        self.steps, self.n_bytes = distinct_steps(edges)

    def join(
        self, df: DataFrame, lookup: DataFrame, *on: str, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per node or edge, broadcasting it if it is small."""
        return splittable_join(
            df, broadcast_if_small(lookup, 2 * self.n_bytes), on, how
        )

    def legs(self) -> DataFrame:
        directions = (self.steps, self.steps.select("hinweis", "via"))
        forward, backward = run_concurrently(
            self.spark, *(partial(heights_of_steps, edges) for edges in directions)
        )
        if not forward.n_endless:
            return _single_node_legs(
                self._best(self._with_gain(self.steps, forward.rows))
            )

        cycle_edges = self._inside_groups(forward.rows, backward.rows)
        cycle_nodes = cycle_edges.select("via").distinct()
        exit_edges = self.join(
            self.steps, cycle_edges, "via", "hinweis", how="left_anti"
        )
        exit_terms = self._with_gain(exit_edges, forward.rows).selectExpr(
            "via",
            "IF(gain IS NULL, hinweis, NULL) AS onward",
            "coalesce(gain, 1) AS length",
        )
        cycle_terms, other_terms = (
            self.join(exit_terms, cycle_nodes, "via", how=how)
            for how in ("left_semi", "left_anti")
        )
        walks, walk_bytes = self._walks(cycle_edges, cycle_terms)

        # Replacing each SCC's internal edges with its walks makes the terms acyclic, so every height converges.
        cycle_terms = cycle_terms.groupBy("via", "onward").agg(
            F.expr("max(length) AS length")
        )
        exit_walks = size_aware_join(
            walks.drop("ids").distinct(), walk_bytes, cycle_terms, self.n_bytes, ["via"]
        )
        terms = other_terms.union(
            exit_walks.selectExpr("node", "onward", "span + length")
        )
        terms = terms.union(walks.selectExpr("node", "NULL", "span")).withColumnRenamed(
            "via", "node"
        )
        heights = solve_heights(
            terms.union(exit_edges.selectExpr("hinweis", "NULL", "0"))
        ).rows

        best_exits, metrics = checkpoint_measuring(
            self._best(self._with_gain(exit_edges, heights)), n_bytes="40 * count(*)"
        )
        scored_walks = self.join(
            walks, best_exits.select("via", "gain").distinct(), "via", how="left"
        )
        scored_walks = scored_walks.selectExpr(
            "*", "span + coalesce(gain, 0) AS height"
        )
        longest = self.join(scored_walks, heights, "node", "height", how="left_semi")
        exit_walks = size_aware_join(
            longest.select("via", "ids"),
            walk_bytes,
            best_exits,
            metrics["n_bytes"],
            ["via"],
        )
        return union_all(
            [
                _single_node_legs(
                    self.join(best_exits, cycle_nodes, "via", how="left_anti")
                ),
                _exit_legs(exit_walks, on_cycle=True),
                longest.filter("gain IS NULL").selectExpr(
                    "ids", "NULL AS onward", "true AS on_cycle"
                ),
            ]
        )

    def _with_gain(self, edges: DataFrame, heights: DataFrame) -> DataFrame:
        """Add ``gain``, the depth a path gains by following each edge (null if not yet known)."""
        return self.join(
            edges,
            heights.selectExpr("node AS hinweis", "height + 1 AS gain"),
            "hinweis",
        )

    def _best(self, edges: DataFrame) -> DataFrame:
        """Return each node's outgoing edges with the maximum ``gain``."""
        return self.join(
            edges, edges.groupBy("via").agg(F.expr("max(gain) AS gain")), "via", "gain"
        )

    def _inside_groups(
        self, forward_heights: DataFrame, backward_heights: DataFrame
    ) -> DataFrame:
        """Return cycle edges with their ``group_key``, searching only edges with a cycle upstream and downstream."""
        candidates = self.steps
        for heights, endpoint in (
            (backward_heights, "via"),
            (forward_heights, "hinweis"),
        ):
            candidates = self.join(
                candidates,
                heights.filter("height IS NULL").selectExpr(f"node AS {endpoint}"),
                endpoint,
            )
        return find_cycle_edges(
            candidates.withColumnRenamed("via", "ursprung")
        ).withColumnRenamed("ursprung", "via")

    def _walks(
        self, cycle_edges: DataFrame, exit_terms: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the walks that may start a longest path (``span`` edges from ``node`` to ``via``) and their byte size."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        gains = exit_terms.groupBy("via").agg(
            F.expr("count(onward) AS n_open"), F.expr("max(length) AS length")
        )
        edge_struct = (
            "struct(via, hinweis, IF(n_open > 0, NULL, coalesce(length, 0)) AS gain)"
        )
        walks = (
            self.join(cycle_edges, gains, "via", how="left")
            .groupBy("group_key")
            .agg(F.expr(f"collect_list({edge_struct}) AS steps"))
            .selectExpr(
                "steps",
                f"least(ceil(size(steps) / {STEPS_PER_PARTITION}), {n_partitions}) AS n_shares",
            )
            .selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
            .repartition(n_partitions)
            .mapInArrow(walks_of_groups, "ids array<bigint>")
            .selectExpr(
                "ids",
                "ids[0] AS node",
                "size(ids) - 1 AS span",
                "element_at(ids, -1) AS via",
            )
        )
        walks, metrics = checkpoint_measuring(walks, n_bytes=f"sum({PATH_BYTES})")
        return coalesce_if_small(walks, metrics["n_bytes"]), metrics["n_bytes"]


def _single_node_legs(edges: DataFrame) -> DataFrame:
    return _exit_legs(edges.selectExpr("*", "array(via) AS ids"), on_cycle=False)


def _exit_legs(walks: DataFrame, on_cycle: bool) -> DataFrame:
    """Build legs from walks and their exit edges. If the edge ends at a sink, the sink is appended to the leg."""
    return walks.selectExpr(
        "IF(gain = 1, array_append(ids, hinweis), ids) AS ids",
        "IF(gain = 1, NULL, hinweis) AS onward",
        f"{on_cycle} AS on_cycle",
    )
