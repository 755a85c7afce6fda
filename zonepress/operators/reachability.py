"""Reachability and shortest hop counts in the document reference graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.operators.joins import (
    size_aware_join,
    coalesce_if_small,
    splittable_join,
    tiled_join,
    union_all,
)
from zonepress.operators.loops import LoopCheckpointer
from zonepress.session import checkpoint_measuring
from zonepress.sources.buckets import scratch_buckets

_PAIR_KEY = ["dokument", "via"]
_VISITS_SCHEMA = "dokument bigint, via bigint, is_junction boolean, hops int"
# Id pairs can be this many times larger in memory than in Parquet.
_DECOMPRESSION_FACTOR = 16


def compute_shortest_hops(edges: DataFrame) -> DataFrame:
    """Every pair ``(ursprung, hinweis)`` that edges connect, with the fewest ``hops`` needed.

    A document on a cycle is paired with itself. Each pass continues the pairs that are farthest apart by all known
    pairs, and so doubles the distance covered: a chain of a thousand documents takes ten passes.
    """
    pairs = (
        edges.select("ursprung", "hinweis")
        .dropna()
        .selectExpr("*", "1 AS hops", "true AS farthest")
    )
    checkpointer = LoopCheckpointer(edges.sparkSession)
    while True:
        shortest = pairs.groupBy("ursprung", "hinweis").agg(
            F.expr("min(hops) AS hops"),
            F.expr("bool_and(farthest) AND ursprung != hinweis AS farthest"),
        )
        closure, metrics = checkpointer.checkpoint(
            shortest,
            all_bytes="32 * count(*)",
            farthest_bytes="32 * count_if(farthest)",
        )
        if not metrics["farthest_bytes"]:
            return closure.drop("farthest")
        prefixes = closure.filter("farthest").selectExpr(
            "ursprung", "hinweis AS via", "hops AS span"
        )
        suffixes = closure.selectExpr("ursprung AS via", "hinweis", "hops")
        joined = size_aware_join(
            prefixes, metrics["farthest_bytes"], suffixes, metrics["all_bytes"], ["via"]
        )
        extended = joined.selectExpr(
            "ursprung", "hinweis", "span + hops AS hops", "span = hops AS farthest"
        )
        pairs = closure.selectExpr(
            "ursprung", "hinweis", "hops", "false AS farthest"
        ).union(extended)


def find_reachable(edges: DataFrame) -> DataFrame:
    """Pair each ``dokument`` with every other document reachable from it (``dok_referenz``) and the minimum ``hops``."""
    pairs = compute_shortest_hops(edges).filter("ursprung != hinweis")
    return pairs.selectExpr("ursprung AS dokument", "hinweis AS dok_referenz", "hops")


def distinct_steps(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the distinct ``via`` to ``hinweis`` edges, excluding self-loops. Return them and their byte size."""
    steps = (
        edges.filter("ursprung != hinweis")
        .selectExpr("ursprung AS via", "hinweis")
        .distinct()
    )
    steps, metrics = checkpoint_measuring(steps, n_bytes="32 * count(*)")
    return coalesce_if_small(steps, metrics["n_bytes"]), metrics["n_bytes"]


def find_reachable_from(edges: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Like :func:`find_reachable`, but only from each ``dokument`` in ``source_dfs``. Unreachable nodes are not visited.

    Runs a breadth-first search that follows each edge at most once per source. Visited pairs stay in the buckets they
    were written to, so each iteration shuffles only the new frontier. Apart from its source, a search can only revisit
    a *junction* (a document cited by several others), so the frontier is anti-joined against visited junctions only.
    """
    spark, (steps, step_bytes) = edges.sparkSession, _steps_with_junctions(edges)
    sources = union_all(df.select("dokument") for df in source_dfs).dropna().distinct()
    with scratch_buckets(spark, _VISITS_SCHEMA, _PAIR_KEY, "hops") as visited:
        visited.append(
            visited.align(
                sources.selectExpr(
                    "*", "dokument AS via", "false AS is_junction", "0 AS hops"
                )
            )
        )
        hops = 0
        while frontier_bytes := _DECOMPRESSION_FACTOR * visited.bytes_of_part(hops):
            frontier = visited.read().filter(f"hops = {hops}").select(*_PAIR_KEY)
            successors = size_aware_join(
                frontier, frontier_bytes, steps, step_bytes, ["via"]
            ).filter("hinweis != dokument")
            successors = visited.align(
                successors.selectExpr(
                    "dokument", "hinweis AS via", "is_junction"
                ).distinct()
            )
            hops += 1
            unvisited = successors.join(
                visited.read().filter("is_junction").hint("merge"),
                _PAIR_KEY,
                "left_anti",
            )
            visited.append(unvisited.withColumn("hops", F.lit(hops)))
    visited_pairs = spark.read.schema(_VISITS_SCHEMA).parquet(visited.folder)
    return visited_pairs.filter("hops > 0").selectExpr(
        "dokument", "via AS dok_referenz", "hops"
    )


def with_reachable(sources: DataFrame, reachable: DataFrame) -> DataFrame:
    """Expand each row into one row for its own ``dokument`` (0 hops) and one per match in ``reachable``."""
    sources = sources.filter("dokument IS NOT NULL")
    self_pairs = sources.selectExpr("*", "dokument AS dok_referenz", "0 AS hops")
    return self_pairs.unionByName(tiled_join(sources, reachable, ["dokument"]))


def _steps_with_junctions(edges: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`distinct_steps`, with ``is_junction`` flagging edges whose target has multiple incoming edges."""
    steps = edges.filter("ursprung != hinweis").selectExpr("ursprung AS via", "hinweis")
    targets = steps.groupBy("hinweis").agg(
        F.expr("min(via) != max(via) AS is_junction")
    )
    steps, metrics = checkpoint_measuring(
        splittable_join(steps.distinct(), targets, ["hinweis"]), n_bytes="40 * count(*)"
    )
    return coalesce_if_small(steps, metrics["n_bytes"]), metrics["n_bytes"]
