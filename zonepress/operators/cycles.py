"""Cycle detection in the document reference graph, without materializing all pairs of a component's members."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.operators.joins import (
    broadcast_if_small,
    coalesce_if_small,
    disable_broadcast,
    splittable_join,
    union_all,
)
from zonepress.operators.loops import LoopCheckpointer
from zonepress.session import checkpoint, checkpoint_measuring, stage

# Emit each edge twice: once forward and once reversed.
_BIDIRECTIONAL_EDGES = "stack(2, true, ursprung, hinweis, false, hinweis, ursprung) AS (forward, node, next)"
# Each edge contributes at most four labels: one per endpoint and direction.
_LABEL_BYTES_PER_EDGE = 4 * 32


def find_cycle_groups(edges: DataFrame) -> DataFrame:
    """Return each ``dokument`` on a cycle with its strongly connected component (SCC) and shortest cycle length."""
    cycle_edges = stage(find_cycle_edges(_trim_acyclic_edges(edges)))
    members = cycle_edges.selectExpr("ursprung AS dokument", "group_key").distinct()
    group_stats = cycle_edges.groupBy("group_key").agg(
        *map(
            F.expr,
            (
                "min(ursprung) AS group_id",
                "count(DISTINCT ursprung) AS group_size",
                "count(*) AS n_edges",
            ),
        )
    )
    members = checkpoint(
        splittable_join(members, disable_broadcast(group_stats), ["group_key"])
    )
    single_cycle = members.filter("n_edges = group_size").selectExpr(
        "*", "int(group_size) AS shortest_cycle"
    )
    multi_cycle = members.filter("n_edges > group_size")
    with_lengths = multi_cycle.join(
        disable_broadcast(
            _find_shortest_cycles(multi_cycle.select("dokument"), cycle_edges)
        ),
        "dokument",
    )
    return single_cycle.unionByName(with_lengths).select(
        "dokument", "group_id", "group_size", "shortest_cycle"
    )


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges within strongly connected components, with a unique ``group_key`` per component.

    Documents are labelled with their hashed ids. All members of a component share the same minimum label among their
    descendants (``ahead``) and among their ancestors (``behind``), so an edge whose endpoints differ in either is not
    on a cycle. Where ``ahead`` equals ``behind``, that label is the component's key. The remaining edges are relabelled
    in the next iteration.
    """
    edges, metrics = checkpoint_measuring(
        edges.select("ursprung", "hinweis").dropna().distinct(), n_open="count(*)"
    )
    results = []
    while True:
        edges = coalesce_if_small(
            edges, n_bytes := _LABEL_BYTES_PER_EDGE * metrics["n_open"]
        )
        labels = broadcast_if_small(_propagate_min_labels(edges, n_bytes), n_bytes)
        edges = splittable_join(
            edges, labels.withColumnRenamed("node", "ursprung"), ["ursprung"]
        )
        edges = splittable_join(
            edges,
            labels.withColumnRenamed("node", "hinweis"),
            ["hinweis", "ahead", "behind"],
        )
        edges, metrics = checkpoint_measuring(edges, n_open="count_if(ahead != behind)")
        results.append(
            edges.filter("ahead = behind").selectExpr(
                "ursprung", "hinweis", "ahead AS group_key"
            )
        )
        if not metrics["n_open"]:
            return union_all(results)
        edges = stage(edges.filter("ahead != behind").select("ursprung", "hinweis"))


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly drop edges with no predecessor or no successor, until an iteration removes at most half the edges.

    These edges cannot be on a cycle, and they account for most references.
    """
    edges, checkpointer, prev_n_edges = (
        edges.select("ursprung", "hinweis").dropna(),
        LoopCheckpointer(edges.sparkSession),
        None,
    )
    while True:
        nodes_with_incoming = disable_broadcast(
            edges.selectExpr("hinweis AS ursprung").distinct()
        )
        nodes_with_outgoing = disable_broadcast(
            edges.selectExpr("ursprung AS hinweis").distinct()
        )
        edges = splittable_join(edges, nodes_with_incoming, ["ursprung"], "left_semi")
        edges = splittable_join(edges, nodes_with_outgoing, ["hinweis"], "left_semi")
        edges, metrics = checkpointer.checkpoint(edges, n_edges="count(*)")
        n_edges = metrics["n_edges"]
        if prev_n_edges is not None and 2 * n_edges >= prev_n_edges:
            return checkpointer.stage(edges)
        prev_n_edges = n_edges


def _propagate_min_labels(edges: DataFrame, n_bytes: int) -> DataFrame:
    """Propagate minimum labels along the edges until convergence, using pointer jumping to reduce iterations.

    Jump distances grow geometrically only if labels are randomly ordered, but ids tend to increase along references,
    so they are hashed first. Hashing a single 64-bit value is injective, so two documents never collide.
    """
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES)
    checkpointer = LoopCheckpointer(edges.sparkSession)
    hashed_adjacency = adjacency.selectExpr("forward", "node", "xxhash64(next) AS next")
    initial_messages_expr = (
        "stack(2, forward, next, NOT forward, NULL) AS (forward, offer)"
    )
    messages = hashed_adjacency.selectExpr(
        "node", "xxhash64(node) AS label", initial_messages_expr
    )
    while True:
        min_labels = messages.groupBy("forward", "node").agg(
            F.expr("least(min(label), min(offer)) AS label"),
            F.expr("min(offer) < min(label) AS fell"),
        )
        min_labels, metrics = checkpointer.checkpoint(
            min_labels, n_fallen="count_if(fell)"
        )
        labels = coalesce_if_small(min_labels.drop("fell"), n_bytes)
        if not metrics["n_fallen"]:
            return labels.groupBy("node").agg(
                F.expr("min(label) FILTER (WHERE forward) AS ahead"),
                F.expr("min(label) FILTER (WHERE NOT forward) AS behind"),
            )
        label_lookup = broadcast_if_small(
            labels.selectExpr("forward", "xxhash64(node) AS next", "label AS offer"),
            n_bytes,
        )
        pointers = labels.selectExpr("*", "label AS next").unionByName(
            hashed_adjacency, allowMissingColumns=True
        )
        messages = splittable_join(pointers, label_lookup, ["next", "forward"])


def _find_shortest_cycles(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the length of each document's shortest cycle with a bidirectional breadth-first search.

    Each iteration expands the frontier with fewer edges to follow, which avoids fanning out at high-degree nodes.
    """
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES)
    degrees = disable_broadcast(adjacency.groupBy("node", "forward").count())
    frontiers = documents.selectExpr(
        "dokument", "explode(array(true, false)) AS forward", "dokument AS node"
    )
    results = []
    checkpointer = LoopCheckpointer(edges.sparkSession)
    for length in count(1):
        directions = (
            splittable_join(frontiers, degrees, ["node", "forward"])
            .groupBy("dokument")
            .agg(F.expr("sum(IF(forward, count, -count)) <= 0 AS advancing"))
        )
        frontiers = splittable_join(
            frontiers, disable_broadcast(directions), ["dokument"]
        )
        expanded = splittable_join(
            frontiers.filter("forward = advancing"),
            disable_broadcast(adjacency),
            ["node", "forward"],
        )
        next_frontiers = (
            frontiers.filter("forward != advancing")
            .select("dokument", "node", "forward")
            .union(expanded.select("dokument", "next", "forward"))
            .groupBy("dokument", "node")
            .agg(
                F.expr("bool_or(forward) AS forward"),
                F.expr("bool_or(forward) AND bool_or(NOT forward) AS met"),
            )
        )
        next_frontiers = checkpointer.stage(next_frontiers)
        finished = stage(
            next_frontiers.filter("met")
            .selectExpr("dokument", f"{length} AS shortest_cycle")
            .distinct()
        )
        results.append(finished)
        unfinished = splittable_join(
            next_frontiers, disable_broadcast(finished), ["dokument"], "left_anti"
        )
        frontiers, metrics = checkpointer.checkpoint(unfinished, n_open="count(*)")
        if not metrics["n_open"]:
            return union_all(results)
