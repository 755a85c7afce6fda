"""Path enumeration over the reference graph of legal documents.

A *path* starts at a document with an outgoing reference (its source) and visits each document at most once.
A source's *cascades* are its longest paths, excluding those whose documents all occur in another longest path.

Paths are rows of ``ursprung`` (the source), ``ids`` and ``depth``. Longest paths are built by concatenating the path
segments (*legs*) from :mod:`zonepress.operators.legs`.
"""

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
from zonepress.operators.legs import PATH_BYTES, find_first_legs
from zonepress.operators.loops import LoopCheckpointer
from zonepress.operators.reachability import distinct_steps
from zonepress.session import checkpoint_measuring


def find_all_paths(edges: DataFrame) -> DataFrame:
    """Return every distinct path with its last document as ``hinweis``, including a depth-0 path for each source.

    Uses path doubling: each iteration extends the deepest paths (flagged ``growing``) with all known paths. This
    produces every path of up to twice their depth exactly once, so the iteration count is logarithmic in the depth.
    """
    new_paths = (
        edges.filter("ursprung IS NOT NULL")
        .selectExpr(
            "ursprung",
            "explode(array(ursprung, coalesce(hinweis, ursprung))) AS hinweis",
        )
        .distinct()
        .selectExpr(
            "*",
            "IF(ursprung = hinweis, array(ursprung), array(ursprung, hinweis)) AS ids",
            "int(ursprung != hinweis) AS depth",
            "ursprung != hinweis AS growing",
        )
    )
    path_dfs, total_bytes = [], 0
    while True:
        new_paths, new_bytes, frontier_bytes = _checkpoint_paths(new_paths, "growing")
        path_dfs.append(new_paths)
        total_bytes += new_bytes
        if not frontier_bytes:
            return union_all(path_dfs).drop("growing")
        prefixes = new_paths.filter("growing").selectExpr(
            "hinweis AS via", "ids AS head", "depth AS span"
        )
        suffixes = (
            union_all(path_dfs)
            .filter("depth > 0")
            .selectExpr("ursprung AS via", "hinweis", "ids", "depth")
        )
        new_paths = (
            size_aware_join(prefixes, frontier_bytes, suffixes, total_bytes, ["via"])
            .filter("NOT arrays_overlap(head, slice(ids, 2, depth))")
            .selectExpr(
                "head[0] AS ursprung",
                "hinweis",
                "slice(head, 1, span) || ids AS ids",
                "span + depth AS depth",
                "span = depth AS growing",
            )
        )


def find_paths_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the paths from the given distinct sources, one hop per iteration. Unreachable documents are not expanded."""
    distinct_edges, edge_bytes = distinct_steps(edges)
    path_dfs = []
    frontier = sources.selectExpr("array(ursprung) AS ids", "ursprung AS via")
    while True:
        frontier, frontier_bytes, _ = _checkpoint_paths(frontier, "true")
        path_dfs.append(frontier)
        if not frontier_bytes:
            return union_all(path_dfs).selectExpr(
                "ids[0] AS ursprung", "ids", "size(ids) - 1 AS depth"
            )
        extended = size_aware_join(
            frontier, frontier_bytes, distinct_edges, edge_bytes, ["via"]
        ).filter("NOT array_contains(ids, hinweis)")
        frontier = extended.selectExpr(
            "array_append(ids, hinweis) AS ids", "hinweis AS via"
        )


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the maximum-depth paths per source; ``on_cycle`` flags sources that lie on a cycle.

    A path that leaves a strongly connected component cannot re-enter it, so it continues as a longest path of the
    document it reaches. Node heights determine which first legs start a longest path, and only those are expanded.
    Each iteration extends the unfinished paths with the paths of their ``onward`` document, doubling their leg count.
    """
    paths = find_first_legs(edges)
    checkpointer = LoopCheckpointer(edges.sparkSession)
    while True:
        paths, total_bytes, unfinished_bytes = _checkpoint_paths(
            paths, "onward IS NOT NULL", checkpointer
        )
        if not unfinished_bytes:
            return paths.selectExpr(
                "ids[0] AS ursprung", "ids", "size(ids) - 1 AS depth", "on_cycle"
            )
        prefixes = paths.filter("onward IS NOT NULL").selectExpr(
            "onward AS via", "ids AS head", "on_cycle"
        )
        suffixes = paths.selectExpr("ids[0] AS via", "ids", "onward")
        extended = size_aware_join(
            prefixes, unfinished_bytes, suffixes, total_bytes, ["via"]
        )
        paths = paths.filter("onward IS NULL").union(
            extended.selectExpr("head || ids", "onward", "on_cycle")
        )


def find_cascades(edges: DataFrame) -> DataFrame:
    """Return the cascades as ``ursprung`` and ``ids``, avoiding an all-pairs comparison of paths.

    If a source is not on a cycle, any path containing one of its longest paths must end in exactly those documents;
    otherwise the contained path would not be longest. Grouping suffixes by their document set therefore detects
    containment. The suffix after the first document is sufficient, because it is itself a longest path. Only paths
    that start on a cycle need all their suffixes and an explicit subset test, which runs only among those paths.
    """
    longest_paths = find_longest_paths(edges)
    # Each path emits its own document set and those of its suffixes. It is a cascade if its set occurs only once.
    suffix_offsets_expr = "explode(sequence(0, IF(on_cycle, size(ids) - 1, least(size(ids) - 1, 1)))) AS skipped"
    document_sets = longest_paths.selectExpr("ids", suffix_offsets_expr).selectExpr(
        "slice(ids, skipped + 1, size(ids)) AS documents",
        "IF(skipped = 0, ids, NULL) AS ids",
    )
    document_sets = document_sets.union(
        _find_proper_subsets(longest_paths.filter("on_cycle")).selectExpr(
            "ids AS documents", "NULL AS ids"
        )
    )
    return (
        document_sets.groupBy(F.sort_array("documents"))
        .agg(F.expr("count(*) AS n_claims"), F.expr("max(ids) AS ids"))
        .filter("n_claims = 1 AND ids IS NOT NULL")
        .selectExpr("ids[0] AS ursprung", "ids")
    )


def find_cascade_members(edges: DataFrame) -> DataFrame:
    """Count, per source (``dokument``) and member document (``dok_referenz``), the cascades containing that member."""
    members = find_cascades(edges).selectExpr(
        "ursprung AS dokument", "explode(ids) AS dok_referenz"
    )
    return members.groupBy("dokument", "dok_referenz").agg(
        F.expr("count(*) AS n_cascades")
    )


def with_cascades(links: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each distinct link to one row per cascade member of its document, falling back to the document itself.

    Avoids an outer join, because only an inner join can be split under skew (one document with very many members).
    """
    links = links.distinct()
    expanded = tiled_join(links, members, ["dokument"])
    unmatched = splittable_join(
        links,
        members.filter("dokument = dok_referenz"),
        ["dokument"],
        "left_anti",
        null_salt="typ",
    )
    return expanded.selectExpr(
        "layer", "typ", "dokument", "dok_referenz", "true AS in_cascade"
    ).union(
        unmatched.selectExpr(
            "layer",
            "typ",
            "dokument",
            "dokument AS dok_referenz",
            "false AS in_cascade",
        )
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the sources with no incoming references, with the number of distinct documents each one references."""
    edges_by_source = edges.filter("ursprung IS NOT NULL").groupBy("ursprung")
    out_degrees = edges_by_source.agg(F.expr("count(DISTINCT hinweis) AS n_references"))
    return out_degrees.join(
        edges.selectExpr("hinweis AS ursprung").distinct(), "ursprung", "left_anti"
    )


def _checkpoint_paths(
    paths: DataFrame,
    unfinished_condition: str,
    checkpointer: LoopCheckpointer | None = None,
) -> tuple[DataFrame, int, int]:
    """Checkpoint the paths, via ``checkpointer`` if given, and return them with the total and unfinished byte sizes."""
    keep = checkpointer.checkpoint if checkpointer else checkpoint_measuring
    paths, metrics = keep(
        paths,
        of_all=f"sum({PATH_BYTES})",
        of_unfinished=f"sum(IF({unfinished_condition}, {PATH_BYTES}, 0))",
    )
    return paths, metrics["of_all"] or 0, metrics["of_unfinished"] or 0


def _find_proper_subsets(paths: DataFrame) -> DataFrame:
    """Return the ``ids`` of paths whose documents all occur in a longer path.

    Each path is compared only with paths containing its least frequent document, so a hub on a cycle is never used
    as the join key.
    """
    members, metrics = checkpoint_measuring(
        paths.selectExpr("ids", "explode(ids) AS id"), n_bytes=f"sum({PATH_BYTES})"
    )
    members = coalesce_if_small(members, n_bytes := metrics["n_bytes"] or 0)
    members_with_counts = size_aware_join(
        members, n_bytes, members.groupBy("id").count(), n_bytes, ["id"]
    )
    probes = members_with_counts.groupBy("ids").agg(
        F.expr("min(struct(count, id)).id AS id")
    )
    return (
        size_aware_join(
            probes, n_bytes, members.withColumnRenamed("ids", "longer"), n_bytes, ["id"]
        )
        .filter("size(longer) > size(ids) AND size(array_except(ids, longer)) = 0")
        .select("ids")
    )
