"""Reports on the chains of references between legal documents.

Paths and cascades are defined in :mod:`zonepress.operators.cascade`. Unless a job states otherwise, duplicate
references count once, municipality boundaries are ignored, and the documents are not required to exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.operators import cascade, catalogue
from zonepress.operators.cycles import find_cycle_groups
from zonepress.operators.joins import splittable_join, tiled_join
from zonepress.operators.reachability import (
    find_reachable,
    find_reachable_from,
    with_reachable,
)
from zonepress.session import run_concurrently
from zonepress.sources.tables import Source, open_tables

_PATH_TEXT = "array_join(CAST(ids AS array<string>), ';') AS path_text"


def _read_edges(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["document_edge"]


def cascade_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return all reference paths from each document, at any depth. A path stops before it would close a cycle."""
    paths = cascade.find_all_paths(_read_edges(spark, source))
    return paths.selectExpr(
        _PATH_TEXT, "ursprung", "ids AS parents", "hinweis AS last_ursprung", "depth"
    )


def cascade_longest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest paths from each source document, including ties."""
    return cascade.find_longest_paths(_read_edges(spark, source)).selectExpr(
        _PATH_TEXT, "ursprung", "ids AS parents", "depth"
    )


def cascade_maximal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cascades used by the JSON publication: longest paths not contained in another longest path."""
    return cascade.find_cascades(_read_edges(spark, source)).selectExpr(
        _PATH_TEXT, "ursprung", "ids AS dok_dok_referenzen"
    )


def _build_edge_chains(edges: DataFrame) -> DataFrame:
    """Join each edge to every path that ends at its source and does not already contain its target."""
    null_source_targets = (
        edges.filter("ursprung IS NULL")
        .selectExpr("hinweis AS ursprung", "true AS from_nowhere")
        .distinct()
    )
    incoming_paths = splittable_join(
        cascade.find_all_paths(edges), null_source_targets, ["ursprung"], "left"
    ).selectExpr(
        "hinweis AS ursprung",
        "explode(IF(from_nowhere, array(ids, array(NULL) || ids), array(ids))) AS ids",
    )
    chains = tiled_join(edges, incoming_paths, ["ursprung"]).filter(
        "array_contains(ids, hinweis) IS NOT TRUE"
    )
    return (
        chains.unionByName(
            edges.filter("ursprung IS NULL").selectExpr("*", "array(ursprung) AS ids")
        )
        .selectExpr("*", "CAST(ids || array(hinweis) AS array<string>) AS my_array")
        .selectExpr("t_id", "ursprung", "hinweis", "my_array", "size(ids) AS n_edges")
    )


def cascade_edge_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return all chains ending with each edge, as arrays of string ids. Null endpoints are kept as null elements."""
    return _build_edge_chains(_read_edges(spark, source)).select(
        "t_id", "my_array", "n_edges"
    )


def cascade_chains_by_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return the chains of every edge, sorted by the referencing document, with root documents flagged."""
    edges = _read_edges(spark, source)
    return (
        splittable_join(
            _build_edge_chains(edges),
            cascade.find_roots(edges),
            ["ursprung"],
            "left",
            null_salt="t_id",
        )
        .selectExpr(
            "ursprung",
            "n_references IS NOT NULL AS is_root",
            "t_id",
            "hinweis",
            "my_array",
            "n_edges",
        )
        .orderBy("ursprung", "t_id", "my_array")
    )


def cascade_reachable(spark: SparkSession, source: Source) -> DataFrame:
    """Return all other documents reachable from each document, including via short branches, with minimum hops."""
    return find_reachable(_read_edges(spark, source)).withColumnRenamed(
        "dokument", "ursprung"
    )


def cascade_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents on a cycle, with their strongly connected component and shortest cycle length."""
    return find_cycle_groups(_read_edges(spark, source))


def type_document_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each type-document link to the document itself and all documents in its cascades."""
    tables = open_tables(spark, source)
    return cascade.with_cascades(
        catalogue.links(tables), cascade.find_cascade_members(tables["document_edge"])
    )


def type_document_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Collect the sorted ids in the cascades of each type's documents, keeping duplicates across linked documents."""
    return (
        type_document_closure(spark, source)
        .filter("in_cascade")
        .groupBy("layer", "typ")
        .agg(F.expr("sort_array(collect_list(dok_referenz)) AS dok_referenz"))
    )


def cascade_lost_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find existing documents that apply to a type but are missing from its JSON publication.

    Cascades exclude shorter branches and sources contained in another cascade. The road-access layers
    also exclude linked documents with no outgoing references.
    """
    tables = open_tables(spark, source)
    edges = tables["document_edge"]
    links = catalogue.select_links_with_type(tables).distinct()
    reachable, members = run_concurrently(
        spark,
        lambda: find_reachable_from(edges, links),
        lambda: cascade.find_cascade_members(edges),
    )
    published = cascade.with_cascades(links, members).filter(
        f"in_cascade OR {catalogue.IS_ZONING}"
    )
    unpublished = (
        with_reachable(links, reachable)
        .select("typ", "layer", "dok_referenz", "hops")
        .union(published.selectExpr("typ", "layer", "dok_referenz", "NULL AS hops"))
        .groupBy("typ", F.expr("dok_referenz AS dokument"), "layer")
        .agg(F.expr("min(hops) AS hops"), F.expr("bool_or(hops IS NULL) AS published"))
        .filter("NOT published")
    )
    existing = splittable_join(
        unpublished, catalogue.select_documents(tables), ["dokument"], "left_semi"
    )
    return existing.select("typ", "dokument", "layer", "hops")
