"""Views of the legal documents: JSON serialisation, reference graph analysis, and links to plan features."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.documents import absolute_link, document_as_json, json_object
from zonepress.functions.sql import let
from zonepress.model.capture import LEGAL_DOCUMENT, PLAN_DOCUMENT
from zonepress.model.tables import Tables
from zonepress.operators import cascade, catalogue
from zonepress.operators.components import connected_components
from zonepress.operators.joins import (
    lookup,
    disable_broadcast,
    splittable_join,
    tiled_join,
    union_all,
)
from zonepress.operators.numbering import with_row_number
from zonepress.operators.reachability import find_reachable_from, with_reachable
from zonepress.sources.tables import Source, open_tables

# For each node in depth-first order, open its JSON object, then close every object that does not contain the next node.
_BRANCH_JSON = """
    IF(branch IS NULL, NULL, replace(array_join(transform(nodes, (node, i) ->
        '{"t_id":' || node.id || ',"hinweise":['
        || repeat(']}', node.depth + 1 - IF(i + 1 < size(nodes), nodes[i + 1].depth, 1))
    ), ''), '}{', '},{'))
"""
_TREE_JSON = """concat('{"t_id":', root_id, ',"hinweise":[', branches, ']}')"""


def document_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise each legal and plan document as a JSON object with all its columns and an absolute URL."""
    tables = open_tables(spark, source)
    return union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "t_id",
            f"{document_as_json(table)} AS json_dokument",
        )
        for table in (LEGAL_DOCUMENT, PLAN_DOCUMENT)
    )


def document_json_positional(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise each legal document's key and attributes as JSON with positional names (``f1``, ``f2``, ...)."""
    columns = ["t_id", *(field.name for field in LEGAL_DOCUMENT.attributes)]
    field_exprs = (
        f"{column} AS f{position}" for position, column in enumerate(columns, start=1)
    )
    return open_tables(spark, source)["legal_document"].selectExpr(
        "t_id", f"{json_object(*field_exprs)} AS json_dokument"
    )


def document_graph_json(spark: SparkSession, source: Source) -> DataFrame:
    """Return every id in the reference graph, including null, with its document's JSON if the document exists.

    The JSON is built after the join because the raw columns are cheaper to shuffle.
    """
    tables = open_tables(spark, source)
    ids = (
        tables["document_edge"]
        .selectExpr("explode(array(ursprung, hinweis)) AS dokument")
        .distinct()
    )
    documents = disable_broadcast(
        catalogue.select_documents(tables, *LEGAL_DOCUMENT.columns)
    )
    json_sql = (
        f"IF(t_id IS NULL, NULL, {document_as_json(LEGAL_DOCUMENT)}) AS json_dokument"
    )
    return ids.join(documents, "dokument", "left").selectExpr(
        "dokument AS dokument_t_id", json_sql
    )


def document_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the root (primary) documents: those with outgoing references but no incoming ones."""
    tables = open_tables(spark, source)
    titles = tables["legal_document"].selectExpr(
        "t_id AS ursprung", "t_datasetname", "titel"
    )
    roots = cascade.find_roots(tables["document_edge"]).join(titles, "ursprung", "left")
    return roots.select("ursprung", "t_datasetname", "titel", "n_references")


def document_relay_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intermediate edges of cascades by pairing each document's outgoing and incoming edges."""
    edges = open_tables(spark, source)["document_edge"]
    outgoing = edges.selectExpr("t_id AS edge_id", "ursprung", "hinweis")
    incoming = edges.selectExpr("t_id AS incoming_edge_id", "hinweis AS ursprung")
    pairs = tiled_join(outgoing, incoming, ["ursprung"])
    return pairs.select("edge_id", "incoming_edge_id", "ursprung", "hinweis")


def document_tree_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise each root document's references as nested JSON, preserving the hierarchy that cascade lists flatten.

    Each tree node corresponds to a path from the root, so sorting the paths gives depth-first order. Top-level
    branches are serialised separately, which spreads a root with very many references across tasks.
    """
    edges = open_tables(spark, source)["document_edge"]
    nodes = with_row_number(
        cascade.find_paths_from(cascade.find_roots(edges), edges), ["ids"], "place"
    )
    sorted_nodes_sql = "sort_array(collect_list(struct(place, element_at(ids, -1) AS id, depth))) AS nodes"
    return (
        nodes.groupBy(F.expr("ursprung AS root_id"), F.expr("get(ids, 1) AS branch"))
        .agg(F.expr(sorted_nodes_sql), F.expr("max(depth) AS depth"))
        .selectExpr(
            "root_id",
            "branch",
            "depth",
            "size(nodes) AS n_nodes",
            f"{_BRANCH_JSON} AS branch_json",
        )
        .groupBy("root_id")
        .agg(
            F.expr(
                "coalesce(listagg(branch_json, ',') WITHIN GROUP (ORDER BY branch), '') AS branches"
            ),
            F.expr("sum(n_nodes) AS n_nodes"),
            F.expr("max(depth) AS depth"),
        )
        .selectExpr("root_id", f"{_TREE_JSON} AS tree_json", "n_nodes", "depth")
    )


def document_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents into dossiers to review together: the weakly connected components of the reference graph."""
    tables = open_tables(spark, source)
    edges = tables["document_edge"].select("ursprung", "hinweis")
    members = (
        connected_components(edges)
        .unionByName(
            edges.selectExpr("explode(array(ursprung, hinweis)) AS node").dropna(),
            allowMissingColumns=True,
        )
        .unionByName(
            tables["legal_document"].selectExpr("t_id AS node", "t_datasetname"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            F.expr("coalesce(min(parent), node) AS group_id"),
            F.expr("min(t_datasetname) AS t_datasetname"),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr("count(DISTINCT t_datasetname) AS n_datasets"),
    )
    joined = splittable_join(members, disable_broadcast(group_stats), ["group_id"])
    return joined.selectExpr("node AS dokument", "group_id", "group_size", "n_datasets")


def document_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate documents by web path, ignoring leading and trailing spaces and ASCII case."""
    web_path_sql = f"translate(trim(textimweb), '{ascii_uppercase}', '{ascii_lowercase}') AS web_path"
    documents = open_tables(spark, source)["legal_document"].filter(
        "trim(textimweb) != ''"
    )
    documents = documents.selectExpr("t_id", "t_datasetname", web_path_sql)
    path_stats = documents.groupBy("web_path").agg(
        F.expr("min(t_id) AS first_id"),
        F.expr("count(*) AS n_copies"),
        F.expr("count(DISTINCT t_datasetname) AS n_datasets"),
    )
    duplicates = splittable_join(
        documents, path_stats.filter("n_copies > 1"), ["web_path"]
    )
    return duplicates.select("t_id", "web_path", "first_id", "n_copies", "n_datasets")


def feature_document_links(spark: SparkSession, source: Source) -> DataFrame:
    """Build the bridge table between features and legal documents, flagging each link as direct, via type, or both.

    Links are deduplicated before they are joined to the features, so the large result is never shuffled.
    """
    tables = open_tables(spark, source)
    features = tables["plan_feature"].select("t_id", "layer", "typ", "dokument")
    type_documents = catalogue.select_linked_documents(tables).distinct()
    enriched_features = lookup(
        features, catalogue.select_titled_documents(tables, "t_id AS own"), "dokument"
    ).drop("dokument")
    type_links = splittable_join(
        enriched_features, type_documents, ["typ", "layer"]
    ).selectExpr(
        "t_id AS feature_id",
        "dokument",
        "layer",
        "dokument <=> own AS is_direct",
        "true AS via_type",
    )
    direct_links = enriched_features.filter("own IS NOT NULL").withColumnRenamed(
        "own", "dokument"
    )
    direct_only_links = splittable_join(
        direct_links, type_documents, ["typ", "layer", "dokument"], "left_anti"
    )
    return type_links.union(
        direct_only_links.selectExpr("t_id", "dokument", "layer", "true", "false")
    )


def _find_reachable_documents(tables: Tables) -> DataFrame:
    return find_reachable_from(
        tables["document_edge"],
        tables["plan_feature"],
        catalogue.select_links_with_type(tables),
    )


def _get_type_legal_basis(tables: Tables, reachable: DataFrame) -> DataFrame:
    """Return the document ids reachable from each existing type's links, with the minimum hop count."""
    type_documents = with_reachable(
        catalogue.select_links_with_type(tables).distinct(), reachable
    )
    return type_documents.groupBy("typ", "layer", "dok_referenz").agg(
        F.expr("min(hops) AS hops")
    )


def _sort_by_hops_sql(entries_sql: str) -> str:
    return f"sort_array(transform({entries_sql}, entry -> struct(entry.hops, entry AS entry))).entry"


def nested_feature_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's full legal basis: an array of structs of all reachable documents, sorted by hop count.

    Arrays are built once per type and once per directly referenced document, then merged for features that have both.
    """
    tables = open_tables(spark, source)
    features = tables["plan_feature"].select("t_id", "layer", "typ", "dokument")
    reachable = _find_reachable_documents(tables)
    details = tables["legal_document"].selectExpr(
        "t_id AS dok_referenz", "titel", f"{absolute_link('textimweb')} AS url"
    )

    def collect_documents(
        legal_basis: DataFrame, alias: str, *group_keys: str
    ) -> DataFrame:
        entries_sql = _sort_by_hops_sql(
            "collect_list(struct(dok_referenz AS t_id, titel, url, hops))"
        )
        return (
            splittable_join(legal_basis, details, ["dok_referenz"])
            .groupBy(*group_keys)
            .agg(F.expr(f"{entries_sql} AS {alias}"))
        )

    direct_documents = collect_documents(
        with_reachable(features.select("dokument").distinct(), reachable),
        "own",
        "dokument",
    )
    type_documents = collect_documents(
        _get_type_legal_basis(tables, reachable), "typed", "typ", "layer"
    )
    merged_sql = let(
        "by_id",
        "sort_array(own || typed)",
        "filter(by_id, (d, i) -> i = 0 OR d.t_id != by_id[i - 1].t_id)",
    )
    documents_sql = f"IF(own IS NULL OR typed IS NULL, coalesce(own, typed, array()), {_sort_by_hops_sql(merged_sql)})"
    features = lookup(
        lookup(features, direct_documents, "dokument"), type_documents, "typ", "layer"
    )
    return features.selectExpr("t_id", "layer", f"{documents_sql} AS dokumente")


def document_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the features and municipalities that a change to each legal document would affect.

    Features are pre-aggregated by type and direct document before references are traversed. To avoid double counting,
    a feature is counted via its direct document only for documents that are not also reachable via its type.
    """
    tables = open_tables(spark, source)
    reachable = _find_reachable_documents(tables)
    type_legal_basis = _get_type_legal_basis(tables, reachable)
    features = tables["plan_feature"]
    counts_by_type = features.groupBy("typ", "layer", "t_datasetname").count()
    counts_by_document = features.groupBy(
        "typ", "layer", "t_datasetname", "dokument"
    ).count()
    impact_via_type = splittable_join(
        counts_by_type, type_legal_basis, ["typ", "layer"]
    ).selectExpr(
        "dok_referenz AS dokument",
        "t_datasetname",
        "IF(hops = 0, count, 0) AS n_direct",
        "count AS n_features",
    )
    impact_via_document = splittable_join(
        with_reachable(counts_by_document, reachable),
        type_legal_basis.withColumnRenamed("hops", "type_hops"),
        ["typ", "layer", "dok_referenz"],
        "left",
    ).selectExpr(
        "dok_referenz AS dokument",
        "t_datasetname",
        "IF(hops = 0 AND NOT type_hops <=> 0, count, 0) AS n_direct",
        "IF(type_hops IS NULL, count, 0) AS n_features",
    )
    impact = (
        impact_via_type.unionByName(impact_via_document)
        .groupBy("dokument")
        .agg(
            F.expr("sum(n_direct) AS n_direct"),
            F.expr("sum(n_features) AS n_features"),
            F.expr("count(DISTINCT t_datasetname) AS n_datasets"),
        )
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("n_direct", "n_features", "n_datasets")
    )
    return (
        catalogue.select_documents(tables)
        .join(impact, "dokument", "left")
        .selectExpr("dokument", *count_exprs)
    )
