"""DuckDB reference queries for the legal document views. The tests compare the jobs' output against them."""

from zonepress.plans.cascades_sql import PATHS, REACHABLE, ROOTS
from zonepress.plans.publication_sql import LINK_PREFIX

LEGAL_DOCUMENT_JSON = f"""
    SELECT t_id, CAST(to_json(d) AS varchar) AS json_dokument
    FROM (SELECT *, {LINK_PREFIX} || textimweb AS textimweb_absolut FROM legal_document) d
"""

PLAN_DOCUMENT_JSON = f"""
    SELECT t_id, CAST(to_json(d) AS varchar) AS json_dokument
    FROM (SELECT *, {LINK_PREFIX} || planimweb AS planimweb_absolut FROM plan_document) d
"""

ALL_DOCUMENTS_JSON = f"""
    SELECT 'legal_document' AS table_name, * FROM ({LEGAL_DOCUMENT_JSON}) UNION ALL SELECT 'plan_document', * FROM ({PLAN_DOCUMENT_JSON})
"""

POSITIONAL_JSON = """
    SELECT f1 AS t_id, CAST(to_json(d) AS varchar) AS json_dokument
    FROM (SELECT * EXCLUDE (t_basket, t_datasetname, t_ili_tid) FROM legal_document)
        d(f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13)
"""

GRAPH_JSON = f"""
    SELECT dokument_t_id, json_dokument
    FROM (SELECT DISTINCT unnest([ursprung, hinweis]) AS dokument_t_id FROM document_edge)
    LEFT JOIN ({LEGAL_DOCUMENT_JSON}) ON t_id = dokument_t_id
"""

PRIMARY_DOCUMENTS = f"""
    SELECT ursprung, t_datasetname, titel, n_references FROM ({ROOTS}) LEFT JOIN legal_document ON t_id = ursprung
"""

CHAINED_EDGES = """
    SELECT outgoing.t_id AS edge_id, incoming.t_id AS incoming_edge_id, outgoing.ursprung, outgoing.hinweis
    FROM document_edge outgoing JOIN document_edge incoming ON incoming.hinweis = outgoing.ursprung
"""

# Each node emits an opening and a closing token; the closing token sorts after all of the node's descendants.
DOCUMENT_TREES = f"""
    WITH node AS (SELECT * FROM ({PATHS}) SEMI JOIN ({ROOTS}) USING (ursprung)),
    token AS (
        SELECT ursprung, depth, parents AS place, '{{"t_id":' || last_ursprung || ',"hinweise":[' AS text FROM node
        UNION ALL
        SELECT ursprung, depth, list_append(parents, 9223372036854775807), ']}}' FROM node
    )
    SELECT ursprung AS root_id, replace(string_agg(text, '' ORDER BY place), '}}{{', '}},{{') AS tree_json,
        count(*) // 2 AS n_nodes, max(depth) AS depth
    FROM token
    GROUP BY ursprung
"""

DOSSIERS = """
    WITH RECURSIVE neighbour(one, other) AS (
        SELECT ursprung, hinweis FROM document_edge UNION SELECT hinweis, ursprung FROM document_edge
    ),
    connected(dokument, member) AS (
        SELECT id, id FROM (SELECT t_id AS id FROM legal_document UNION SELECT one FROM neighbour) WHERE id IS NOT NULL
        UNION
        SELECT dokument, other FROM connected JOIN neighbour ON one = member WHERE other IS NOT NULL
    )
    SELECT dokument, min(member) AS group_id, count(*) AS group_size, count(DISTINCT t_datasetname) AS n_datasets
    FROM connected LEFT JOIN legal_document ON t_id = member
    GROUP BY dokument
"""

DUPLICATE_DOCUMENTS = """
    SELECT t_id, web_path, min(t_id) OVER copies AS first_id, count(*) OVER copies AS n_copies,
        count(DISTINCT t_datasetname) OVER copies AS n_datasets
    FROM (
        SELECT *,
            translate(trim(textimweb, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS web_path
        FROM legal_document
    )
    WHERE web_path <> ''
    WINDOW copies AS (PARTITION BY web_path)
    QUALIFY n_copies > 1
"""

_LEGAL_BASIS = f"""
    WITH start AS (
        SELECT t_id AS feature_id, t_datasetname AS dataset, dokument FROM plan_feature
        UNION ALL
        SELECT f.t_id, f.t_datasetname, l.dokument
        FROM plan_feature f
        JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
        JOIN type_document l ON l.typ = t.t_id AND l.layer = t.layer
    )
    SELECT feature_id, dataset, dokument, min(hops) AS hops
    FROM (
        SELECT *, 0 AS hops FROM start
        UNION ALL
        SELECT feature_id, dataset, dok_referenz, hops FROM start JOIN ({REACHABLE}) ON ursprung = dokument
    )
    GROUP BY ALL
"""

NESTED_DOCUMENTS = f"""
    SELECT t_id, layer, coalesce(entries, []) AS dokumente
    FROM plan_feature
    LEFT JOIN (
        SELECT feature_id,
            list(struct_pack(t_id, titel, url := {LINK_PREFIX} || textimweb, hops) ORDER BY hops, t_id) AS entries
        FROM ({_LEGAL_BASIS}) JOIN legal_document ON t_id = dokument
        GROUP BY feature_id
    ) ON feature_id = t_id
"""

DOCUMENT_IMPACT = f"""
    SELECT t_id AS dokument, count(*) FILTER (hops = 0) AS n_direct, count(feature_id) AS n_features,
        count(DISTINCT dataset) AS n_datasets
    FROM legal_document LEFT JOIN ({_LEGAL_BASIS}) b ON b.dokument = t_id
    GROUP BY t_id
"""
