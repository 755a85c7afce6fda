"""Reference implementations of the path and cascade jobs in DuckDB SQL. Tests compare the jobs with these queries."""

PATHS = """
    WITH RECURSIVE path(ids) AS (
        SELECT DISTINCT [ursprung] FROM document_edge WHERE ursprung IS NOT NULL
        UNION
        SELECT list_append(ids, hinweis)
        FROM path JOIN document_edge ON ursprung = ids[-1]
        WHERE NOT list_contains(ids, hinweis)
    )
    SELECT array_to_string(ids, ';') AS path_text, ids[1] AS ursprung, ids AS parents, ids[-1] AS last_ursprung,
        CAST(len(ids) - 1 AS int) AS depth
    FROM path
"""

LONGEST_PATHS = f"""
    SELECT path_text, ursprung, parents, depth FROM ({PATHS}) QUALIFY depth = max(depth) OVER (PARTITION BY ursprung)
"""

CASCADES = f"""
    WITH longest AS ({LONGEST_PATHS})
    SELECT path_text, ursprung, parents AS dok_dok_referenzen
    FROM longest
    ANTI JOIN (SELECT parents AS other, unnest(parents) AS member FROM longest)
        ON member = ursprung AND other <> parents AND list_has_all(other, parents)
"""

CASCADE_MEMBERS = f"SELECT ursprung AS dokument, unnest(dok_dok_referenzen) AS member FROM ({CASCADES})"

EDGE_CHAINS = """
    WITH RECURSIVE chain(t_id, ids) AS (
        SELECT t_id, [ursprung, hinweis] FROM document_edge WHERE (ursprung = hinweis) IS NOT TRUE
        UNION
        SELECT e.t_id, list_append(ids, hinweis)
        FROM chain JOIN document_edge e ON ursprung = ids[-1]
        WHERE hinweis IS NULL OR NOT list_contains(ids, hinweis)
    )
    SELECT t_id, CAST(ids AS varchar[]) AS my_array, CAST(len(ids) - 1 AS int) AS n_edges FROM chain
"""

ROOTS = """
    SELECT ursprung, count(DISTINCT hinweis) AS n_references
    FROM document_edge e
    WHERE ursprung IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document_edge i WHERE i.hinweis = e.ursprung)
    GROUP BY ursprung
"""

CHAINS_BY_SOURCE = f"""
    SELECT ursprung, n_references IS NOT NULL AS is_root, t_id, hinweis, my_array, n_edges
    FROM ({EDGE_CHAINS}) JOIN document_edge USING (t_id) LEFT JOIN ({ROOTS}) USING (ursprung)
"""

REACHABLE = f"""
    SELECT ursprung, last_ursprung AS dok_referenz, min(depth) AS hops FROM ({PATHS}) WHERE depth > 0 GROUP BY ALL
"""

CYCLES = f"""
    SELECT dokument, min(member) AS group_id, count(*) AS group_size, min(length) AS shortest_cycle
    FROM (
        SELECT there.ursprung AS dokument, there.dok_referenz AS member, there.hops + back.hops AS length
        FROM ({REACHABLE}) there
        JOIN ({REACHABLE}) back ON back.ursprung = there.dok_referenz AND back.dok_referenz = there.ursprung
        UNION ALL
        SELECT ursprung, ursprung, min(if(ursprung = hinweis, 1, NULL)) FROM document_edge GROUP BY ursprung
    )
    GROUP BY dokument
    HAVING min(length) IS NOT NULL
"""

TYPE_CLOSURE = f"""
    SELECT layer, typ, dokument, dok_referenz, bool_or(in_cascade) AS in_cascade
    FROM (
        SELECT layer, typ, dokument, dokument AS dok_referenz, false AS in_cascade FROM type_document
        UNION ALL
        SELECT layer, typ, dokument, member, true FROM type_document JOIN ({CASCADE_MEMBERS}) USING (dokument)
    )
    GROUP BY ALL
"""

IDS_PER_TYPE = f"""
    SELECT layer, typ, list_sort(list(dok_referenz)) AS dok_referenz FROM ({TYPE_CLOSURE}) WHERE in_cascade GROUP BY ALL
"""

LOST_DOCUMENTS = f"""
    WITH linked AS (SELECT l.* FROM type_document l JOIN plan_type t ON t.t_id = l.typ AND t.layer = l.layer),
    applying AS (
        SELECT typ, layer, dokument AS dok_referenz, 0 AS hops FROM linked
        UNION ALL
        SELECT typ, layer, dok_referenz, hops FROM linked JOIN ({REACHABLE}) ON ursprung = dokument
    ),
    published AS (SELECT * FROM ({TYPE_CLOSURE}) WHERE in_cascade OR layer NOT LIKE 'erschliessung%')
    SELECT typ, dok_referenz AS dokument, layer, min(hops) AS hops
    FROM applying ANTI JOIN published USING (typ, layer, dok_referenz)
    WHERE dok_referenz IN (SELECT t_id FROM legal_document)
    GROUP BY ALL
"""
