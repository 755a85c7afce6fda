"""DuckDB reference query that the tests use to verify the final result of the feature stream."""

from zonepress.plans.publication_sql import ENRICHED_FEATURES, FEATURE_DOCUMENTS

PUBLISHED_FEATURES = f"""
    SELECT f.t_id, f.layer, CAST(f.t_datasetname AS int) AS bfs_nr, geometrie, typ_kt, typ_bezeichnung,
        count(d.t_id) AS n_documents, string_agg(DISTINCT d.titel, ', ' ORDER BY d.titel) AS dok_titel
    FROM ({ENRICHED_FEATURES}) f
    LEFT JOIN ({FEATURE_DOCUMENTS}) a ON a.feature_id = f.t_id
    LEFT JOIN legal_document d ON d.t_id = a.dokument
    GROUP BY ALL
"""
