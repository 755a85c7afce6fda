"""DuckDB SQL reference queries for the summary reports. The tests compare the job output with their results."""

from zonepress.plans.publication_sql import FEATURE_DOCUMENTS


def _display_name_sql(code_list: str, code: str) -> str:
    return f"(SELECT min_by(dispname, itfcode) FROM enum_code WHERE code_list = {code_list} AND ilicode = {code})"


DECODED_FEATURES = f"""
    SELECT f.t_id, f.layer,
        {_display_name_sql("'rechtsstatus'", "f.rechtsstatus")} AS rechtsstatus_text,
        {_display_name_sql("t.layer", "t.typ_kt")} AS typ_kt_text,
        {_display_name_sql("'verbindlichkeit'", "t.verbindlichkeit")} AS verbindlichkeit_text,
        {_display_name_sql("'nutzungsziffer_art'", "t.nutzungsziffer_art")} AS nutzungsziffer_art_text
    FROM plan_feature f LEFT JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
"""

LEGEND = """
    SELECT CAST(f.t_datasetname AS int) AS bfs_nr, f.layer, t.typ_kt, t.code_kommunal, t.bezeichnung,
        count(DISTINCT f.t_id) AS n_features, count(l.t_id) AS n_labels, max(f.publiziertab) AS latest_publiziertab
    FROM plan_feature f
    JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
    LEFT JOIN label_pos l ON l.objekt = f.t_id AND l.layer = f.layer
    GROUP BY ALL
"""

MOST_CITED_DOCUMENTS = """
    SELECT dokument, count(*) AS n_citations, CAST(sum(count(*)) OVER () AS bigint) AS n_total
    FROM (
        SELECT dokument FROM plan_feature
        UNION ALL SELECT dokument FROM type_document
        UNION ALL SELECT hinweis FROM document_edge
    )
    WHERE dokument IS NOT NULL
    GROUP BY dokument
    QUALIFY n_citations >= 0.002 * n_total
"""

# The exact distinct counts that the HyperLogLog sketch estimates.
EXACT_DOCUMENTS_PER_TYPE = f"""
    SELECT f.layer, t.typ_kt, count(DISTINCT f.t_id) AS n_features, count(DISTINCT a.dokument) AS n_documents
    FROM plan_feature f
    LEFT JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
    LEFT JOIN ({FEATURE_DOCUMENTS}) a ON a.feature_id = f.t_id
    GROUP BY ALL
"""
