"""DuckDB reference queries for the flat publication. Tests compare the job output against these queries."""

LINK_PREFIX = "'https://plans.example/pdf/'"

# One row per feature and applicable legal document.
FEATURE_DOCUMENTS = """
    SELECT feature_id, dokument, layer, bool_or(direct) AS is_direct, bool_or(NOT direct) AS via_type
    FROM (
        SELECT f.t_id AS feature_id, d.t_id AS dokument, f.layer, true AS direct
        FROM plan_feature f JOIN legal_document d ON d.t_id = f.dokument AND d.titel IS NOT NULL
        UNION ALL
        SELECT f.t_id, d.t_id, f.layer, false
        FROM plan_feature f
        JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
        JOIN type_document l ON l.typ = t.t_id AND l.layer = t.layer
        JOIN legal_document d ON d.t_id = l.dokument
    )
    GROUP BY ALL
"""

ENRICHED_FEATURES = f"""
    SELECT f.t_id, f.layer, f.t_datasetname, f.t_ili_tid, f.geometrie,
        t.typ_kt, t.code_kommunal AS typ_code_kommunal, t.nutzungsziffer AS typ_nutzungsziffer,
        t.nutzungsziffer_art AS typ_nutzungsziffer_art, t.geschosszahl AS typ_geschosszahl,
        t.bezeichnung AS typ_bezeichnung, t.abkuerzung AS typ_abkuerzung,
        t.verbindlichkeit AS typ_verbindlichkeit, t.bemerkungen AS typ_bemerkungen,
        f.name_nummer, f.rechtsstatus, f.publiziertab, f.bemerkungen, f.erfasser, f.datum,
        p.plandokumentid AS plan_plandokumentid, p.titel AS plan_titel, p.offiziellertitel AS plan_offiziellertitel,
        p.offiziellenr AS plan_offiziellenr, p.kanton AS plan_kanton, p.gemeinde AS plan_gemeinde,
        p.publiziertab AS plan_publiziertab, p.rechtsstatus AS plan_rechtsstatus,
        {LINK_PREFIX} || p.planimweb AS plan_planimweb, p.bemerkungen AS plan_bemerkungen
    FROM plan_feature f
    LEFT JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
    LEFT JOIN plan_document p ON p.t_id = f.plandokument
"""

MERGED_FEATURES = f"SELECT * EXCLUDE (t_id), list(t_id ORDER BY t_id) AS ids FROM ({ENRICHED_FEATURES}) GROUP BY ALL"

_DOCUMENT_TEXTS = {
    "dok_id": "d.dokumentid",
    "dok_titel": "d.titel",
    "dok_offiziellertitel": "d.offiziellertitel",
    "dok_abkuerzung": "d.abkuerzung",
    "dok_offiziellenr": "d.offiziellenr",
    "dok_kanton": "d.kanton",
    "dok_gemeinde": "CAST(d.gemeinde AS varchar)",
    "dok_publiziertab": "CAST(d.publiziertab AS varchar)",
    "dok_rechtsstatus": "d.rechtsstatus",
    "dok_textimweb": f"if(a.layer = 'ueberlagernd_punkt', '', {LINK_PREFIX}) || d.textimweb",
    "dok_bemerkungen": "d.bemerkungen",
    "dok_rechtsvorschrift": "CAST(d.rechtsvorschrift AS varchar)",
}

_DOCUMENT_AGGREGATIONS = ", ".join(
    f"list_aggregate(list_sort(list_distinct(list({expr}))), 'string_agg', ', ') AS {name}"
    for name, expr in _DOCUMENT_TEXTS.items()
)

FLAT_FEATURES = f"""
    WITH merged AS ({MERGED_FEATURES}),
    pooled AS (
        SELECT first_id, {_DOCUMENT_AGGREGATIONS}
        FROM (SELECT ids[1] AS first_id, unnest(ids) AS feature_id FROM merged)
        JOIN ({FEATURE_DOCUMENTS}) a USING (feature_id)
        JOIN legal_document d ON d.t_id = a.dokument
        GROUP BY first_id
    )
    SELECT CAST(t_datasetname AS int) AS bfs_nr, * FROM merged LEFT JOIN pooled ON first_id = ids[1]
"""

TYPE_COLUMNS = "typ_kt, typ_code_kommunal, typ_bezeichnung, typ_abkuerzung, typ_verbindlichkeit, typ_bemerkungen"
BASE_TYPE_COLUMNS = "COLUMNS('^typ_')"
FEATURE_COLUMNS = (
    "name_nummer, rechtsstatus, publiziertab, bemerkungen, erfasser, datum"
)


def _build_layer_query(
    layer: str, type_columns: str = TYPE_COLUMNS, more: str = ""
) -> str:
    columns = f"bfs_nr, t_ili_tid, geometrie, {type_columns}, {FEATURE_COLUMNS}, COLUMNS('^dok_'){more}"
    return f"SELECT {columns} FROM ({FLAT_FEATURES}) WHERE layer = '{layer}'"


BASE_ZONING = _build_layer_query("grundnutzung", BASE_TYPE_COLUMNS)
OVERLAY_AREAS = _build_layer_query("ueberlagernd_flaeche", more=", COLUMNS('^plan_')")
OVERLAY_LINES = _build_layer_query("ueberlagernd_linie")
OVERLAY_POINTS = _build_layer_query("ueberlagernd_punkt")
ACCESS_AREAS = _build_layer_query("erschliessung_flaechenobjekt")
ACCESS_LINES = _build_layer_query("erschliessung_linienobjekt")
ACCESS_POINTS = _build_layer_query("erschliessung_punktobjekt")

_FEATURE_LABELS = f"""
    SELECT CAST(f.t_datasetname AS int) AS bfs_nr, t_ili_tid, typ_bezeichnung, typ_abkuerzung, typ_verbindlichkeit,
        typ_bemerkungen, typ_kt, typ_code_kommunal, ori AS pos_ori, hali AS pos_hali, vali AS pos_vali,
        groesse AS pos_groesse, pos, l.layer LIKE 'erschliessung%' AS is_access
    FROM label_pos l LEFT JOIN ({ENRICHED_FEATURES}) f ON f.t_id = l.objekt AND f.layer = l.layer
    WHERE l.layer <> 'perimeter'
    QUALIFY row_number() OVER (PARTITION BY l.layer, f.t_id, pos, ori, hali, vali, groesse) = 1
"""

ZONING_LABELS = (
    f"SELECT * EXCLUDE (is_access) FROM ({_FEATURE_LABELS}) WHERE NOT is_access"
)
ACCESS_LABELS = f"SELECT * EXCLUDE (is_access) FROM ({_FEATURE_LABELS}) WHERE is_access"

PERIMETERS = """
    SELECT CAST(t_datasetname AS int) AS bfs_nr, * EXCLUDE (t_basket, t_datasetname) FROM plan_perimeter
"""

PERIMETER_LABELS = """
    SELECT CAST(l.t_datasetname AS int) AS bfs_nr, l.t_id, p.verfahrensstufe, p.name_nummer, pos,
        ori AS pos_ori, hali AS pos_hali, vali AS pos_vali, groesse AS pos_groesse
    FROM label_pos l LEFT JOIN plan_perimeter p ON p.t_id = l.perimeter
    WHERE l.layer = 'perimeter'
"""

TRANSFER_METADATA = """
    SELECT CAST(s.t_datasetname AS int) AS bfs_nr, s.t_id, CAST(NULL AS varchar) AS amt_name, o.amtimweb,
        s.stand, s.lieferdatum, s.bemerkungen
    FROM data_stock s LEFT JOIN plan_office o ON o.t_id = s.amt
"""

ROWS_PER_TABLE = f"""
    SELECT table_name, bfs_nr, count(*) AS n_rows
    FROM (
        SELECT layer AS table_name, CAST(t_datasetname AS int) AS bfs_nr FROM ({MERGED_FEATURES})
        UNION ALL SELECT 'nutzungsplanung_beschriftung', bfs_nr FROM ({ZONING_LABELS})
        UNION ALL SELECT 'erschliessung_beschriftung', bfs_nr FROM ({ACCESS_LABELS})
        UNION ALL SELECT 'vs_perimeter_verfahrensstand', bfs_nr FROM ({PERIMETERS})
        UNION ALL SELECT 'vs_perimeter_beschriftung', bfs_nr FROM ({PERIMETER_LABELS})
        UNION ALL SELECT 'transfermetadaten', bfs_nr FROM ({TRANSFER_METADATA})
    )
    GROUP BY ALL
"""

FEATURE_LENGTH_CHECKS = f"""
    SELECT t_id, layer, CAST(t_datasetname AS int) AS bfs_nr, too_long IS NULL AS written, too_long
    FROM (
        SELECT *, nullif(concat_ws(',',
            CASE WHEN length(plan_planimweb) > 1023 THEN 'plan_planimweb' END,
            CASE WHEN length(plan_rechtsstatus) > 20 THEN 'plan_rechtsstatus' END,
            CASE WHEN length(rechtsstatus) > 20 THEN 'rechtsstatus' END,
            CASE WHEN length(typ_kt) > 60 THEN 'typ_kt' END,
            CASE WHEN length(typ_nutzungsziffer_art) > 20 THEN 'typ_nutzungsziffer_art' END,
            CASE WHEN length(typ_verbindlichkeit) > 30 THEN 'typ_verbindlichkeit' END
        ), '') AS too_long
        FROM ({ENRICHED_FEATURES})
    )
"""

FEATURE_DIGEST = f"""
    SELECT layer, bfs_nr, t_ili_tid, rechtsstatus, publiziertab, geometrie, typ_kt, plan_titel, dok_titel
    FROM ({FLAT_FEATURES})
"""
