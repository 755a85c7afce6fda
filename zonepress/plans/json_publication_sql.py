"""DuckDB reference queries for the JSON publication. Tests compare the job output against these queries."""

from zonepress.plans.cascades_sql import CASCADE_MEMBERS, REACHABLE, TYPE_CLOSURE
from zonepress.plans.documents_sql import LEGAL_DOCUMENT_JSON, PLAN_DOCUMENT_JSON
from zonepress.plans.publication_sql import (
    BASE_TYPE_COLUMNS,
    ENRICHED_FEATURES,
    FEATURE_COLUMNS,
    TYPE_COLUMNS,
)

_OWN_DOCUMENT = "SELECT t_id AS dokument, t_id AS member FROM legal_document"
_ALL_REACHABLE = (
    f"{_OWN_DOCUMENT} UNION SELECT ursprung, dok_referenz FROM ({REACHABLE})"
)
_CLOSURE = f"SELECT typ, layer, dok_referenz AS member FROM ({TYPE_CLOSURE})"
_LINKS = "SELECT DISTINCT typ, layer, dokument FROM type_document"


def _build_features_query(
    type_documents_sql: str, direct_documents_sql: str, needs_type: bool = False
) -> str:
    """Build a query for all features, concatenating type-level (list 1) and direct (list 2) documents into a string."""
    return f"""
        WITH entry AS (
            SELECT f.t_id AS feature_id, 1 AS list_no, member
            FROM plan_feature f
            JOIN plan_type t ON t.t_id = f.typ AND t.layer = f.layer
            JOIN ({type_documents_sql}) c ON c.typ = t.t_id AND c.layer = t.layer
            UNION ALL
            SELECT t_id, 2, member FROM plan_feature JOIN ({direct_documents_sql}) USING (dokument)
        ),
        written AS (
            SELECT feature_id AS t_id, string_agg(json_dokument, ';' ORDER BY list_no, member) AS dok_id
            FROM entry JOIN ({LEGAL_DOCUMENT_JSON}) d ON d.t_id = member
            GROUP BY feature_id
            HAVING {"min(list_no) = 1" if needs_type else "true"}
        ),
        plan AS (
            SELECT f.t_id, json_dokument AS dok_titel FROM plan_feature f JOIN ({PLAN_DOCUMENT_JSON}) p ON p.t_id = plandokument
        )
        SELECT CAST(t_datasetname AS int) AS bfs_nr, *
        FROM ({ENRICHED_FEATURES}) LEFT JOIN written USING (t_id) LEFT JOIN plan USING (t_id)
    """


_FEATURES_WITH_CASCADES = _build_features_query(
    f"{_CLOSURE} WHERE in_cascade OR layer NOT LIKE 'erschliessung%'", CASCADE_MEMBERS
)
_FEATURES_FIRST_VERSION = _build_features_query(
    f"{_CLOSURE} WHERE in_cascade", _OWN_DOCUMENT, needs_type=True
)
_FEATURES_WITH_ALL_REACHABLE = _build_features_query(
    f"SELECT * FROM ({_LINKS}) JOIN ({_ALL_REACHABLE}) USING (dokument)", _ALL_REACHABLE
)


def _build_layer_query(
    layer: str,
    type_columns: str = TYPE_COLUMNS,
    more: str = "",
    features: str = _FEATURES_WITH_CASCADES,
) -> str:
    columns = (
        f"bfs_nr, t_ili_tid, {FEATURE_COLUMNS}, geometrie, {type_columns}, dok_id{more}"
    )
    return f"SELECT {columns} FROM ({features}) WHERE layer = '{layer}'"


BASE_ZONING = _build_layer_query("grundnutzung", BASE_TYPE_COLUMNS)
BASE_ZONING_FIRST_VERSION = _build_layer_query(
    "grundnutzung", BASE_TYPE_COLUMNS, features=_FEATURES_FIRST_VERSION
)
BASE_ZONING_ALL_REACHABLE = _build_layer_query(
    "grundnutzung", BASE_TYPE_COLUMNS, features=_FEATURES_WITH_ALL_REACHABLE
)
OVERLAY_AREAS = _build_layer_query("ueberlagernd_flaeche", more=", dok_titel")
OVERLAY_LINES = _build_layer_query("ueberlagernd_linie")
OVERLAY_POINTS = _build_layer_query("ueberlagernd_punkt")
ACCESS_AREAS = _build_layer_query("erschliessung_flaechenobjekt")
ACCESS_LINES = _build_layer_query("erschliessung_linienobjekt")
ACCESS_POINTS = _build_layer_query("erschliessung_punktobjekt")

ROWS_PER_TABLE = f"""
    SELECT layer AS table_name, bfs_nr, count(*) AS n_rows, count(dok_id) AS n_with_documents
    FROM ({_FEATURES_WITH_CASCADES})
    GROUP BY ALL
"""

ALL_LAYERS = f"SELECT t_id, layer, bfs_nr, t_ili_tid, typ_kt, dok_id, dok_titel FROM ({_FEATURES_WITH_CASCADES})"
