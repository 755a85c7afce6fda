"""Reference implementations of the data quality checks in DuckDB SQL. Tests compare the jobs with these queries."""

from zonepress.plans.publication_sql import (
    FEATURE_DOCUMENTS,
    LINK_PREFIX,
    MERGED_FEATURES,
)

_union_all = " UNION ALL ".join

_LAYERED_TABLES = ("plan_feature", "plan_type", "type_document", "label_pos")
_UNLAYERED_TABLES = (
    "legal_document",
    "document_edge",
    "plan_document",
    "plan_perimeter",
    "plan_office",
    "data_stock",
)

_ALL_ROWS = _union_all(
    f"SELECT '{table}' AS table_name, t_id, t_basket, t_datasetname,"
    f" {'layer' if table in _LAYERED_TABLES else 'NULL'} AS layer FROM {table}"
    for table in _LAYERED_TABLES + _UNLAYERED_TABLES
)

NUMBER_AND_VERDICT = """
    if(regexp_full_match(t_datasetname, '[0-9]{4}'), try_cast(t_datasetname AS int), NULL) AS bfs_nr,
    CASE WHEN bfs_nr IS NULL THEN 'not_a_number' WHEN bfs_nr BETWEEN 2401 AND 2622 THEN 'ok' ELSE 'out_of_range' END
        AS verdict
"""


def _cell_projection(table: str, column: str) -> str:
    return (
        f"'{table}' AS table_name, r.t_id, '{column}' AS column_name, r.t_datasetname"
    )


DATASET_NUMBERS = f"""
    SELECT t_datasetname, {NUMBER_AND_VERDICT}, count(*) AS n_rows, count(DISTINCT table_name) AS n_tables
    FROM ({_ALL_ROWS})
    GROUP BY t_datasetname
"""

LOAD_AUDIT = f"""
    SELECT concat_ws('.', table_name, layer) AS class_name, t_datasetname, t_basket,
        count(*) AS n_objects, min(t_id) AS start_t_id, max(t_id) AS end_t_id
    FROM ({_ALL_ROWS})
    GROUP BY ALL
"""

INVALID_CODES = _union_all(
    f"""
    SELECT {_cell_projection(table, column)}, r.{column} AS code_value, if(count(c.ilicode) = 0, 'unknown', 'inactive') AS problem
    FROM {table} r
    LEFT JOIN enum_code c
        ON c.ilicode = r.{column} AND c.code_list = {"r.layer" if column == "typ_kt" else repr(column)}
    WHERE r.{column} IS NOT NULL
    GROUP BY r.t_id, r.t_datasetname, r.{column}
    HAVING bool_and(c.inactive) IS NOT FALSE
    """
    for table, columns in {
        "plan_feature": ["rechtsstatus"],
        "plan_type": ["typ_kt", "nutzungsziffer_art", "verbindlichkeit"],
        "legal_document": ["kanton", "rechtsstatus"],
        "plan_document": ["kanton", "rechtsstatus"],
        "plan_perimeter": ["planungsart", "verfahrensstufe"],
        "label_pos": ["hali", "vali", "groesse"],
    }.items()
    for column in columns
)

ORPHAN_REFERENCES = _union_all(
    f"""
    SELECT {_cell_projection(table, column)}, r.{column} AS target_id,
        CASE
            WHEN t.t_id IS NULL THEN 'missing'
            WHEN {"t.layer <> r.layer" if table in _LAYERED_TABLES and target in _LAYERED_TABLES else "false"} THEN 'wrong_layer'
            WHEN t.t_datasetname <> r.t_datasetname THEN 'other_dataset'
        END AS problem
    FROM {table} r LEFT JOIN {target} t ON t.t_id = r.{column}
    WHERE r.{column} IS NOT NULL AND problem IS NOT NULL
    """
    for table, column, target in [
        ("plan_feature", "typ", "plan_type"),
        ("plan_feature", "dokument", "legal_document"),
        ("plan_feature", "plandokument", "plan_document"),
        ("type_document", "typ", "plan_type"),
        ("type_document", "dokument", "legal_document"),
        ("document_edge", "ursprung", "legal_document"),
        ("document_edge", "hinweis", "legal_document"),
        ("label_pos", "objekt", "plan_feature"),
        ("label_pos", "perimeter", "plan_perimeter"),
        ("data_stock", "amt", "plan_office"),
    ]
)

UNUSED_OBJECTS = _union_all(
    f"SELECT '{table}' AS table_name, t_id, t_datasetname FROM {table} r WHERE "
    + " AND ".join(
        f"NOT EXISTS (SELECT 1 FROM {reference})" for reference in references
    )
    for table, references in {
        "plan_type": ["plan_feature u WHERE u.typ = r.t_id AND u.layer = r.layer"],
        "plan_document": ["plan_feature u WHERE u.plandokument = r.t_id"],
        "plan_office": ["data_stock u WHERE u.amt = r.t_id"],
        "legal_document": [
            "plan_feature u WHERE u.dokument = r.t_id",
            "type_document u WHERE u.dokument = r.t_id",
            "document_edge u WHERE u.hinweis = r.t_id",
        ],
    }.items()
)

OVERLONG_VALUES = _union_all(
    f"""
    SELECT {_cell_projection(table, column)},
        CAST(length({LINK_PREFIX if column == "planimweb" else "''"} || {column}) AS int) AS value_length,
        {max_length} AS max_length
    FROM {table} r
    WHERE value_length > max_length
    """
    for table, column, max_length in [
        ("plan_feature", "rechtsstatus", 20),
        ("plan_type", "typ_kt", 60),
        ("plan_type", "verbindlichkeit", 30),
        ("plan_type", "nutzungsziffer_art", 20),
        ("plan_document", "rechtsstatus", 20),
        ("plan_document", "planimweb", 1023),
        ("plan_perimeter", "planungsart", 30),
        ("plan_perimeter", "verfahrensstufe", 30),
    ]
)

_ABSOLUTE_LINK_PATTERN = "'^(/|[hH][tT][tT][pP][sS]?://)'"

RULE_VIOLATIONS = _union_all(
    f"SELECT {_cell_projection(table, column)}, '{rule}' AS rule_name FROM {table} r WHERE {predicate}"
    for table, column, rule, predicate in [
        ("legal_document", "dokumentid", "leave_empty", "length(dokumentid) > 0"),
        (
            "plan_document",
            "plandokumentid",
            "leave_empty",
            "length(plandokumentid) > 0",
        ),
        ("plan_feature", "name_nummer", "leave_empty", "length(name_nummer) > 0"),
        ("plan_perimeter", "name_nummer", "leave_empty", "length(name_nummer) > 0"),
        (
            "plan_type",
            "code_kommunal",
            "four_digits",
            "NOT regexp_full_match(code_kommunal, '[0-9]{4}')",
        ),
        (
            "legal_document",
            "textimweb",
            "relative_path",
            f"regexp_matches(textimweb, {_ABSOLUTE_LINK_PATTERN})",
        ),
        (
            "plan_document",
            "planimweb",
            "relative_path",
            f"regexp_matches(planimweb, {_ABSOLUTE_LINK_PATTERN})",
        ),
        ("label_pos", "ori", "gon_range", "ori < 0 OR ori > 399"),
    ]
)

_OBJECT_IDS = _union_all(
    f"SELECT '{table}' AS table_name, t_ili_tid, t_datasetname FROM {table} WHERE t_ili_tid IS NOT NULL"
    for table in ("plan_feature", "plan_type", "legal_document", "plan_document")
)

DUPLICATE_OBJECT_IDS = f"""
    SELECT t_ili_tid, count(*) AS n_rows, count(DISTINCT t_datasetname) AS n_datasets,
        string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names
    FROM ({_OBJECT_IDS})
    GROUP BY t_ili_tid
    HAVING count(*) > 1
"""

MERGE_GROUPS = f"""
    SELECT unnest(ids) AS t_id, layer, t_datasetname, ids[1] AS group_id, len(ids) AS group_size
    FROM ({MERGED_FEATURES})
    WHERE len(ids) > 1
"""

SCORECARD = f"""
    SELECT t_datasetname, count(*) AS n_features, count(*) FILTER (no_type) AS n_no_type,
        count(*) FILTER (no_documents) AS n_no_documents, count(*) FILTER (no_geometry) AS n_no_geometry,
        count(*) FILTER (bad_status) AS n_bad_status,
        count(*) FILTER (NOT (no_type OR no_documents OR no_geometry OR bad_status)) / count(*) AS clean_share
    FROM (
        SELECT t_datasetname,
            NOT EXISTS (SELECT 1 FROM plan_type t WHERE t.t_id = f.typ AND t.layer = f.layer) AS no_type,
            t_id NOT IN (SELECT feature_id FROM ({FEATURE_DOCUMENTS})) AS no_documents,
            geometrie IS NULL AS no_geometry,
            NOT EXISTS (SELECT 1 FROM enum_code WHERE code_list = 'rechtsstatus' AND ilicode = f.rechtsstatus)
                AS bad_status
        FROM plan_feature f
    )
    GROUP BY t_datasetname
"""
