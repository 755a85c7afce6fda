"""Data quality checks on the capture tables. Each check reports violations instead of failing on them.

The capture tables enforce neither foreign keys nor code lists, so violations are detected here. The checks are
derived from the model, and a table is scanned once per role regardless of how many of its columns are checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.datasets import NAME_CHECK_EXPRS
from zonepress.functions.documents import published_value
from zonepress.model.capture import CANTONAL_TYPE, CAPTURE_TABLES, VALUE_RANGES
from zonepress.model.publication import (
    FEATURE_FIELDS,
    WIDTH_OVERRIDES,
    PERIMETER_FIELDS,
    PLAN_FIELDS,
    TYPE_FIELDS,
)
from zonepress.model.tables import Table, Tables
from zonepress.operators import catalogue
from zonepress.operators.codes import distinct_codes
from zonepress.operators.flatten import descriptive_columns, enrich_features
from zonepress.operators.joins import lookup, splittable_join, union_all
from zonepress.session import checkpoint
from zonepress.sources.tables import Source, open_tables

# Capture conventions by rule name: the violation predicate template and the column it applies to in each table.
CAPTURE_RULES = {
    "leave_empty": (
        "{} != ''",
        {
            "legal_document": "dokumentid",
            "plan_document": "plandokumentid",
            "plan_feature": "name_nummer",
            "plan_perimeter": "name_nummer",
        },
    ),
    "four_digits": (r"{} NOT RLIKE r'\A[0-9]{{4}}\z'", {"plan_type": "code_kommunal"}),
    "relative_path": (
        r"{} RLIKE r'(?i)\A(/|https?://)'",
        {"legal_document": "textimweb", "plan_document": "planimweb"},
    ),
    "gon_range": (
        "{{}} NOT BETWEEN {} AND {}".format(*VALUE_RANGES["ori"]),
        {"label_pos": "ori"},
    ),
}

# Tables whose rows are unused unless another row references them.
SUPPORTING_TABLES = ("plan_type", "legal_document", "plan_document", "plan_office")

# Foreign keys that identify the owner of a link row. They do not count as usage of the type or document.
OWNER_REFERENCES = (("type_document", "typ"), ("document_edge", "ursprung"))

_CELL_COLUMNS = ("table_name", "t_id", "column_name", "t_datasetname")


def _unpivot_columns(
    tables: Tables, columns: Mapping[tuple[str, str], Sequence[str]], *aliases: str
) -> DataFrame:
    """Unpivot to one row per record and checked column. ``columns`` maps (table, column) to the SQL for each alias."""
    stack_args_by_table = {}
    for (table, column), exprs in columns.items():
        stack_args_by_table.setdefault(table, []).append(
            f"'{column}', {', '.join(exprs)}"
        )
    return union_all(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            "t_id",
            "t_datasetname",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, {', '.join(aliases)})",
        )
        for table, stack_args in stack_args_by_table.items()
    )


def _layer_sql(*tables: Table) -> str:
    """Return SQL for the layer if all tables are layered, else ``''``. References match on layer only in that case."""
    return "layer" if all(table.layered for table in tables) else "''"


def _references(
    tables: Tables, target_tables: Sequence[str], skip: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Return all non-null foreign keys to the target tables, excluding the columns in ``skip``."""
    columns = {
        (table.name, field.name): (
            f"'{field.target}'",
            field.name,
            _layer_sql(table, CAPTURE_TABLES[field.target]),
        )
        for table in CAPTURE_TABLES.values()
        for field in table.references
        if field.target in target_tables and (table.name, field.name) not in skip
    }
    return _unpivot_columns(
        tables, columns, "target_table", "target_id", "layer"
    ).filter("target_id IS NOT NULL")


def _keys(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return the primary keys of the given tables, with layer and dataset, for resolving references."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS target_table",
            "t_id AS target_id",
            f"{_layer_sql(CAPTURE_TABLES[name])} AS target_layer",
            "t_datasetname AS target_dataset",
        )
        for name in table_names
    )


def check_dataset_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Report each loaded dataset's size and whether its name is a municipality number in the allowed range."""
    tables = open_tables(spark, source)
    return (
        union_all(
            tables[name].selectExpr(f"'{name}' AS table_name", "t_datasetname")
            for name in CAPTURE_TABLES
        )
        .groupBy("t_datasetname")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT table_name) AS n_tables"),
        )
        .selectExpr("t_datasetname", *NAME_CHECK_EXPRS, "n_rows", "n_tables")
    )


def capture_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and key range of loaded objects per class, municipality and basket."""
    tables = open_tables(spark, source)
    objects = union_all(
        tables[name].selectExpr(
            (
                f"'{name}.' || layer AS class_name"
                if table.layered
                else f"'{name}' AS class_name"
            ),
            "t_datasetname",
            "t_basket",
            "t_id",
        )
        for name, table in CAPTURE_TABLES.items()
    )
    return objects.groupBy("class_name", "t_datasetname", "t_basket").agg(
        F.expr("count(*) AS n_objects"),
        F.expr("min(t_id) AS start_t_id"),
        F.expr("max(t_id) AS end_t_id"),
    )


def check_code_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find coded values that are unknown or retired. Matching is case- and whitespace-sensitive; nulls are ignored."""
    tables = open_tables(spark, source)
    columns = {
        (table.name, field.name): (
            field.name,
            "layer" if field.name == CANTONAL_TYPE else f"'{field.name}'",
        )
        for table in CAPTURE_TABLES.values()
        for field in table.fields
        if field.coded
    }
    code_values = _unpivot_columns(tables, columns, "code_value", "code_list").filter(
        "code_value IS NOT NULL"
    )
    return (
        lookup(
            code_values, distinct_codes(tables["enum_code"]), "code_list", "code_value"
        )
        .filter("retired IS NOT FALSE")
        .selectExpr(
            *_CELL_COLUMNS,
            "code_value",
            "IF(retired, 'inactive', 'unknown') AS problem",
        )
    )


def check_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find references whose target is missing or belongs to another layer or municipality."""
    tables = open_tables(spark, source)
    target_tables = sorted(
        {
            field.target
            for table in CAPTURE_TABLES.values()
            for field in table.references
        }
    )
    problem_expr = """
        CASE
            WHEN target_dataset IS NULL THEN 'missing'
            WHEN target_layer != layer THEN 'wrong_layer'
            WHEN target_dataset != t_datasetname THEN 'other_dataset'
        END AS problem
    """
    resolved = lookup(
        _references(tables, target_tables),
        _keys(tables, target_tables),
        "target_id",
        "target_table",
    )
    return resolved.selectExpr(*_CELL_COLUMNS, "target_id", problem_expr).filter(
        "problem IS NOT NULL"
    )


def check_unused_objects(spark: SparkSession, source: Source) -> DataFrame:
    """Find unreferenced types, documents, plan documents and offices. Outgoing references do not count as usage."""
    tables = open_tables(spark, source)
    references = _references(tables, SUPPORTING_TABLES, skip=OWNER_REFERENCES)
    referenced_keys = references.selectExpr(
        "target_id", "target_table", "layer AS target_layer"
    ).distinct()
    return (
        _keys(tables, SUPPORTING_TABLES)
        .join(referenced_keys, referenced_keys.columns, "left_anti")
        .selectExpr(
            "target_table AS table_name",
            "target_id AS t_id",
            "target_dataset AS t_datasetname",
        )
    )


def check_publication_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Find captured values that are too long for their publication column, so they can be fixed before publishing."""
    published_fields = {
        "plan_feature": FEATURE_FIELDS,
        "plan_type": TYPE_FIELDS,
        "plan_document": PLAN_FIELDS,
        "plan_perimeter": PERIMETER_FIELDS,
    }
    columns = {
        (table, field.origin): (
            f"length({published_value(field.origin)})",
            str(field.width),
        )
        for table, fields in published_fields.items()
        for field in fields
        if field.origin in WIDTH_OVERRIDES
        or published_value(field.origin) != field.origin
    }
    lengths = _unpivot_columns(
        open_tables(spark, source), columns, "value_length", "max_length"
    )
    return lengths.filter("value_length > max_length").select(
        *_CELL_COLUMNS, "value_length", "max_length"
    )


def check_capture_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find violations of the capture conventions: must-be-empty fields, local codes, relative paths, angles in gon."""
    columns = {
        (table, column): (f"IF({predicate.format(column)}, '{rule}', NULL)",)
        for rule, (predicate, column_by_table) in CAPTURE_RULES.items()
        for table, column in column_by_table.items()
    }
    rule_results = _unpivot_columns(open_tables(spark, source), columns, "rule_name")
    return rule_results.filter("rule_name IS NOT NULL").select(
        *_CELL_COLUMNS, "rule_name"
    )


def check_duplicate_object_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate object ids, which should be globally unique, and the tables they occur in."""
    tables = open_tables(spark, source)
    table_names = sorted(
        name for name, table in CAPTURE_TABLES.items() if "t_ili_tid" in table.columns
    )
    table_name_exprs = ", ".join(
        f"IF(bool_or(table_no = {i}), '{name}', NULL)"
        for i, name in enumerate(table_names)
    )
    ids = union_all(
        tables[name].selectExpr("t_ili_tid", "t_datasetname", f"{i} AS table_no")
        for i, name in enumerate(table_names)
    )
    return (
        ids.filter("t_ili_tid IS NOT NULL")
        .groupBy("t_ili_tid")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT t_datasetname) AS n_datasets"),
            F.expr(f"concat_ws(',', {table_name_exprs}) AS table_names"),
        )
        .filter("n_rows > 1")
    )


def check_merged_features(spark: SparkSession, source: Source) -> DataFrame:
    """Find the features that the flat publication merges, which explains why it has fewer rows than were captured.

    Features are compared by a SHA-256 hash of their descriptive columns to keep geometries out of the aggregation.
    """
    description_json = (
        f"to_json(struct(t_datasetname, {', '.join(descriptive_columns())}))"
    )
    features = enrich_features(open_tables(spark, source)).selectExpr(
        "t_id",
        "layer",
        "t_datasetname",
        f"unhex(sha2({description_json}, 256)) AS digest",
    )
    features = checkpoint(features)
    groups = features.groupBy("digest").agg(
        F.expr("min(t_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return splittable_join(features, groups.filter("group_size > 1"), ["digest"]).drop(
        "digest"
    )


def quality_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count the features per municipality that lack a type, documents, a geometry or a known legal status."""
    tables = open_tables(spark, source)
    documented_types = (
        catalogue.select_linked_documents(tables)
        .selectExpr("typ", "layer", "true AS type_has_documents")
        .distinct()
    )
    types = catalogue.select_types(tables, "true AS has_type").join(
        documented_types, ["typ", "layer"], "left"
    )
    statuses = tables["enum_code"].filter("code_list = 'rechtsstatus'")
    statuses = statuses.selectExpr(
        "ilicode AS rechtsstatus", "true AS known_status"
    ).distinct()
    features = tables["plan_feature"].selectExpr(
        "*", "geometrie IS NULL AS no_geometry"
    )
    features = lookup(features, statuses, "rechtsstatus")
    features = lookup(
        features,
        catalogue.select_titled_documents(tables, "true AS has_own_document"),
        "dokument",
    )
    defect_predicates = {
        "n_no_type": "has_type IS NULL",
        "n_no_documents": "type_has_documents IS NULL AND has_own_document IS NULL",
        "n_no_geometry": "no_geometry",
        "n_bad_status": "known_status IS NULL",
    }
    return (
        lookup(features, types, "typ", "layer")
        .groupBy("t_datasetname")
        .agg(
            F.expr("count(*) AS n_features"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in defect_predicates.items()
            ),
            F.expr(
                f"count_if(NOT ({' OR '.join(defect_predicates.values())})) / count(*) AS clean_share"
            ),
        )
    )
