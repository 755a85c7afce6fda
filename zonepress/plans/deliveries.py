"""Jobs that inspect and validate transfer files without modifying the capture tables.

``source`` holds the tables ``transfer_file`` and ``enum_code``. Duplicate ``transfer_file`` rows count once.
A file is *accepted* if its name starts with an allowed municipality number and it passes validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.datasets import DATASET_NAME_EXPR, NAME_CHECK_EXPRS
from zonepress.functions.delivered import child_text, child_values, project_objects
from zonepress.functions.sql import literal_map
from zonepress.model.capture import (
    CAPTURE_TABLES,
    LINE,
    PLAN_FEATURE,
    PLAN_PERIMETER,
    POINT,
    POLYGON,
    REFERENCE_TARGETS,
)
from zonepress.model.logs import FINDINGS, IMPORT_AUDIT, LOST_CONTENT, UNREADABLE_FILES
from zonepress.operators import model_rules
from zonepress.operators.objects import (
    all_objects_sql,
    linked_objects,
    with_built_geometry,
)
from zonepress.operators.parsing import filter_new_files, parse, prepare_for_parsing
from zonepress.operators.validation import (
    FAULT_TYPES,
    N_OBJECTS,
    accepted,
    explode_findings,
    validate,
)
from zonepress.session import checkpoint
from zonepress.sources.deliveries import open_deliveries
from zonepress.sources.store import TableStore, append, replace
from zonepress.sources.tables import Source, open_tables

_VALIDATION_RESULT_COLUMNS = (
    "file_id",
    "file_name",
    "readable",
    "model",
    "model_ok",
    "findings",
    "valid",
)


def read_accepted_files(
    spark: SparkSession, source: Source, *columns: str, with_geometry: bool = False
) -> DataFrame:
    """Read the accepted files from ``source``; see :func:`zonepress.operators.validation.accepted`."""
    tables = open_tables(spark, source)
    return accepted(
        prepare_for_parsing(tables["transfer_file"]),
        tables["enum_code"],
        *columns,
        with_geometry=with_geometry,
    )


def import_check_file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each file's dataset name and check that it is a municipality number in the allowed range.

    ``source`` may also be a transfer file or a directory of transfer files.
    """
    return (
        open_deliveries(spark, source)
        .selectExpr("file_id", "file_name", DATASET_NAME_EXPR)
        .distinct()
        .selectExpr("*", *NAME_CHECK_EXPRS)
    )


def import_validate_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    deliveries: Source | None = None,
) -> DataFrame:
    """Validate every file, regardless of its name, and count its faults by type.

    Each fault is also written to the ``findings`` table at ``target``, with its file, object, column and value.
    ``deliveries`` may point to a transfer file or directory to validate instead of the files in ``source``.
    """
    files = prepare_for_parsing(open_deliveries(spark, deliveries or source))
    validated = validate(parse(files), open_tables(spark, source)["enum_code"])
    results = validated.selectExpr(
        *_VALIDATION_RESULT_COLUMNS, f"bigint({N_OBJECTS}) AS n_objects"
    )
    results = checkpoint(results.dropDuplicates(["file_id"]))
    TableStore(spark, target).commit(replace(explode_findings(results), FINDINGS))
    count_exprs = (
        f"bigint(array_size(filter(findings, f -> f.fault = '{fault}'))) AS n_{fault}_faults"
        for fault in FAULT_TYPES
    )
    return results.selectExpr(
        "file_id", "readable", "model_ok", "n_objects", *count_exprs, "valid"
    )


def import_validate_full_model(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every file against the full capture model and return one row per violation.

    In addition to the faults that reject a file (``blocking``), this checks mandatory attributes, layers, value
    ranges, uniqueness, cardinalities and geometry; see :mod:`zonepress.operators.model_rules`.
    """
    tables = open_tables(spark, source)
    validated = validate(
        parse(prepare_for_parsing(tables["transfer_file"]), with_geometry=True),
        tables["enum_code"],
    )
    files = checkpoint(
        validated.selectExpr(
            *_VALIDATION_RESULT_COLUMNS, *model_rules.PER_FILE_PROJECTIONS
        ).dropDuplicates(["file_id"])
    )
    findings = explode_findings(files).selectExpr(
        "*", "fault != 'unknown_class' AS blocking"
    )
    return findings.unionByName(
        model_rules.find_violations(files).selectExpr("*", "false AS blocking")
    )


def import_read_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the features of all readable files as typed staging rows, regardless of file names and faults.

    ``source`` may also be a transfer file or a directory of transfer files. Unreadable files produce no rows and are
    quarantined in the ``unreadable_file`` table at ``target``.
    """
    features_sql = project_objects(
        PLAN_FEATURE,
        "o._TID AS t_ili_tid",
        "o._LAYER AS layer",
        *child_values(
            field for field in PLAN_FEATURE.attributes if field.type != "binary"
        ),
        *(
            f"o.{name}._REF AS {name}_ref"
            for name in ("typ", "dokument", "plandokument")
        ),
    )
    files = checkpoint(
        parse(prepare_for_parsing(open_deliveries(spark, source)), [PLAN_FEATURE])
        .withColumn("xml_text", F.expr("IF(readable, NULL, xml_text)"))
        .selectExpr(
            *UNREADABLE_FILES.columns, "readable", f"{features_sql} AS features"
        )
        .dropDuplicates(["file_id"])
    )
    unreadable_files = files.filter("NOT readable").select(*UNREADABLE_FILES.columns)
    TableStore(spark, target).commit(replace(unreadable_files, UNREADABLE_FILES))
    return files.selectExpr("file_id", "t_datasetname", "inline(features)")


def import_resolve_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return every reference in the accepted files, with numeric surrogate keys for its source and target.

    Keys come from a counter rather than a hash, so they cannot collide. The result is checkpointed so that they stay
    stable across reads.
    """
    objects = linked_objects(
        read_accepted_files(spark, source, all_objects_sql(with_content=False))
    )
    references = (
        objects.selectExpr("*", "monotonically_increasing_id() + 1 AS t_id")
        .selectExpr("*", "explode(targets) AS (column_name, target_position)")
        .selectExpr(
            "file_id",
            "table_name",
            "tid",
            "column_name",
            f"{literal_map(REFERENCE_TARGETS)}[column_name] AS target_table",
            "refs[column_name] AS target_tid",
            "t_id",
            "t_id - position + target_position AS target_t_id",
        )
    )
    return checkpoint(references)


def import_build_geometry(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build WKB geometries for accepted features and perimeters, linearising arcs with a 1 mm tolerance.

    A geometry with non-numeric coordinates keeps its kind but has null WKB. Its full XML is logged in the
    ``lost_content`` table at ``target``.
    """
    geometry_xml_sql = child_text(PLAN_FEATURE["geometrie"])
    shapes_sql = " || ".join(
        project_objects(
            table,
            f"'{table.name}' AS table_name",
            "o._TID AS tid",
            f"{geometry_xml_sql} AS geometry",
        )
        for table in (PLAN_FEATURE, PLAN_PERIMETER)
    )
    files = read_accepted_files(
        spark, source, f"{shapes_sql} AS shapes", with_geometry=True
    )
    objects = files.selectExpr("file_id", "t_datasetname", "inline(shapes)").filter(
        "geometry IS NOT NULL"
    )
    geometries = with_built_geometry(objects).selectExpr(
        "file_id",
        "tid",
        f"{literal_map({POINT: 'point', LINE: 'line', POLYGON: 'polygon'})}[shape.kind] AS kind",
        r"regexp_count(geometry, r'<BOUNDARY\b') AS n_rings",
        r"regexp_count(geometry, r'<ARC\b') AS n_arcs",
        "length_m",
        "area_m2",
        "geometrie",
        "IF(geometrie IS NULL, struct(t_datasetname, table_name, geometry AS unreadable_geometry), NULL) AS lost",
    )
    geometries = checkpoint(geometries)
    unreadable_geometries = geometries.filter("lost IS NOT NULL").select(
        "file_id", "tid", "lost.*"
    )
    TableStore(spark, target).commit(replace(unreadable_geometries, LOST_CONTENT))
    return geometries.drop("lost")


def import_audit_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append each accepted file's object counts by class and topic to the audit log, and return the full log.

    Files that are already in the log are not parsed again and add no rows.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    files = prepare_for_parsing(tables["transfer_file"])
    if store.has(IMPORT_AUDIT):
        files = filter_new_files(files, store.read(IMPORT_AUDIT))
    basket_classes_sql = ", ".join(
        f"transform(b.{name}, o -> struct(b._TOPIC AS topic, concat_ws('.', '{name}', o._LAYER) AS class_name))"
        for name in CAPTURE_TABLES
    )
    classes_sql = f"flatten(array_compact(flatten(transform(baskets, b -> array({basket_classes_sql}))))) AS classes"
    audit_entries = (
        accepted(files, tables["enum_code"], "sender", classes_sql)
        .selectExpr("*", "inline(classes)")
        .groupBy("file_id", "topic", "class_name", "t_datasetname", "sent_at", "sender")
        .agg(F.expr("count(*) AS n_objects"))
        .selectExpr(
            "*", "sum(n_objects) OVER (PARTITION BY file_id, topic) AS n_topic_objects"
        )
    )
    return store.commit(append(audit_entries, IMPORT_AUDIT)).read(IMPORT_AUDIT)
