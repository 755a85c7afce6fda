"""Capture model validation rules beyond those a file must pass to be loaded.

================  ========================================================================================
``layer``         the layer is missing or unknown, or a populated column does not apply to the layer
``mandatory``     a mandatory attribute, reference or geometry is missing
``range``         a numeric value is out of range
``unique``        objects in the same layer have duplicate values for a unique key
``cardinality``   a type is not linked to any document
``geometry``      a geometry is unreadable, of the wrong kind, unclosed, out of bounds, degenerate or self-intersecting
``overlap``       two base zones overlap
================  ========================================================================================
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.delivered import child_text, objects
from zonepress.functions.sql import let, literal_map, literal_list, array_duplicates
from zonepress.model import capture
from zonepress.model.tables import Table
from zonepress.operators.joins import union_all
from zonepress.operators.objects import with_built_geometry
from zonepress.operators.overlaps import AREA_TOLERANCE, find_overlapping_shapes
from zonepress.operators.validation import Check, failed_checks_sql
from zonepress.session import checkpoint

HAS_OPEN_RING = "exists(shape.parts, r -> r[0].x != element_at(r, -1).x OR r[0].y != element_at(r, -1).y)"

_OBJECT_COLUMNS = ("file_id", "file_name", "position", "table_name", "tid")


def _column_checks(table: Table) -> Iterator[Check]:
    if table.layered:
        known_layers = {
            *capture.LAYERS,
            *(layer for field in table.fields for layer in field.layers or ()),
        }
        yield Check(
            "layer",
            "layer",
            "o._LAYER",
            f"(o._LAYER IN ({literal_list(sorted(known_layers))})) IS NOT TRUE",
        )
    for field in (*table.attributes, *table.references):
        text = child_text(field)
        applies_to_layer = (
            f"o._LAYER IN ({literal_list(field.layers)})" if field.layers else "true"
        )
        if field.layers:
            yield Check(
                field.name,
                "layer",
                text,
                f"{text} IS NOT NULL AND NOT {applies_to_layer}",
            )
        if field.name in capture.MANDATORY_COLUMNS[table.name]:
            yield Check(
                field.name,
                "mandatory",
                "NULL",
                f"{text} IS NULL AND {applies_to_layer}",
            )
        if field.name in capture.VALUE_RANGES:
            low, high = capture.VALUE_RANGES[field.name]
            yield Check(
                field.name,
                "range",
                text,
                f"try_cast({text} AS double) NOT BETWEEN {low} AND {high}",
            )


def _attribute_findings_sql(table: Table) -> str:
    """Build SQL for the non-geometry findings on a table's objects."""
    checks, bindings = list(_column_checks(table)), {}
    if key_columns := capture.DELIVERY_UNIQUE_KEYS.get(table.name):
        key_sql = " || ',' || ".join(
            child_text(table[column]) for column in key_columns
        )
        layer_key_sql = f"coalesce(o._LAYER, '') || ' ' || {key_sql}"
        bindings["clashing"] = array_duplicates(
            f"transform({objects(table)}, o -> {layer_key_sql})"
        )
        checks.append(
            Check(
                ",".join(key_columns),
                "unique",
                key_sql,
                f"array_contains(clashing, {layer_key_sql})",
            )
        )
    if table is capture.PLAN_TYPE:
        bindings["unlinked"] = (
            f"array_except({objects(table)}._TID, {objects(capture.TYPE_DOCUMENT)}.typ._REF)"
        )
        checks.append(
            Check("dokument", "cardinality", "'0'", "array_contains(unlinked, o._TID)")
        )
    findings = failed_checks_sql(table, checks)
    for name, values_sql in bindings.items():
        findings = let(name, values_sql, findings)
    return findings


def _geometries_sql(table: Table, column: str, expected_kind: int | str) -> str:
    struct_fields = f"i AS position, '{table.name}' AS table_name, o._TID AS tid, '{column}' AS column_name"
    struct_fields += f", o._LAYER AS layer, {child_text(table[column])} AS geometry, {expected_kind} AS expected_kind"
    return f"transform({objects(table)}, (o, i) -> struct({struct_fields}))"


_GEOMETRIES = (
    _geometries_sql(
        capture.PLAN_FEATURE,
        "geometrie",
        f"{literal_map(capture.GEOMETRY_KIND)}[o._LAYER]",
    ),
    _geometries_sql(capture.PLAN_PERIMETER, "geometrie", capture.POLYGON),
    _geometries_sql(capture.LABEL_POS, "pos", capture.POINT),
)

# The columns that :func:`find_violations` requires, selected from files parsed with their geometries.
PER_FILE_PROJECTIONS = (
    f"{' || '.join(map(_attribute_findings_sql, capture.CAPTURE_TABLES.values()))} AS attribute_findings",
    f"filter({' || '.join(_GEOMETRIES)}, g -> g.geometry IS NOT NULL) AS geometries",
)


def find_violations(files: DataFrame) -> DataFrame:
    """Return one row per object, column and violated rule. ``files`` must have the ``PER_FILE_PROJECTIONS`` columns."""
    geometries = with_built_geometry(
        files.selectExpr("file_id", "file_name", "inline(geometries)")
    )
    zone = F.expr(
        f"IF(table_name = 'plan_feature' AND layer = '{capture.BASE_ZONES}', geometrie, NULL) AS zone"
    )
    shapes = checkpoint(
        geometries.select(
            *_OBJECT_COLUMNS, "column_name", _geometry_error().alias("value"), zone
        )
    )
    violation_dfs = (
        files.selectExpr("file_id", "file_name", "inline(attribute_findings)"),
        shapes.filter("value IS NOT NULL").selectExpr("*", "'geometry' AS fault"),
        _find_zone_overlaps(shapes.filter("zone IS NOT NULL").drop("value")),
    )
    return union_all(
        df.select(*_OBJECT_COLUMNS, "column_name", "fault", "value")
        for df in violation_dfs
    )


def _geometry_error() -> Column:
    input_error = f"""CASE
        WHEN shape.parts IS NULL THEN 'unreadable'
        WHEN shape.kind = {capture.POLYGON} AND {HAS_OPEN_RING} THEN 'open_ring'
    END"""
    return F.coalesce(
        F.expr(input_error),
        geometry.validate_geometry(
            "geometrie", F.coalesce("expected_kind", "shape.kind")
        ),
    )


def _find_zone_overlaps(zones: DataFrame) -> DataFrame:
    """Return overlapping zones with their overlap area. Of zones with identical geometry, only the first is reported."""
    polygons = zones.selectExpr("file_id", "position AS t_id", "zone AS geometrie")
    overlap_areas = (
        find_overlapping_shapes(polygons, "file_id", AREA_TOLERANCE)
        .selectExpr(
            "file_id",
            "explode(array_distinct(array(t_id_a, t_id_b))) AS position",
            "overlap_m2",
        )
        .groupBy("file_id", "position")
        .agg(F.expr("format_string('%.2f m2', sum(overlap_m2)) AS value"))
    )
    return zones.join(overlap_areas, ["file_id", "position"]).selectExpr(
        "*", "'overlap' AS fault"
    )
