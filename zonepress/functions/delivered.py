"""SQL expressions that extract values from a parsed transfer file. They return null on invalid input instead of failing.

The expressions refer to the current object as ``o``, which has ``o._TID`` and ``o._LAYER`` as well as its child elements.
"""

from __future__ import annotations

from collections.abc import Iterable

from zonepress.functions.sql import let, literal_map
from zonepress.model.capture import LINE, POINT, POLYGON
from zonepress.model.tables import Field, Table

# Accepted text format for each type. Spark's casts alone are much more lenient and would drop decimal places.
TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"[+-]?[0-9]+",
    "decimal(3,2)": r"[+-]?[0-9]*(\.[0-9]{0,2}0*)?",
    "boolean": r"true|false",
}

_VERTEX_SCHEMA = "struct<C1: string, C2: string, A1: string, A2: string>"
_POLYLINE_SCHEMA = f"struct<COORD: array<{_VERTEX_SCHEMA}>>"
_GEOMETRY_SCHEMA = f"COORD {_VERTEX_SCHEMA}, POLYLINE {_POLYLINE_SCHEMA}, SURFACE struct<BOUNDARY: array<struct<POLYLINE: {_POLYLINE_SCHEMA}>>>"


def objects(table: Table) -> str:
    """Flatten a table's objects from all of the file's ``baskets`` into one array."""
    return f"flatten(filter(baskets.{table.name}, found -> found IS NOT NULL))"


def project_objects(table: Table, *exprs: str) -> str:
    """Project each of a table's objects to a struct of the given expressions."""
    return f"transform({objects(table)}, o -> struct({', '.join(exprs)}))"


def child_text(field: Field) -> str:
    """Extract a field's trimmed text (null if empty), or the target ID if the field is a reference."""
    if field.target:
        return f"o.{field.name}._REF"
    return f"IF({trimmed_text(field)} != '', {trimmed_text(field)}, NULL)"


def trimmed_text(field: Field) -> str:
    """Extract an attribute's trimmed text. Keeps empty strings, so it takes half the planning of :func:`child_text`."""
    return rf"btrim(o.{field.name}, ' \n\t\r')"


def child_values(fields: Iterable[Field]) -> list[str]:
    """Return one expression per field, cast to the field's type and aliased to its column name."""
    return [
        f"{try_cast_text(child_text(field), field.type)} AS {field.name}"
        for field in fields
    ]


def try_cast_text(text_expr: str, data_type: str) -> str:
    """Cast a string expression to ``data_type``, returning null if the value is not valid for that type."""
    if data_type == "string":
        return text_expr
    return rf"CASE WHEN {text_expr} RLIKE r'\A({TYPE_PATTERNS[data_type]})\z' THEN try_cast({text_expr} AS {data_type}) END"


def parse_coordinates(fragment: str) -> str:
    """Parse geometry XML into a struct of ``kind`` and ``parts`` for :func:`zonepress.functions.geometry.build_geometry`.

    ``kind`` is null if the fragment is not a point, line or surface. ``parts`` is null if a coordinate is not numeric.
    The parser only preserves order among elements with the same name, so arcs are read as COORD elements with an arc point.
    """
    normalized_xml = (
        rf"'<G>' || regexp_replace({fragment}, r'<(/?)ARC\b', '<$1COORD') || '</G>'"
    )
    kind_by_tag = literal_map({"SURFACE": POLYGON, "POLYLINE": LINE, "COORD": POINT})
    kind = rf"{kind_by_tag}[regexp_extract({fragment}, r'\A\s*<(\w+)', 1)]"
    raw_parts = f"""CASE kind
        WHEN {POLYGON} THEN g.SURFACE.BOUNDARY.POLYLINE.COORD
        WHEN {LINE} THEN array(g.POLYLINE.COORD)
        ELSE array(array(g.COORD))
    END"""
    vertex_fields = ", ".join(
        f"try_cast(v.{element} AS double) AS {name}"
        for element, name in (
            ("C1", "x"),
            ("C2", "y"),
            ("A1", "arc_x"),
            ("A2", "arc_y"),
        )
    )
    all_finite = "forall(flatten(parts), v -> abs(v.x) + abs(v.y) < double('Infinity'))"
    geometry_struct = let(
        "parts",
        f"transform({raw_parts}, part -> transform(part, v -> struct({vertex_fields})))",
        f"struct(kind AS kind, IF(kind IS NOT NULL AND {all_finite}, parts, NULL) AS parts)",
    )
    return let(
        "g",
        f"from_xml({normalized_xml}, '{_GEOMETRY_SCHEMA}')",
        let("kind", kind, geometry_struct),
    )
