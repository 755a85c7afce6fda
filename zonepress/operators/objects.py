"""Convert delivered objects to rows with surrogate keys, resolved references, typed values and WKB geometries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.delivered import child_text, parse_coordinates, try_cast_text
from zonepress.functions.sql import let, literal_list
from zonepress.model.capture import CAPTURE_TABLES, REFERENCE_TARGETS
from zonepress.model.tables import Field, Table
from zonepress.operators.columns import with_column_once

# Each task writes a file to each of the ten tables, so it needs enough objects to avoid tiny files.
MIN_OBJECTS_PER_TASK = 500
MAX_TASKS = 20_000


def all_objects_sql(with_content: bool) -> str:
    """Build SQL that collects all objects of a parsed file, including unknown ones, into a single ``objects`` array.

    Each element has ``table_name``, ``tid`` and the ``refs`` map. ``with_content`` adds ``basket`` (the basket index),
    ``layer``, the ``attributes`` map and the ``geometry`` XML fragment.
    """

    def field_map_sql(fields: Iterable[Field]) -> str:
        entries = ", ".join(
            f"'{field.name}', {child_text(field)}"
            for field in fields
            if field.type != "binary"
        )
        return f"CAST(map({entries}) AS map<string, string>)"

    def table_objects_sql(table: Table) -> str:
        struct_fields = f"'{table.name}' AS table_name, o._TID AS tid, {field_map_sql(table.references)} AS refs"
        if with_content:
            fragment = next(
                (child_text(field) for field in table.fields if field.type == "binary"),
                "string(NULL)",
            )
            struct_fields += f", n AS basket, o._LAYER AS layer, {field_map_sql(table.attributes)} AS attributes"
            struct_fields += f", {fragment} AS geometry"
        return f"transform(b.{table.name}, o -> struct({struct_fields}))"

    per_table = f"flatten(transform(baskets, (b, n) -> array({', '.join(map(table_objects_sql, CAPTURE_TABLES.values()))})))"
    unknown_fields = (
        f"o._ELEMENT AS table_name, o._TID AS tid, {field_map_sql([])} AS refs"
    )
    if with_content:
        unknown_fields += f", int(NULL) AS basket, string(NULL) AS layer, {field_map_sql([])} AS attributes, string(NULL) AS geometry"
    known_objects = f"flatten(filter({per_table}, found -> found IS NOT NULL))"
    return f"{known_objects} || transform(strays, o -> struct({unknown_fields})) AS objects"


def linked_objects(files: DataFrame) -> DataFrame:
    """Explode the ``objects`` of valid files into rows, each with its ``position`` and those of its ``targets``.

    A file's objects get consecutive keys, so the position determines the key. References are resolved by binary search
    over the file's sorted ids, which avoids a join.
    """
    sorted_ids = (
        "sort_array(transform(objects, (o, i) -> struct(o.tid, i AS position)))"
    )
    search_steps = (
        "transform(sequence(int(log2(size(ids))), 0), bit -> shiftleft(1, bit))"
    )
    match_index = "aggregate(steps, 0, (at, step) -> IF(get(ids, at + step).tid <= tid, at + step, at))"
    linked_sql = f"""transform(objects, (o, i) -> struct(
        i AS position,
        o AS object,
        transform_values(map_filter(o.refs, (_, tid) -> tid IS NOT NULL), (_, tid) -> ids[{match_index}].position) AS targets
    ))"""
    linked_sql = let("ids", sorted_ids, let("steps", search_steps, linked_sql))
    other_cols = [column for column in files.columns if column != "objects"]
    return files.selectExpr(*other_cols, f"inline({linked_sql})").select(
        *other_cols, "position", "object.*", "targets"
    )


def with_built_geometry(objects: DataFrame) -> DataFrame:
    """Parse the XML fragment in ``geometry`` and add its coordinates (``shape``), WKB and measurements."""
    with_shape = with_column_once(objects, "shape", parse_coordinates("geometry"))
    kind = F.expr("IF(shape.parts IS NULL, NULL, shape.kind)")
    return with_shape.select(
        "*", F.inline(F.array(geometry.build_geometry(kind, "shape.parts")))
    )


def extract_capture_rows(files: DataFrame, n_objects: int) -> DataFrame:
    """Convert the objects of valid files to capture rows, with the columns of all tables and the target ``table_name``.

    Each file's keys start at its ``first_key``: one per basket, then one per object. Objects are repartitioned by key
    range before values and geometries are built, so a large file is distributed across many tasks.
    """
    key_offsets = (
        "first_key AS first_basket",
        "first_key + size(baskets) AS first_object",
    )
    objects = linked_objects(
        files.selectExpr(
            "file_id", "t_datasetname", *key_offsets, all_objects_sql(with_content=True)
        )
    )
    n_partitions = 1 + n_objects // max(MIN_OBJECTS_PER_TASK, n_objects // MAX_TASKS)
    range_id = f"(first_object + position) div {1 + n_objects // n_partitions}"
    return to_capture_rows(
        objects.repartitionById(
            n_partitions, F.expr(f"int({range_id} % {n_partitions})")
        )
    )


def to_capture_rows(objects: DataFrame) -> DataFrame:
    """Convert linked objects with ``first_basket`` and ``first_object`` keys to :func:`extract_capture_rows` output."""
    fields = {
        field.name: field
        for table in CAPTURE_TABLES.values()
        for field in table.attributes
    }.values()
    cast_exprs = {
        f.name: try_cast_text(f"attributes['{f.name}']", f.type)
        for f in fields
        if f.type != "binary"
    }
    objects = objects.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    )
    return with_built_geometry(objects).selectExpr(
        "table_name",
        "file_id",
        "tid",
        "IF(geometrie IS NULL, geometry, NULL) AS unreadable_geometry",
        "first_object + position AS t_id",
        "first_basket + basket AS t_basket",
        "t_datasetname",
        "layer",
        "tid AS t_ili_tid",
        *cast_exprs,
        *(f"first_object + targets['{name}'] AS {name}" for name in REFERENCE_TARGETS),
        *(
            f"IF({_table_has_column_sql(field.name)}, geometrie, NULL) AS {field.name}"
            for field in fields
            if field.type == "binary"
        ),
    )


def _table_has_column_sql(column: str) -> str:
    return f"table_name IN ({literal_list(name for name, table in CAPTURE_TABLES.items() if column in table.columns)})"
