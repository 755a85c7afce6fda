"""Validate draft files against a conceptual model defined in the ``model_rule`` table.

A rule applies to the objects of its ``table_name``. If it specifies a ``layer``, it applies only to that layer.

===============  =====================================================================================================
``mandatory``    ``column_name`` must not be null
``range``        the numeric value must be between ``min_value`` and ``max_value``; a null bound means unbounded
``unique``       the value, combined with that of ``with_column`` if set, must be unique within a file
``cardinality``  the number of ``from_table`` objects referencing the object via ``column_name`` must be within bounds
``simple``       a polygon's rings must be closed and must not self-intersect once their arcs are linearized
``no_overlap``   simple polygons within a file must not overlap
===============  =====================================================================================================

Validation is data-driven: objects are converted to column-value pairs and joined with the rules, so adding a rule
requires no code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.model.capture import POLYGON
from zonepress.operators.joins import splittable_join, union_all
from zonepress.operators.model_rules import HAS_OPEN_RING
from zonepress.operators.objects import all_objects_sql, with_built_geometry
from zonepress.operators.overlaps import AREA_TOLERANCE, find_overlapping_shapes
from zonepress.operators.parsing import parse, prepare_for_parsing
from zonepress.session import stage
from zonepress.sources.tables import Source, open_tables

_FINDING_COLUMNS = (
    "file_id",
    "position",
    "tid",
    "table_name",
    "rule_id",
    "kind",
    "column_name",
)
_OUT_OF_BOUNDS = "{0} < min_value OR {0} > max_value"


def check_trial_files(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the parseable drafts in ``trial_file`` and return one row per object and violated ``model_rule``.

    ``position`` identifies an object within its file, since IDs may be missing or duplicated. ``value`` is the invalid
    value, the number of referencing objects, the ring error, or the overlap area in square metres.
    """
    tables = open_tables(spark, source)
    files = parse(
        prepare_for_parsing(tables["trial_file"].dropDuplicates(["file_id"])),
        with_geometry=True,
    )
    objects = stage(
        files.selectExpr("file_id", all_objects_sql(with_content=True))
        .selectExpr("file_id", "posexplode(objects) AS (position, o)")
        .selectExpr(
            "file_id", "position", "o.*", "map_concat(o.attributes, o.refs) AS cells"
        )
        .drop("basket", "attributes")
    )
    rules = tables["model_rule"].withColumnRenamed("layer", "only_in")
    object_rules = splittable_join(objects, rules, ["table_name"]).filter(
        "only_in IS NULL OR only_in = layer"
    )

    def filter_by_kind(*kinds: str) -> DataFrame:
        return object_rules.filter(F.col("kind").isin(*kinds)).selectExpr(
            "*", "cells[column_name] AS value"
        )

    polygons = stage(_build_polygons(filter_by_kind("simple", "no_overlap")))
    findings = [
        filter_by_kind("mandatory").filter(
            "IF(map_contains_key(cells, column_name), value, geometry) IS NULL"
        ),
        filter_by_kind("range").filter(
            _OUT_OF_BOUNDS.format("try_cast(value AS double)")
        ),
        _find_uniqueness_violations(filter_by_kind("unique")),
        _find_cardinality_violations(filter_by_kind("cardinality"), objects),
        polygons.filter("kind = 'simple' AND value IS NOT NULL"),
        _find_overlapping_polygons(
            polygons.filter("kind = 'no_overlap' AND value IS NULL")
        ),
    ]
    return union_all(
        df.selectExpr(*_FINDING_COLUMNS, "string(value) AS value") for df in findings
    )


def _find_uniqueness_violations(object_rules: DataFrame) -> DataFrame:
    key_columns = ["file_id", "rule_id", "value", "second"]
    df = object_rules.selectExpr(
        *_FINDING_COLUMNS,
        "value",
        "IF(with_column IS NULL, '', cells[with_column]) AS second",
    )
    df = df.dropna(subset=key_columns)
    duplicates = splittable_join(
        df, df.groupBy(*key_columns).count().filter("count > 1"), key_columns
    )
    return duplicates.withColumn(
        "value", F.expr("concat_ws(',', value, nullif(second, ''))")
    )


def _find_cardinality_violations(
    object_rules: DataFrame, objects: DataFrame
) -> DataFrame:
    references = objects.selectExpr(
        "file_id", "table_name AS from_table", "explode(refs) AS (column_name, tid)"
    )
    counts = splittable_join(
        object_rules,
        references.groupBy(references.columns).count(),
        references.columns,
        "left",
    )
    return counts.withColumn("value", F.expr("coalesce(count, 0)")).filter(
        _OUT_OF_BOUNDS.format("value")
    )


def _build_polygons(object_rules: DataFrame) -> DataFrame:
    """Build the polygons as WKB. ``value`` holds the reason a polygon is not simple, or null if it is."""
    shape_problem_expr = f"CASE WHEN shape.parts IS NULL THEN 'unreadable' WHEN {HAS_OPEN_RING} THEN 'open_ring' END"
    problem = F.coalesce(
        F.expr(shape_problem_expr),
        F.when(~geometry.is_simple_polygon("geometrie"), "self_crossing"),
    )
    polygons = with_built_geometry(
        object_rules.select(*_FINDING_COLUMNS, "geometry")
    ).filter(f"shape.kind = {POLYGON}")
    return polygons.select(*_FINDING_COLUMNS, "geometrie", problem.alias("value"))


def _find_overlapping_polygons(polygons: DataFrame) -> DataFrame:
    """Return overlapping polygons with their total overlap area, without expanding duplicate geometries into pairs."""
    polygons = polygons.drop("value").selectExpr(
        "*", "struct(file_id, rule_id) AS scope", "position AS t_id"
    )
    unpivot_expr = """stack(2,
        t_id_a, overlap_m2 * (n_copies_b - int(t_id_a = t_id_b)),
        t_id_b, overlap_m2 * n_copies_a * int(t_id_a != t_id_b)
    ) AS (t_id, area)"""
    overlaps = find_overlapping_shapes(polygons, "scope", AREA_TOLERANCE).selectExpr(
        "scope", unpivot_expr
    )
    overlaps = overlaps.groupBy("scope", "t_id").agg(
        F.expr("format_string('%.2f', sum(area)) AS value")
    )
    shapes = polygons.join(overlaps, ["scope", "t_id"]).select(
        "scope", "geometrie", "value"
    )
    return splittable_join(polygons, shapes, ["scope", "geometrie"])
