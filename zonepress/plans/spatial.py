"""Spatial jobs: geometry validation, topology checks, spatial joins and a tile index for map window queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.sql import literal_map
from zonepress.model.capture import (
    BASE_ZONES,
    GEOMETRY_KIND,
    OVERLAY_AREAS,
    OVERLAY_POINTS,
)
from zonepress.model.tables import Table
from zonepress.operators import catalogue
from zonepress.operators.catalogue import filter_by_layers
from zonepress.operators.columns import with_column_once
from zonepress.operators.coverage import compute_covered_area
from zonepress.operators.gaps import find_enclosed_gaps
from zonepress.operators.joins import lookup, splittable_join
from zonepress.operators.overlaps import (
    AREA_TOLERANCE,
    find_overlapping_pairs,
    find_overlapping_shapes,
)
from zonepress.operators.spatial_join import GridIndex, join_on_boxes, build_grid_index
from zonepress.session import run_concurrently
from zonepress.sources.store import TableStore, replace
from zonepress.sources.tables import Source, open_tables

# The side length of a map tile in metres, and the number of tiles per axis that are clustered into one block.
TILE_SIZE = 1_000
TILES_PER_BLOCK = 16

TILE_INDEX = Table.of(
    "tile_index",
    key=("tile_x", "tile_y", "t_id"),
    tile_x="int",
    tile_y="int",
    t_id="bigint",
    layer="string",
    **dict.fromkeys(geometry.BBOX_FIELDS, "double"),
)


def _read_features(spark: SparkSession, source: Source, *layers: str) -> DataFrame:
    features = open_tables(spark, source)["plan_feature"]
    return filter_by_layers(features, layers) if layers else features


def _add_bounding_boxes(left: DataFrame, right: DataFrame) -> list[GridIndex]:
    box = geometry.box("geometrie")
    return run_concurrently(
        left.sparkSession,
        lambda: build_grid_index(left, box),
        lambda: build_grid_index(right, box),
    )


def check_geometry(spark: SparkSession, source: Source) -> DataFrame:
    """Return features whose geometry is missing, misplaced or degenerate, with the first problem that applies."""
    problem = geometry.validate_geometry(
        "geometrie", F.expr(f"{literal_map(GEOMETRY_KIND)}[layer]")
    )
    validated = with_column_once(_read_features(spark, source), "problem", problem)
    return validated.filter("problem IS NOT NULL").select(
        "t_id", "layer", "t_datasetname", "problem"
    )


def check_zoning_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return overlapping base zone pairs within a municipality, which the model forbids, with the overlap area."""
    return find_overlapping_pairs(
        _read_features(spark, source, BASE_ZONES), "t_datasetname", AREA_TOLERANCE
    )


def check_zoning_overlap_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Return base zone overlaps deduplicated by geometry pair, with each geometry's duplicate count.

    A zone captured a thousand times yields one row here, but half a million in :func:`check_zoning_overlaps`.
    """
    return find_overlapping_shapes(
        _read_features(spark, source, BASE_ZONES), "t_datasetname", AREA_TOLERANCE
    )


def check_zoning_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps enclosed by a municipality's base zones, as polygons for correction.

    Municipal borders are not required. Gaps that are not enclosed are left to :func:`check_unzoned_territory`.
    """
    return find_enclosed_gaps(
        _read_features(spark, source, BASE_ZONES), "t_datasetname", AREA_TOLERANCE
    )


def check_unzoned_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Return polygons for the areas of a municipality that none of its base zones covers, including along its border.

    Where border polygons overlap, an uncovered area is split along their edges and reported in parts.
    """
    borders = open_tables(spark, source)["municipal_border"]
    return find_enclosed_gaps(
        _read_features(spark, source, BASE_ZONES),
        "t_datasetname",
        AREA_TOLERANCE,
        territory=borders,
    )


def check_label_placement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each label's distance to its feature: 0 inside a polygon, null if either geometry is missing."""
    tables = open_tables(spark, source)
    features = tables["plan_feature"].selectExpr("t_id AS objekt", "layer", "geometrie")
    labels = splittable_join(tables["label_pos"], features, ["objekt", "layer"])
    return labels.select(
        "t_id",
        "layer",
        "objekt",
        geometry.distance("pos", "geometrie").alias("distance_m"),
    )


def overlay_point_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Match each overlay point, such as a protected tree, to the base zones of its municipality that cover it."""
    tables = open_tables(spark, source)
    points = filter_by_layers(tables["plan_feature"], [OVERLAY_POINTS]).select(
        "t_datasetname", "t_id", "geometrie"
    )
    zones = (
        filter_by_layers(tables["plan_feature"], [BASE_ZONES])
        .groupBy("t_datasetname", "geometrie")
        .agg(
            F.expr("count(*) AS n_copies"),
            F.expr("min(t_id) AS t_id"),
            F.expr("min_by(typ, t_id) AS typ"),
        )
    )
    points, zones = _add_bounding_boxes(points, zones)
    matches = (
        join_on_boxes(points, zones, ["t_datasetname"])
        .filter(geometry.covers("b_geometrie", "a_box.min_x", "a_box.min_y"))
        .groupBy(F.expr("a_t_id AS t_id"))
        .agg(
            F.expr("sum(b_n_copies) AS n_zones"),
            F.expr("min(b_t_id) AS zone_id"),
            F.expr("min_by(b_typ, b_t_id) AS typ"),
        )
    )
    matches = lookup(
        matches,
        catalogue.select_types(tables, "typ_kt AS zone_typ_kt", layers=[BASE_ZONES]),
        "typ",
    )
    return points.rows.join(matches, "t_id", "left").selectExpr(
        "t_id",
        "t_datasetname",
        "coalesce(n_zones, 0) AS n_zones",
        "zone_id",
        "zone_typ_kt",
    )


def zone_overlay_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much of each base zone is covered by its municipality's overlay areas, per cantonal overlay type.

    An area covered by several overlays of the same type counts once. Polygon interiors follow the even-odd rule, even
    for self-intersecting polygons. Overlays without a type or a code form one group. Covered areas of at most 0.01
    square metres are omitted.
    """
    tables = open_tables(spark, source)
    zones, overlays = (
        filter_by_layers(tables["plan_feature"], [layer])
        for layer in (BASE_ZONES, OVERLAY_AREAS)
    )
    overlays = lookup(
        overlays,
        catalogue.select_types(tables, "typ_kt AS kind", layers=[OVERLAY_AREAS]),
        "typ",
        "layer",
    )
    return compute_covered_area(
        zones, overlays, "t_datasetname", AREA_TOLERANCE
    ).selectExpr(
        "t_id AS zone_id",
        "kind AS overlay_typ_kt",
        "t_datasetname",
        "area AS zone_m2",
        "covered AS covered_m2",
        "covered / area AS covered_share",
    )


def perimeter_affected_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features in its municipality that each planning procedure's perimeter intersects and may affect."""
    tables = open_tables(spark, source)
    features = tables["plan_feature"].select(
        "t_datasetname", "t_id", "layer", "geometrie"
    )
    perimeters = tables["plan_perimeter"].select(
        "t_datasetname", "t_id", "verfahrensstufe", "geometrie"
    )
    return (
        join_on_boxes(*_add_bounding_boxes(features, perimeters), ["t_datasetname"])
        .filter(geometry.intersects("b_geometrie", "a_geometrie"))
        .select("b_t_id", "a_t_id", "a_layer", "b_verfahrensstufe")
        .toDF("perimeter_id", "feature_id", "layer", "verfahrensstufe")
    )


def map_tile_index(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an index of the map tiles that each feature's bounding box intersects, for use by :func:`map_window`.

    Neighbouring tiles are clustered and sorted, so readers can use Parquet statistics to skip unrelated tiles.
    """
    entries = _read_features(spark, source).select(
        "t_id", "layer", F.inline(F.array(geometry.box("geometrie")))
    )
    for axis in "xy":
        tile_range_expr = f"sequence(floor(min_{axis} / {TILE_SIZE}), floor(max_{axis} / {TILE_SIZE}))"
        entries = entries.selectExpr("*", f"explode({tile_range_expr}) AS tile_{axis}")
    clustered = (
        entries.selectExpr(
            "*",
            *(
                f"floor(tile_{axis} / {TILES_PER_BLOCK}) AS block_{axis}"
                for axis in "xy"
            ),
        )
        .hint("rebalance", "block_x", "block_y")
        .sortWithinPartitions("block_x", "block_y", "tile_x", "tile_y")
        .drop("block_x", "block_y")
    )
    return (
        TableStore(spark, target)
        .commit(replace(clustered, TILE_INDEX))
        .read(TILE_INDEX)
    )


def map_window(
    spark: SparkSession,
    index: str,
    west: float,
    south: float,
    east: float,
    north: float,
) -> DataFrame:
    """Query the stored tile index for features whose bounding box intersects a map window, without duplicates."""
    entries = TableStore(spark, index).read(TILE_INDEX)
    for axis, low, high in (("x", west, east), ("y", south, north)):
        first_tile = int(low // TILE_SIZE)
        last_tile = int(high // TILE_SIZE)
        entries = entries.filter(
            f"tile_{axis} BETWEEN {first_tile} AND {last_tile} AND min_{axis} <= {high} AND max_{axis} >= {low}"
            f" AND tile_{axis} = greatest({first_tile}, floor(min_{axis} / {TILE_SIZE}))"
        )
    return entries.drop("tile_x", "tile_y")
