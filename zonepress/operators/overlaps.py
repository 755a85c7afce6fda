"""Polygon overlap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.operators.columns import with_column_once
from zonepress.operators.joins import size_aware_join, splittable_join
from zonepress.operators.spatial_join import GridIndex, join_on_boxes, build_grid_index
from zonepress.session import checkpoint_measuring, run_concurrently

# Overlaps and gaps of up to this many square metres are treated as digitising noise.
AREA_TOLERANCE = 0.01


def deduplicate_shapes(polygons: DataFrame, group_col: str) -> DataFrame:
    """Deduplicate ``geometrie`` within each ``group_col`` value, returning the minimum ``t_id`` and the copy count."""
    grouped = polygons.filter("geometrie IS NOT NULL").groupBy(group_col, "geometrie")
    return grouped.agg(F.expr("min(t_id) AS t_id"), F.expr("count(*) AS n_copies"))


def find_overlapping_shapes(
    polygons: DataFrame, group_col: str, min_area: float
) -> DataFrame:
    """Return pairs of distinct geometries in the same group that overlap by more than ``min_area`` square metres.

    Each geometry is identified by its minimum ``t_id`` and carries its copy count; a duplicated geometry is also
    paired with itself. This keeps the result small however many duplicates there are. Self-intersecting polygons have
    no well-defined interior and are skipped.
    """
    return _compute_overlap_areas(
        _index_simple_shapes(polygons, group_col), group_col, min_area
    )


def find_overlapping_pairs(
    polygons: DataFrame, group_col: str, min_area: float
) -> DataFrame:
    """Like :func:`find_overlapping_shapes`, but expanded to all duplicates, as pairs with ``t_id_a < t_id_b``."""
    index = _index_simple_shapes(polygons, group_col)
    duplicated = index.rows.filter("n_copies > 1").selectExpr(
        group_col, "geometrie", "t_id AS first_id"
    )
    (pairs, pair_metrics), (copies, copy_metrics) = run_concurrently(
        polygons.sparkSession,
        lambda: checkpoint_measuring(
            _compute_overlap_areas(index, group_col, min_area),
            n_bytes="80 * sum(n_copies_a)",
        ),
        lambda: checkpoint_measuring(
            splittable_join(polygons, duplicated, [group_col, "geometrie"]).select(
                "first_id", "t_id"
            ),
            n_bytes="32 * count(*)",
        ),
    )
    # Use inner joins: only they can be split across tasks when a heavily duplicated geometry skews the join key.
    for side in "ab":
        id_col = f"t_id_{side}"
        copy_col = f"copy_{side}"
        has_duplicates = f"n_copies_{side} > 1"
        expanded = size_aware_join(
            pairs.filter(has_duplicates),
            pair_metrics["n_bytes"] or 0,
            copies.toDF(id_col, copy_col),
            copy_metrics["n_bytes"],
            [id_col],
        )
        pairs = expanded.unionByName(
            pairs.filter(f"NOT {has_duplicates}").selectExpr(
                "*", f"{id_col} AS {copy_col}"
            )
        )
    return pairs.filter("t_id_a != t_id_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS t_id_a",
        "greatest(copy_a, copy_b) AS t_id_b",
        group_col,
        "overlap_m2",
    )


def _index_simple_shapes(polygons: DataFrame, group_col: str) -> GridIndex:
    shapes = with_column_once(
        deduplicate_shapes(polygons, group_col),
        "simple",
        geometry.is_simple_polygon("geometrie"),
    )
    return build_grid_index(
        shapes.filter("simple").drop("simple"), geometry.box("geometrie")
    )


def _compute_overlap_areas(
    index: GridIndex, group_col: str, min_area: float
) -> DataFrame:
    bbox_overlap_area = " * ".join(
        f"(least(a_box.max_{axis}, b_box.max_{axis}) - greatest(a_box.min_{axis}, b_box.min_{axis}))"
        for axis in "xy"
    )
    prefilter = f"(a_t_id < b_t_id OR a_t_id = b_t_id AND a_n_copies > 1) AND {bbox_overlap_area} > {min_area}"
    candidates = join_on_boxes(index, index, [group_col], only=prefilter)
    return (
        with_column_once(
            candidates, "overlap_m2", geometry.shared_area("a_geometrie", "b_geometrie")
        )
        .filter(f"overlap_m2 > {min_area}")
        .select("a_t_id", "b_t_id", group_col, "a_n_copies", "b_n_copies", "overlap_m2")
        .toDF("t_id_a", "t_id_b", group_col, "n_copies_a", "n_copies_b", "overlap_m2")
    )
