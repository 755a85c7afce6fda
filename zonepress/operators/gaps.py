"""Find the gaps (holes) in the union of many polygons without computing the union.

Each boundary segment is processed as a row. Segments shared by adjacent polygons cancel out, and the rest are split
at their intersections. The resulting half-edges are linked by their angular order around each vertex, which
guarantees closed rings. Only then is each ring classified as a whole: counter-clockwise rings with uncovered area on
their left enclose the gaps. No aggregation collects more than the boundary of a single gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.model.capture import POLYGON
from zonepress.operators.components import connected_components
from zonepress.operators.joins import splittable_join
from zonepress.operators.spatial_join import GridIndex, join_on_boxes, build_grid_index
from zonepress.session import checkpoint

# In metres, both well below the millimetre precision of the source plans: the tolerance within which a point lies
# on a line, and the offset from a boundary at which probe points test for coverage.
ON_LINE_TOLERANCE = 1e-7
PROBE_DISTANCE = 2e-6

_PROBE_BOX = (
    "struct(probe_x AS min_x, probe_y AS min_y, probe_x AS max_x, probe_y AS max_y)"
)


def find_enclosed_gaps(
    polygons: DataFrame,
    group_col: str,
    min_area: float,
    territory: DataFrame | None = None,
) -> DataFrame:
    """Return the areas enclosed but not covered by polygons with the same ``group_col``.

    If ``territory`` polygons are given, return the uncovered parts of that territory instead. Each gap is a WKB
    polygon larger than ``min_area`` square metres, with any covered islands as its holes.
    """
    polygon_index = _index_distinct_polygons(polygons, group_col)
    segments = _unshared_border_segments(polygon_index.rows, group_col)
    if territory is not None:
        territory_index = _index_distinct_polygons(territory, group_col)
        segments = segments.union(
            _unshared_border_segments(territory_index.rows, group_col).withColumn(
                "side", F.lit(None)
            )
        )
    edges = _assign_rings(
        _to_half_edges(_split_at_intersections(segments, group_col), group_col),
        group_col,
    )
    rings = _find_uncovered_rings(edges, polygon_index, group_col)
    if territory is not None:
        rings = rings.join(
            _find_rings_in_territory(edges, territory_index, group_col), "ring"
        )
    rings = checkpoint(rings)

    shells = _with_ring_vertices(
        rings.filter(f"area > {min_area}").select(group_col, "ring", "area"), edges
    )
    shells = shells.withColumn(
        "geometrie",
        geometry.build_geometry(F.lit(POLYGON), F.array("outline"))["geometrie"],
    )
    shells = build_grid_index(shells, geometry.box("geometrie"))
    islands = (
        join_on_boxes(
            build_grid_index(rings.filter(f"area < {-ON_LINE_TOLERANCE}"), _PROBE_BOX),
            shells,
            [group_col],
        )
        .filter(geometry.covers("b_geometrie", "a_probe_x", "a_probe_y"))
        .groupBy(F.expr("a_ring AS ring"))
        .agg(F.expr("min_by(b_ring, b_area) AS shell"))
    )
    holes = _with_ring_vertices(islands, edges).groupBy(F.expr("shell AS ring"))
    return (
        shells.rows.join(
            holes.agg(F.expr("sort_array(collect_list(outline)) AS holes")),
            "ring",
            "left",
        )
        .selectExpr(group_col, "array(outline) || coalesce(holes, array()) AS parts")
        .select(
            "*", F.inline(F.array(geometry.build_geometry(F.lit(POLYGON), "parts")))
        )
        .filter(f"area_m2 > {min_area}")
        .selectExpr(
            group_col,
            "area_m2",
            "length_m",
            "size(parts) - 1 AS n_islands",
            "geometrie",
        )
    )


def _index_distinct_polygons(polygons: DataFrame, group_col: str) -> GridIndex:
    return build_grid_index(
        polygons.select(group_col, "geometrie").dropna().distinct(),
        geometry.box("geometrie"),
    )


def _unshared_border_segments(polygons: DataFrame, group_col: str) -> DataFrame:
    return _cancel_shared_segments(
        polygons.select(group_col, F.inline(geometry.boundary_segments("geometrie"))),
        group_col,
    )


def _cancel_shared_segments(segments: DataFrame, group_col: str) -> DataFrame:
    """Deduplicate segments, setting ``side`` to the polygon count on the left minus the right, or 0 if unknown.

    Segments with a known net count of zero are dropped, such as shared boundaries and zero-width spikes.
    """
    return (
        segments.groupBy(group_col, "x1", "y1", "x2", "y2")
        .agg(F.sum("side").alias("net"), F.expr("bool_and(side != 0) AS is_known"))
        .filter("(is_known AND net = 0) IS NOT TRUE")
        .selectExpr(
            group_col,
            "x1",
            "y1",
            "x2",
            "y2",
            "IF(is_known, net, 0) AS side",
            "hypot(x2 - x1, y2 - y1) AS length",
        )
    )


def _split_at_intersections(segments: DataFrame, group_col: str) -> DataFrame:
    """Split each segment ``a`` wherever a segment ``b`` crosses or touches it."""
    # Signed distance of each endpoint from the other segment's line, positive on the left.
    offset_exprs = [
        f"""(
            ({line}_x2 - {line}_x1) * ({other}_y{end} - {line}_y1)
            - ({line}_y2 - {line}_y1) * ({other}_x{end} - {line}_x1)
        ) / {line}_length AS {other}_offset{end}"""
        for line, other in ("ab", "ba")
        for end in (1, 2)
    ]
    # Always interpolate along the lexicographically smaller segment, so both get an identical intersection point.
    intersection_x, intersection_y = (f"""rint(1e6 * IF(
            array(a_x1, a_y1, a_x2, a_y2) < array(b_x1, b_y1, b_x2, b_y2),
            a_{axis}1 + (a_{axis}2 - a_{axis}1) * try_divide(a_offset1, a_offset1 - a_offset2),
            b_{axis}1 + (b_{axis}2 - b_{axis}1) * try_divide(b_offset1, b_offset1 - b_offset2)
        )) / 1e6""" for axis in "xy")
    crosses_expr = " AND ".join(
        f"least({s}_offset1, {s}_offset2) < {-ON_LINE_TOLERANCE} AND greatest({s}_offset1, {s}_offset2) > {ON_LINE_TOLERANCE}"
        for s in "ab"
    )
    split_points_expr = f"""stack(3,
        b_x1, b_y1, abs(b_offset1) <= {ON_LINE_TOLERANCE},
        b_x2, b_y2, abs(b_offset2) <= {ON_LINE_TOLERANCE},
        {intersection_x}, {intersection_y}, {crosses_expr}
    ) AS (x1, y1, on_line)"""
    fraction_expr = """
        ((x1 - a_x1) * (a_x2 - a_x1) + (y1 - a_y1) * (a_y2 - a_y1))
        / ((a_x2 - a_x1) * (a_x2 - a_x1) + (a_y2 - a_y1) * (a_y2 - a_y1)) AS along
    """
    segment_window = Window.partitionBy(
        group_col, "a_x1", "a_y1", "a_x2", "a_y2", "a_side"
    ).orderBy("along", "x1", "y1")
    segments = build_grid_index(
        segments,
        "struct(x1 AS min_x, least(y1, y2) AS min_y, x2 AS max_x, greatest(y1, y2) AS max_y)",
    )
    return (
        join_on_boxes(segments, segments, [group_col])
        .selectExpr("*", *offset_exprs)
        .selectExpr("*", split_points_expr)
        .selectExpr("*", fraction_expr)
        .filter("on_line AND along BETWEEN 0 AND 1")
        .withColumns(
            {
                "x2": F.lead("x1").over(segment_window),
                "y2": F.lead("y1").over(segment_window),
            }
        )
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr(group_col, "x1", "y1", "x2", "y2", "a_side AS side")
    )


def _to_half_edges(segments: DataFrame, group_col: str) -> DataFrame:
    """Convert each distinct segment into two opposite half-edges whose ids differ only in the lowest bit."""
    forward = "struct(x1, y1, x2, y2, side)"
    backward = "struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2, -side AS side)"
    normalized_expr = (
        f"inline(array(IF(array(x1, y1) < array(x2, y2), {forward}, {backward})))"
    )
    deduplicated = _cancel_shared_segments(
        segments.selectExpr(group_col, normalized_expr), group_col
    )
    with_ids = checkpoint(
        deduplicated.selectExpr("*", "2 * monotonically_increasing_id() AS id")
    )
    return with_ids.selectExpr(
        group_col, "id", f"posexplode(array({forward}, {backward}))"
    ).selectExpr(group_col, "id + pos AS id", "col.*")


def _assign_rings(edges: DataFrame, group_col: str) -> DataFrame:
    """Add each half-edge's ``successor``, its ``ring`` id, and a probe point just to its left.

    The successor is the next outgoing edge at the end vertex, clockwise from the edge's own reverse. Every edge
    therefore has exactly one successor and one predecessor.
    """
    vertex_window = f"(PARTITION BY {group_col}, x1, y1 ORDER BY atan2(y2 - y1, x2 - x1), id {{}})".format
    next_clockwise = f"lag(id) OVER {vertex_window('')}, last(id) OVER {vertex_window('ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING')}"
    reverse_edge = "struct(id ^ 1 AS id, x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2, -side AS side) AS edge"
    linked = checkpoint(
        edges.selectExpr(
            group_col, reverse_edge, f"coalesce({next_clockwise}) AS successor"
        )
        .selectExpr(group_col, "edge.*", "successor")
        .selectExpr("*", "hypot(x2 - x1, y2 - y1) AS length")
        .selectExpr(
            "*",
            f"(x1 + x2) / 2 - (y2 - y1) * {PROBE_DISTANCE} / length AS probe_x",
            f"(y1 + y2) / 2 + (x2 - x1) * {PROBE_DISTANCE} / length AS probe_y",
        )
        .repartitionByRange(group_col, "x1")
    )
    components = connected_components(linked.select("id", "successor")).toDF(
        "id", "parent"
    )
    return checkpoint(
        linked.join(components, "id", "left").selectExpr(
            *linked.columns, "coalesce(parent, id) AS ring"
        )
    )


def _with_probe_coverage(
    edges: DataFrame, polygon_index: GridIndex, group_col: str
) -> DataFrame:
    """Add ``is_covered``: whether any polygon covers the edge's probe point."""
    probes = build_grid_index(
        edges.select(group_col, "id", "probe_x", "probe_y"), _PROBE_BOX
    )
    matches = join_on_boxes(probes, polygon_index, [group_col]).filter(
        geometry.covers("b_geometrie", "a_probe_x", "a_probe_y")
    )
    covered = matches.selectExpr("a_id AS id", "true AS is_covered").distinct()
    return edges.join(covered, "id", "left").fillna(False, "is_covered")


def _find_uncovered_rings(
    edges: DataFrame, polygon_index: GridIndex, group_col: str
) -> DataFrame:
    """Return the rings with uncovered area on their left, each with its signed area and an uncovered probe point.

    Rings are classified by a length-weighted majority vote of their edges. An edge with its own polygon on the left
    counts as covered without probing. An edge with its own polygon on the right is ignored if its probe point is
    covered, since the probe may simply have overshot a sliver.
    """
    votes = _with_probe_coverage(
        edges.filter("side <= 0"), polygon_index, group_col
    ).unionByName(edges.filter("side > 0"), True)
    return (
        votes.groupBy(group_col, "ring")
        .agg(
            F.expr("sum((x1 - x2) * (y1 + y2)) / 2 AS area"),
            F.expr(
                "sum(length * CASE WHEN NOT is_covered THEN 1 WHEN side < 0 THEN 0 ELSE -1 END) > 0 AS is_bare"
            ),
            F.expr(
                "max(struct(length, probe_x, probe_y)) FILTER (WHERE NOT is_covered) AS surest"
            ),
        )
        .filter("is_bare")
        .select(group_col, "ring", "area", "surest.probe_x", "surest.probe_y")
    )


def _find_rings_in_territory(
    edges: DataFrame, territory_index: GridIndex, group_col: str
) -> DataFrame:
    votes = (
        _with_probe_coverage(edges, territory_index, group_col)
        .groupBy("ring")
        .agg(F.expr("sum(IF(is_covered, length, -length)) AS lead"))
    )
    return votes.filter("lead > 0").select("ring")


def _with_ring_vertices(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``outline``: each ring's vertices in order, starting and ending at its lexicographically smallest vertex."""
    vertex_expr = "struct(steps[n].x1 AS x, steps[n].y1 AS y, double(NULL) AS arc_x, double(NULL) AS arc_y)"
    ring_edges = edges.selectExpr(
        "ring", "struct(x1, y1, x2, y2, id, successor) AS step"
    )
    return (
        splittable_join(ring_edges, rings, ["ring"])
        .groupBy(*rings.columns)
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
        .withColumn(
            "in_order",
            geometry.ring_order(F.expr("arrays_zip(steps.id, steps.successor)")),
        )
        .selectExpr(
            *rings.columns,
            f"transform(array_append(in_order, 0), n -> {vertex_expr}) AS outline",
        )
    )
