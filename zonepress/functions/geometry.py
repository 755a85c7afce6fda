"""Column functions on WKB geometries.

Spark has no geometry operations for this coordinate system, so these are Arrow UDFs backed by numpy. Each row holds
one geometry or one pair; candidate pairs are generated by :mod:`zonepress.operators.spatial_join`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepress.functions.kernels import arcs, planar, wkb
from zonepress.model.capture import COORDINATE_BOUNDS, POINT, POLYGON

BBOX_FIELDS = ("min_x", "min_y", "max_x", "max_y")

# Validation errors in priority order. Only the first match is reported.
GEOMETRY_ERRORS = (
    "missing",
    "unreadable",
    "outside_frame",
    "collapsed",
    "repeated_point",
    "self_crossing",
)


def area(geometry: Column | str) -> Column:
    """Return the polygon area in square metres, excluding holes; null if the geometry is null or unreadable."""

    @F.arrow_udf("double")
    def polygon_area(batch: pa.Array) -> pa.Array:
        shapes = wkb.decode(batch)
        return pa.array(
            planar.polygon_areas(shapes, planar.ring_areas(shapes)),
            mask=shapes.kind == wkb.UNREADABLE,
        )

    return polygon_area(geometry)


def box(geometry: Column | str) -> Column:
    """Return the bounding box as a struct of ``BBOX_FIELDS``; null if there is no readable vertex."""

    @F.arrow_udf(", ".join(f"{name} double" for name in BBOX_FIELDS))
    def bounding_box(batch: pa.Array) -> pa.Array:
        bounds = planar.bounds(wkb.decode(batch))
        return pa.StructArray.from_arrays(
            bounds, BBOX_FIELDS, mask=pa.array(np.isinf(bounds[0]))
        )

    return bounding_box(geometry)


def validate_geometry(geometry: Column | str, kind: Column | str) -> Column:
    """Return the first of ``GEOMETRY_ERRORS`` that applies, given the expected WKB type ``kind``; null if valid."""

    @F.arrow_udf("string")
    def geometry_error(batch: pa.Array, expected_kinds: pa.Array) -> pa.Array:
        shapes = wkb.decode(batch)
        min_x, min_y, max_x, max_y = planar.bounds(shapes)
        error_masks = np.stack(
            [
                np.asarray(batch.is_null()),
                shapes.kind != np.asarray(expected_kinds),
                (min_x < COORDINATE_BOUNDS[0])
                | (min_y < COORDINATE_BOUNDS[1])
                | (max_x > COORDINATE_BOUNDS[2])
                | (max_y > COORDINATE_BOUNDS[3]),
                planar.collapsed(shapes),
                planar.has_repeated_point(shapes),
                planar.crosses_itself(shapes),
            ]
        )
        return pa.array(GEOMETRY_ERRORS).take(
            pa.array(error_masks.argmax(axis=0), mask=~error_masks.any(axis=0))
        )

    return geometry_error(geometry, kind)


def is_simple_polygon(geometry: Column | str) -> Column:
    """Return whether the geometry is a readable polygon with no self-crossing ring."""

    @F.arrow_udf("boolean")
    def simple_polygon(batch: pa.Array) -> pa.Array:
        shapes = wkb.decode(batch)
        return pa.array((shapes.kind == POLYGON) & ~planar.crosses_itself(shapes))

    return simple_polygon(geometry)


def distance(point: Column | str, geometry: Column | str) -> Column:
    """Return the point-to-geometry distance in metres, 0 inside a polygon; null if either is null or unreadable."""

    @F.arrow_udf("double")
    def point_distance(point_batch: pa.Array, batch: pa.Array) -> pa.Array:
        points = wkb.decode(point_batch)
        coords = np.zeros(len(points), complex)
        coords[points.row] = points.start
        distances = planar.distances(wkb.decode(batch), coords)
        return pa.array(distances, mask=(points.kind != POINT) | np.isinf(distances))

    return point_distance(point, geometry)


def covers(geometry: Column | str, x: Column | str, y: Column | str) -> Column:
    """Return whether the point ``(x, y)`` lies on or inside the geometry."""

    @F.arrow_udf("boolean")
    def covers_point(batch: pa.Array, x_batch: pa.Array, y_batch: pa.Array) -> pa.Array:
        coords = np.asarray(x_batch) + 1j * np.asarray(y_batch)
        return pa.array(planar.covers(wkb.decode(batch), np.arange(len(batch)), coords))

    return covers_point(geometry, x, y)


def intersects(left: Column | str, right: Column | str) -> Column:
    """Return whether two geometries of any type share at least one point."""

    @F.arrow_udf("boolean")
    def geometries_intersect(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            planar.intersects(wkb.decode(left_batch), wkb.decode(right_batch))
        )

    return geometries_intersect(left, right)


def shared_area(left: Column | str, right: Column | str) -> Column:
    """Return the intersection area of two simple polygons in square metres."""

    @F.arrow_udf("double")
    def intersection_area(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            planar.intersection_areas(wkb.decode(left_batch), wkb.decode(right_batch))
        )

    return intersection_area(left, right)


def boundary_segments(polygon: Column | str) -> Column:
    """Return a polygon's segments with their endpoints sorted by (x, y), and the ``side`` its interior lies on.

    ``side`` is 1 for left, -1 for right, and 0 if it is undefined because of a zero-area ring or a self-crossing.
    """

    @F.arrow_udf(
        "array<struct<x1: double, y1: double, x2: double, y2: double, side: int>>"
    )
    def extract_segments(batch: pa.Array) -> pa.Array:
        shapes = wkb.decode(batch)
        mask = (shapes.kind[shapes.row] == POLYGON) & (shapes.start != shapes.end)
        side = planar.interior_side(shapes) * ~planar.crosses_itself(shapes)[shapes.row]
        side = np.where(shapes.start < shapes.end, side, -side)[mask].astype(np.int32)
        low, high = np.sort([shapes.start[mask], shapes.end[mask]], axis=0)
        columns = [
            pa.array(values)
            for values in (low.real, low.imag, high.real, high.imag, side)
        ]
        offsets = np.searchsorted(shapes.row[mask], np.arange(len(shapes) + 1))
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(columns, ["x1", "y1", "x2", "y2", "side"]),
        )

    return extract_segments(polygon)


def ring_order(steps: Column | str) -> Column:
    """Return the indices of an array of (``id``, ``successor``) steps forming one ring, in traversal order from 0."""

    @F.arrow_udf("array<int>")
    def traverse_ring(batch: pa.Array) -> pa.Array:
        sizes = np.asarray(pc.list_value_length(batch), np.int64)
        ring, position = wkb.expand_ranges(0, sizes)
        ids, successors = batch.flatten().flatten()
        next_idx = pc.index_in(successors, ids).to_numpy()
        is_last = position[next_idx] == 0
        next_idx = np.where(is_last, np.arange(len(next_idx)), next_idx)
        steps_left = (~is_last).astype(np.int64)
        for _ in range(int(sizes.max(initial=0)).bit_length()):
            next_idx, steps_left = next_idx[next_idx], steps_left + steps_left[next_idx]
        ordered_positions = position[np.lexsort([-steps_left, ring])].astype(np.int32)
        return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), ordered_positions)

    return traverse_ring(steps)


def extract_vertices(geometry: Column | str) -> Column:
    """Decode a geometry into a struct of ``kind`` and ``parts`` (arrays of x/y vertices); null if unreadable."""

    @F.arrow_udf("kind int, parts array<array<struct<x: double, y: double>>>")
    def decode_geometry(batch: pa.Array) -> pa.Array:
        shapes = wkb.decode(batch)
        points = pa.StructArray.from_arrays(
            [shapes.start.real, shapes.start.imag], ["x", "y"]
        )
        parts = pa.ListArray.from_arrays(
            np.append(shapes.part_first, len(points)), points
        )
        rows = pa.ListArray.from_arrays(
            np.searchsorted(shapes.part_row, np.arange(len(shapes) + 1)), parts
        )
        is_unreadable = pa.array(shapes.kind == wkb.UNREADABLE)
        return pa.StructArray.from_arrays(
            [shapes.kind.astype(np.int32), rows], ["kind", "parts"], mask=is_unreadable
        )

    return decode_geometry(geometry)


def build_geometry(kind: Column | str, parts: Column | str) -> Column:
    """Build a geometry from coordinates, as a struct of ``geometrie``, ``length_m`` and ``area_m2``.

    ``parts`` is an array of arrays of four doubles: a vertex, and a point on its incoming arc (nulls if straight).
    Arcs are linearized in the WKB, but length and area are measured on the exact arcs. A null ``kind`` gives nulls.
    """

    @F.arrow_udf("geometrie binary, length_m double, area_m2 double")
    def encode_geometry(kinds: pa.Array, batch: pa.Array) -> pa.Array:
        part_row = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch).fill_null(0)
        )
        part_size = np.asarray(
            pc.list_value_length(batch.flatten()).fill_null(0), np.int64
        )
        x, y, arc_x, arc_y = (
            np.asarray(values) for values in batch.flatten().flatten().flatten()
        )
        raw_shapes = wkb.GeometryBatch(
            np.asarray(kinds.fill_null(wkb.UNREADABLE)), part_row, part_size, x + 1j * y
        )
        shapes, length, polygon_area = arcs.linearize_arcs(
            raw_shapes, arc_x + 1j * arc_y
        )
        columns = [wkb.encode(shapes), pa.array(length), pa.array(polygon_area)]
        return pa.StructArray.from_arrays(
            columns, ["geometrie", "length_m", "area_m2"], mask=kinds.is_null()
        )

    return encode_geometry(kind, parts)
