"""Vectorised planar measures and predicates. Binary operations compare two batches row by row.

A polygon covers its boundary and its interior, as defined by the even-odd rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from zonepress.functions.kernels.wkb import GeometryBatch, expand_ranges
from zonepress.model.capture import POLYGON

# Segment pairs are processed in batches of roughly this size to bound task memory.
PAIRS_PER_BATCH = 200_000


def ring_areas(shapes: GeometryBatch) -> np.ndarray:
    """Return the signed shoelace area of each part, positive if counter-clockwise."""
    origin = shapes.start[shapes.part_first[shapes.part]]
    start = shapes.start - origin
    end = shapes.end - origin
    return (
        np.bincount(
            shapes.part,
            start.real * end.imag - start.imag * end.real,
            len(shapes.part_row),
        )
        / 2
    )


def polygon_areas(shapes: GeometryBatch, part_areas: np.ndarray) -> np.ndarray:
    """Return each polygon's outer ring area minus its hole areas; 0 for points and lines."""
    signed_areas = np.where(shapes.is_outer, 1, -1) * np.abs(part_areas)
    return np.where(
        shapes.kind == POLYGON, shapes.sum_per_row(shapes.part_row, signed_areas), 0.0
    )


def interior_side(shapes: GeometryBatch) -> np.ndarray:
    """Return, per segment, 1 if the interior is on its left, -1 if on its right, and 0 if the ring has zero area."""
    return (np.sign(ring_areas(shapes)) * np.where(shapes.is_outer, 1, -1))[shapes.part]


def bounds(shapes: GeometryBatch) -> list[np.ndarray]:
    """Return the bounding box of each row as ``[min_x, min_y, max_x, max_y]``."""
    x, y = shapes.start.real, shapes.start.imag
    return [
        shapes.min_per_row(x),
        shapes.min_per_row(y),
        -shapes.min_per_row(-x),
        -shapes.min_per_row(-y),
    ]


def collapsed(shapes: GeometryBatch) -> np.ndarray:
    """Return whether a line has fewer than two distinct vertices, or a ring fewer than three."""
    sorted_vertices = shapes.start[
        np.lexsort((shapes.start.imag, shapes.start.real, shapes.part))
    ]
    is_distinct = (np.diff(sorted_vertices, prepend=0) != 0) | (
        np.diff(shapes.part, prepend=-1) != 0
    )
    n_distinct = np.bincount(shapes.part[is_distinct], minlength=len(shapes.part_row))
    # The WKB type codes for point, line and polygon equal their minimum vertex counts.
    is_degenerate = n_distinct < shapes.kind[shapes.part_row]
    return shapes.any_per_row(shapes.part_row[is_degenerate]) | ~shapes.any_per_row(
        shapes.part_row
    )


def has_repeated_point(shapes: GeometryBatch) -> np.ndarray:
    return shapes.any_per_row(
        shapes.row[1:][(np.diff(shapes.start) == 0) & (np.diff(shapes.part) == 0)]
    )


def crosses_itself(shapes: GeometryBatch) -> np.ndarray:
    """Return whether two segments of the same ring cross at a single point that is an endpoint of neither."""
    has_crossing = np.zeros(len(shapes), bool)
    segments = np.flatnonzero(
        (shapes.kind[shapes.row] == POLYGON) & (shapes.start != shapes.end)
    )
    order, min_keys, max_keys = _sort_for_sweep(shapes, segments, shapes.part)
    next_idx = np.arange(len(order)) + 1
    for i, j in _expand_in_batches(
        next_idx, np.searchsorted(min_keys, max_keys, "right") - next_idx
    ):
        i, j = _filter_by_y_overlap(shapes, order[i], shapes, order[j])
        has_crossing[
            shapes.row[i[_classify_intersections(shapes, i, shapes, j) < 0]]
        ] = True
    return has_crossing


def covers(shapes: GeometryBatch, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return, for each point, whether the geometry in the given row covers it."""
    n_segments = np.bincount(shapes.row, minlength=len(shapes))
    n_crossings = np.zeros(len(rows), np.int64)
    on_boundary = np.zeros(len(rows), bool)
    for point_idx, i in _expand_in_batches(
        (np.cumsum(n_segments) - n_segments)[rows], n_segments[rows]
    ):
        in_y_range = _is_between(
            points.imag[point_idx], shapes.start.imag[i], shapes.end.imag[i]
        )
        point_idx = point_idx[in_y_range]
        i = i[in_y_range]
        a = shapes.start[i]
        b = shapes.end[i]
        point = points[point_idx]
        side = _orientation(a, b, point)
        on_boundary[
            point_idx[(side == 0) & _is_between(point.real, a.real, b.real)]
        ] = True
        crosses_ray = ((a.imag > point.imag) != (b.imag > point.imag)) & (
            side == np.sign(b.imag - a.imag)
        )
        np.add.at(n_crossings, point_idx[crosses_ray], 1)
    return on_boundary | ((n_crossings % 2 == 1) & (shapes.kind[rows] == POLYGON))


def distances(shapes: GeometryBatch, points: np.ndarray) -> np.ndarray:
    """Return the distance from each row's point to its geometry; infinite if the geometry has no vertices."""
    direction = shapes.end - shapes.start
    to_point = points[shapes.row] - shapes.start
    fraction = np.clip((to_point / np.where(direction == 0, 1, direction)).real, 0, 1)
    min_distance = shapes.min_per_row(np.abs(to_point - fraction * direction))
    return np.where(covers(shapes, np.arange(len(shapes)), points), 0.0, min_distance)


def intersects(left: GeometryBatch, right: GeometryBatch) -> np.ndarray:
    """Return whether two geometries share a point: their segments touch, or a part of one lies within the other."""
    has_intersection = np.zeros(len(left), bool)
    for outer, inner in ((left, right), (right, left)):
        first_vertex = inner.part_first[
            (inner.part_size > 0) & ~has_intersection[inner.part_row]
        ]
        has_intersection[
            inner.row[first_vertex][
                covers(outer, inner.row[first_vertex], inner.start[first_vertex])
            ]
        ] = True
    for i, j in _find_x_overlaps(
        left, ~has_intersection[left.row], right, ~has_intersection[right.row]
    ):
        i, j = _filter_by_y_overlap(left, i, right, j)
        has_intersection[
            left.row[i[_classify_intersections(left, i, right, j) <= 0]]
        ] = True
    return has_intersection


def intersection_areas(left: GeometryBatch, right: GeometryBatch) -> np.ndarray:
    """Return the intersection area of two polygons without self-crossings. They may be concave and have holes.

    A polygon is the signed sum of the trapezoids below its segments. The product of two such sums reduces to minus half
    the signed area between each pair of segments. No clipping is involved, so shared boundaries need no special case.
    """
    left_sign, right_sign = (
        interior_side(shapes) * np.sign((shapes.start - shapes.end).real)
        for shapes in (left, right)
    )
    total = np.zeros(len(left))
    for i, j in _find_x_overlaps(left, left_sign != 0, right, right_sign != 0):
        a, b, c, d = left.start[i], left.end[i], right.start[j], right.end[j]
        min_x = np.maximum(np.minimum(a.real, b.real), np.minimum(c.real, d.real))
        max_x = np.minimum(np.maximum(a.real, b.real), np.maximum(c.real, d.real))
        left_slope, right_slope = (b - a).imag / (b - a).real, (d - c).imag / (
            d - c
        ).real
        dy_start, dy_end = (
            (a - c).imag + left_slope * (x - a.real) - right_slope * (x - c.real)
            for x in (min_x, max_x)
        )
        gap_sum = np.abs(dy_start) + np.abs(dy_end)
        mean_gap = np.divide(
            dy_start**2 + dy_end**2,
            2 * gap_sum,
            out=gap_sum / 2,
            where=dy_start * dy_end < 0,
        )
        total -= left.sum_per_row(
            left.row[i], left_sign[i] * right_sign[j] * (max_x - min_x) * mean_gap / 2
        )
    return total


def _orientation(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1, 0 or -1 if the point is left of, on or right of the line from a to b.

    Nearly collinear cases are recomputed with exact arithmetic.
    """
    direction, to_point = b - a, point - a
    det_left = direction.real * to_point.imag
    det_right = direction.imag * to_point.real
    side = np.sign(det_left - det_right)
    for i in np.flatnonzero(
        (np.abs(det_left - det_right) < 1e-15 * np.abs(det_left)) & (point != b)
    ):
        (ax, ay), (bx, by), (x, y) = (
            (Fraction(p[i].real), Fraction(p[i].imag)) for p in (a, b, point)
        )
        exact_det = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        side[i] = (exact_det > 0) - (exact_det < 0)
    return side


def _classify_intersections(
    left: GeometryBatch, i: np.ndarray, right: GeometryBatch, j: np.ndarray
) -> np.ndarray:
    """Classify segment pairs with overlapping bounding boxes: -1 for a proper crossing, 0 if touching, 1 if disjoint."""
    a = left.start[i]
    b = left.end[i]
    c = right.start[j]
    d = right.end[j]
    return np.maximum(
        _orientation(a, b, c) * _orientation(a, b, d),
        _orientation(c, d, a) * _orientation(c, d, b),
    )


def _is_between(value: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (np.minimum(a, b) <= value) & (value <= np.maximum(a, b))


def _filter_by_y_overlap(
    left: GeometryBatch, i: np.ndarray, right: GeometryBatch, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the segment pairs whose y ranges overlap."""
    a = left.start.imag[i]
    b = left.end.imag[i]
    c = right.start.imag[j]
    d = right.end.imag[j]
    overlaps = (np.minimum(a, b) <= np.maximum(c, d)) & (
        np.minimum(c, d) <= np.maximum(a, b)
    )
    return i[overlaps], j[overlaps]


def _sort_for_sweep(
    shapes: GeometryBatch, segments: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort segments by group, then minimum x. Complex numbers sort by real part first, so they act as composite keys."""
    start_x = shapes.start.real[segments]
    end_x = shapes.end.real[segments]
    min_keys = group[segments] + 1j * np.minimum(start_x, end_x)
    max_keys = group[segments] + 1j * np.maximum(start_x, end_x)
    order = np.argsort(min_keys, kind="stable")
    return segments[order], min_keys[order], max_keys[order]


def _find_x_overlaps(
    left: GeometryBatch,
    left_mask: np.ndarray,
    right: GeometryBatch,
    right_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of selected segments, from the same row of both batches, whose x ranges overlap."""
    left_order, left_min, left_max = _sort_for_sweep(
        left, np.flatnonzero(left_mask), left.row
    )
    right_order, right_min, right_max = _sort_for_sweep(
        right, np.flatnonzero(right_mask), right.row
    )
    starts = np.searchsorted(right_min, left_min, "left")
    for i, j in _expand_in_batches(
        starts, np.searchsorted(right_min, left_max, "right") - starts
    ):
        yield left_order[i], right_order[j]
    starts = np.searchsorted(left_min, right_min, "right")
    for j, i in _expand_in_batches(
        starts, np.searchsorted(left_min, right_max, "right") - starts
    ):
        yield left_order[i], right_order[j]


def _expand_in_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of :func:`expand_ranges` in batches of roughly ``PAIRS_PER_BATCH`` elements."""
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_PER_BATCH)) + 1
    for begin, end in zip([0, *split_points], [*split_points, len(counts)]):
        range_idx, values = expand_ranges(starts[begin:end], counts[begin:end])
        yield range_idx + begin, values
