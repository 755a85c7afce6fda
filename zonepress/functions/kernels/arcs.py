"""Linearization of circular arcs into straight segments."""

from __future__ import annotations

import numpy as np

from zonepress.functions.kernels.planar import polygon_areas, ring_areas
from zonepress.functions.kernels.wkb import GeometryBatch, expand_ranges

# Keep segments within a millimetre of their arc, and cap the step angle so that even tiny circles preserve their area.
MAX_DEVIATION = 0.00095
MAX_STEP_ANGLE = np.radians(3)

# Three points are treated as collinear if the height of their triangle is at most this many metres.
COLLINEAR_TOLERANCE = 1e-7


def linearize_arcs(
    shapes: GeometryBatch, arc_points: np.ndarray
) -> tuple[GeometryBatch, np.ndarray, np.ndarray]:
    """Return the linearized shapes, with their lengths and areas measured along the exact arcs.

    ``arc_points`` holds, for each vertex, a point on its incoming arc, or NaN if the incoming segment is straight.
    Points are interpolated from the chord rather than the centre, which is numerically stable for nearly straight arcs.
    """
    end = shapes.start
    start = np.where(np.diff(shapes.part, prepend=-1) == 0, np.roll(end, 1), end)
    chord = end - start
    length = np.abs(chord)
    arc_area = np.zeros(len(end))
    n_segments = np.ones(len(end), np.int64)

    turn = np.conj(arc_points - start) * (end - arc_points)
    longest_side = np.maximum(
        length, np.maximum(np.abs(arc_points - start), np.abs(end - arc_points))
    )
    is_arc = np.abs(turn.imag) > COLLINEAR_TOLERANCE * longest_side
    half_angle = np.angle(turn)
    theta = half_angle[is_arc]
    radius = length[is_arc] / (2 * np.abs(np.sin(theta)))
    step_angle = np.minimum(np.sqrt(8 * MAX_DEVIATION / radius), MAX_STEP_ANGLE)
    n_segments[is_arc] = np.maximum(np.ceil(2 * np.abs(theta) / step_angle), 2)
    length[is_arc] = 2 * radius * np.abs(theta)
    arc_area[is_arc] = radius**2 * np.where(
        np.abs(theta) < 1e-4, 2 * theta**3 / 3, theta - np.sin(theta) * np.cos(theta)
    )

    vertex_idx, segment_num = expand_ranges(1, n_segments)
    vertices = end[vertex_idx]
    is_interpolated = segment_num < n_segments[vertex_idx]
    arc_idx = vertex_idx[is_interpolated]
    fraction = segment_num[is_interpolated] / n_segments[vertex_idx[is_interpolated]]
    theta = half_angle[arc_idx]
    vertices[is_interpolated] = start[arc_idx] + chord[arc_idx] * np.sin(
        fraction * theta
    ) / np.sin(theta) * np.exp(1j * (fraction - 1) * theta)

    n_parts = len(shapes.part_row)
    linearized = GeometryBatch(
        shapes.kind,
        shapes.part_row,
        np.bincount(shapes.part[vertex_idx], minlength=n_parts),
        vertices,
    )
    areas = polygon_areas(
        shapes, ring_areas(shapes) + np.bincount(shapes.part, arc_area, n_parts)
    )
    return linearized, shapes.sum_per_row(shapes.row, length), areas
