"""Brute-force planar geometry in exact rational arithmetic, used as an independent reference for the optimized code."""

from __future__ import annotations

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise, product


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def on_segment(p, a, b) -> bool:
    return (
        all(min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1))
        and orientation(a, b, p) == 0
    )


def segments_cross_properly(a, b, c, d) -> bool:
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def interpolate_y(x, a, b):
    return a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])


class Shape:
    def __init__(self, wkb: bytes):
        (self.kind,) = struct.unpack_from("<I", wkb, 1)
        n_parts, offset = (
            (struct.unpack_from("<I", wkb, 5)[0], 9) if self.kind == 3 else (1, 5)
        )
        self.parts = []
        for _ in range(n_parts):
            n_points, offset = (
                (1, offset)
                if self.kind == 1
                else (struct.unpack_from("<I", wkb, offset)[0], offset + 4)
            )
            self.parts.append(
                [
                    tuple(map(Fraction, xy))
                    for xy in struct.iter_unpack(
                        "<dd", wkb[offset : offset + 16 * n_points]
                    )
                ]
            )
            offset += 16 * n_points
        assert offset == len(wkb)
        self.points = [point for part in self.parts for point in part]
        self.segments = [
            pair
            for part in self.parts
            for pair in pairwise(part * 2 if len(part) == 1 else part)
        ]
        self.box = tuple(
            float(agg(point[axis] for point in self.points))
            for agg in (min, max)
            for axis in (0, 1)
        )

    def near(self, other: Shape) -> bool:
        return all(
            self.box[i] <= other.box[i + 2] and other.box[i] <= self.box[i + 2]
            for i in (0, 1)
        )

    def area(self) -> float:
        outer, *holes = (
            abs(sum(orientation(part[0], a, b) for a, b in pairwise(part))) / 2
            for part in self.parts
        )
        return float(outer - sum(holes)) if self.kind == 3 else 0.0

    def length(self) -> float:
        return sum(math.dist(a, b) for a, b in self.segments)

    def crosses_itself(self) -> bool:
        pairs = (
            pair
            for part in self.parts
            for pair in combinations(_with_bounding_boxes(pairwise(part)), 2)
        )
        return self.kind == 3 and any(
            segments_cross_properly(*seg_a, *seg_b)
            for seg_a, seg_b in _filter_by_bbox_overlap(pairs)
        )

    def heights(self, x) -> list:
        return sorted(
            interpolate_y(x, a, b)
            for a, b in self.segments
            if (a[0] <= x) != (b[0] <= x)
        )

    def covers(self, p) -> bool:
        inside = self.kind == 3 and sum(y > p[1] for y in self.heights(p[0])) % 2 == 1
        return inside or any(on_segment(p, a, b) for a, b in self.segments)

    def distance(self, p) -> float:
        def distance_to_segment(a, b):
            dx, dy = b[0] - a[0], b[1] - a[1]
            t = min(
                1,
                max(
                    0,
                    ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy)
                    / (dx * dx + dy * dy or 1),
                ),
            )
            return math.hypot(a[0] + t * dx - p[0], a[1] + t * dy - p[1])

        return (
            0.0
            if self.covers(p)
            else min(distance_to_segment(a, b) for a, b in self.segments)
        )

    def _close_segments(self, other: Shape):
        return _filter_by_bbox_overlap(
            product(
                _with_bounding_boxes(self.segments),
                _with_bounding_boxes(other.segments),
            )
        )

    def intersects(self, other: Shape) -> bool:
        if any(self.covers(part[0]) for part in other.parts) or any(
            other.covers(part[0]) for part in self.parts
        ):
            return True
        return any(
            segments_cross_properly(*s, *t)
            or any(on_segment(p, *t) for p in s)
            or any(on_segment(p, *s) for p in t)
            for s, t in self._close_segments(other)
        )

    def shared_area(self, other: Shape) -> float:
        """Compute the intersection area by slab decomposition.

        No boundaries cross within a vertical slab, so the overlap can be measured along its midline.
        """
        slab_xs = {point[0] for point in self.points + other.points}
        for (a, b), (c, d) in self._close_segments(other):
            if segments_cross_properly(a, b, c, d):
                slab_xs.add(
                    a[0]
                    + (b[0] - a[0])
                    * orientation(c, d, a)
                    / (orientation(c, d, a) - orientation(c, d, b))
                )
        min_x = max(self.box[0], other.box[0])
        max_x = min(self.box[2], other.box[2])
        total = 0
        for left, right in pairwise(sorted(x for x in slab_xs if min_x <= x <= max_x)):
            self_ys = self.heights((left + right) / 2)
            other_ys = other.heights((left + right) / 2)
            for (a, b), (c, d) in product(
                zip(self_ys[::2], self_ys[1::2]), zip(other_ys[::2], other_ys[1::2])
            ):
                total += (right - left) * max(0, min(b, d) - max(a, c))
        return float(total)


def _with_bounding_boxes(segments) -> list:
    return [
        ((a, b), [float(agg(a[i], b[i])) for agg in (min, max) for i in (0, 1)])
        for a, b in segments
    ]


def _filter_by_bbox_overlap(pairs):
    for (seg_a, box_a), (seg_b, box_b) in pairs:
        if (
            box_a[0] <= box_b[2]
            and box_b[0] <= box_a[2]
            and box_a[1] <= box_b[3]
            and box_b[1] <= box_a[3]
        ):
            yield seg_a, seg_b


def fit_arc(a, b, c) -> tuple[tuple[float, float], float, float] | None:
    """Return the center, radius and signed sweep angle of the arc from a through b to c, or None if collinear."""
    a, b, c = (tuple(Fraction(repr(value)) for value in point) for point in (a, b, c))
    if orientation(a, b, c) == 0:
        return None
    (bx, by), (cx, cy) = ((p[0] - a[0], p[1] - a[1]) for p in (b, c))
    x = (cy * (bx**2 + by**2) - by * (cx**2 + cy**2)) / (2 * orientation(a, b, c))
    y = (bx * (cx**2 + cy**2) - cx * (bx**2 + by**2)) / (2 * orientation(a, b, c))
    sweep = (math.atan2(cy - y, cx - x) - math.atan2(-y, -x)) % math.tau
    return (
        (float(a[0] + x), float(a[1] + y)),
        math.hypot(x, y),
        sweep if orientation(a, b, c) > 0 else sweep - math.tau,
    )


def measure_with_arcs(part: list[tuple[float, ...]]) -> tuple[float, float]:
    """Return the length and enclosed area of a line or ring from a transfer file, accounting for circular arcs."""
    length = area = 0.0
    for a, b in pairwise(part):
        area += orientation(part[0], a, b) / 2
        if arc := len(b) == 4 and fit_arc(a[:2], b[2:], b[:2]):
            _, radius, sweep = arc
            length += radius * abs(sweep)
            area += radius**2 * (sweep - math.sin(sweep)) / 2
        else:
            length += math.dist(a[:2], b[:2])
    return length, abs(area)
