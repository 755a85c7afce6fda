"""Conversion between batches of 2-D little-endian WKB geometries and flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonepress.model.capture import POINT, POLYGON

UNREADABLE = 0


class GeometryBatch:
    """Columnar geometries. Each row consists of *parts* (a point, a line or a ring) of vertices stored as ``x + 1j * y``.

    Vertex ``i`` also represents the segment from ``start[i]`` to ``end[i]``. A part's last segment closes the ring in a
    polygon and has zero length otherwise, so points need no special case.
    """

    def __init__(
        self,
        kind: np.ndarray,
        part_row: np.ndarray,
        part_size: np.ndarray,
        vertices: np.ndarray,
    ):
        self.kind = kind
        self.part_row = part_row
        self.part_size = part_size
        self.start = vertices
        self.part_first = np.cumsum(part_size) - part_size
        self.is_outer = np.diff(part_row, prepend=-1) != 0
        self.part = np.repeat(np.arange(len(part_size)), part_size)
        self.row = part_row[self.part]
        first = self.part_first[part_size > 0]
        last = first + part_size[part_size > 0] - 1
        self.end = np.roll(vertices, -1)
        self.end[last] = np.where(
            kind[self.row[last]] == POLYGON, vertices[first], vertices[last]
        )

    def __len__(self) -> int:
        return len(self.kind)

    def sum_per_row(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(self)).astype(float)

    def any_per_row(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(self)) > 0

    def min_per_row(self, values: np.ndarray) -> np.ndarray:
        """Return each row's minimum of the per-vertex values; infinite for a row without vertices."""
        minimums = np.full(len(self), np.inf)
        np.minimum.at(minimums, self.row, values)
        return minimums


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[starts, starts + counts)`` and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view in which element ``i`` is the value that starts at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def decode(wkb: pa.Array) -> GeometryBatch:
    """Decode points, lines and polygons. Anything else, including null, is ``UNREADABLE`` and has no parts."""
    wkb = wkb.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(wkb.buffers()[1], np.int64, len(wkb) + 1, 8 * wkb.offset)
    data = np.concatenate(
        [np.frombuffer(wkb.buffers()[2] or b"", np.uint8), np.zeros(32, np.uint8)]
    )
    begin = offsets[:-1]
    end = offsets[1:]
    uint32_view = _unaligned_view(data, "<u4")

    kind = uint32_view[begin + 1].astype(np.int64)
    kind[(end - begin < 9) | (data[begin] != 1) | (kind > POLYGON)] = UNREADABLE
    cursor = begin + np.where(kind == POLYGON, 9, 5)
    remaining_parts = np.where(
        kind == POLYGON, uint32_view[begin + 5], kind != UNREADABLE
    ).astype(np.int64)
    parsed_parts = [np.empty((3, 0), np.int64)]
    active_rows = np.flatnonzero(remaining_parts)
    while len(active_rows):
        has_count = kind[active_rows] != POINT
        size = np.where(has_count, uint32_view[cursor[active_rows]], 1).astype(np.int64)
        parsed_parts.append(
            np.stack([active_rows, cursor[active_rows] + 4 * has_count, size])
        )
        cursor[active_rows] += 4 * has_count + 16 * size
        remaining_parts[active_rows] -= 1
        active_rows = active_rows[
            (remaining_parts[active_rows] > 0)
            & (cursor[active_rows] < end[active_rows])
        ]
    kind[(remaining_parts > 0) | (cursor != end)] = UNREADABLE

    parts = np.concatenate(parsed_parts, axis=1)
    parts = parts[:, kind[parts[0]] != UNREADABLE]
    row, byte_offset, size = parts[:, np.argsort(parts[0], kind="stable")]
    part_idx, vertex_idx = expand_ranges(0, size)
    vertices = _unaligned_view(data, "<c16")[byte_offset[part_idx] + 16 * vertex_idx]
    kind[row[part_idx[~np.isfinite(vertices)]]] = UNREADABLE
    is_readable = kind[row] != UNREADABLE
    return GeometryBatch(
        kind, row[is_readable], size[is_readable], vertices[is_readable[part_idx]]
    )


def encode(shapes: GeometryBatch) -> pa.Array:
    """Encode each row as WKB; null for ``UNREADABLE`` rows."""
    header_bytes = np.where(shapes.kind == POLYGON, 9, 5)
    has_count = shapes.kind[shapes.part_row] != POINT
    part_bytes = 4 * has_count + 16 * shapes.part_size
    byte_offset = (
        np.cumsum(header_bytes)[shapes.part_row] + np.cumsum(part_bytes) - part_bytes
    )
    offsets = np.append(
        0, np.cumsum(header_bytes + shapes.sum_per_row(shapes.part_row, part_bytes))
    ).astype(np.int64)
    data = np.zeros(offsets[-1] + 16, np.uint8)
    begin = offsets[:-1]
    is_polygon = shapes.kind == POLYGON
    uint32_view = _unaligned_view(data, "<u4")
    data[begin] = 1
    uint32_view[begin + 1] = shapes.kind
    uint32_view[begin[is_polygon] + 5] = np.bincount(
        shapes.part_row, minlength=len(shapes)
    )[is_polygon]
    uint32_view[byte_offset[has_count]] = shapes.part_size[has_count]
    part_idx, vertex_idx = expand_ranges(0, shapes.part_size)
    _unaligned_view(data, "<c16")[
        (byte_offset + 4 * has_count)[part_idx] + 16 * vertex_idx
    ] = shapes.start
    validity_bitmap = np.packbits(shapes.kind != UNREADABLE, bitorder="little")
    buffers = [pa.py_buffer(buffer) for buffer in (validity_bitmap, offsets, data)]
    return pa.Array.from_buffers(pa.large_binary(), len(shapes), buffers).cast(
        pa.binary()
    )
