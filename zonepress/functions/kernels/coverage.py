"""Area of a polygon covered by the union of many others, using the even-odd rule. Rings may self-intersect.

The plane is split into vertical slabs at every vertex and edge crossing. Within a slab the edges are ordered by y, so
counting them determines what is inside. An *edge* is a row ``(x1, y1, x2, y2)`` with ``x1 < x2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from zonepress.functions.kernels import wkb
from zonepress.model.capture import POLYGON

# Covers are subtracted from the uncovered region in small batches, so a task never holds all of a polygon's covers.
COVERS_PER_BATCH = 16
# A region is split in two if its slabs would hold more edge pieces than this.
PIECES_PER_BATCH = 500_000
ROWS_PER_BATCH = 2_000

GROUP_COLUMNS = ("shape_id", "kind", "west", "east")


def covered_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and covered area of each group's ``ground`` polygon.

    Input rows are (``ground``, ``cover``) pairs sorted by ``GROUP_COLUMNS``. The covered area is restricted to the strip
    between ``west`` and ``east``.
    """
    groups = groupby(chain.from_iterable(map(_iter_edge_pairs, batches)), itemgetter(0))
    for rows in batched(
        (_measure_coverage(*group) for group in groups), ROWS_PER_BATCH
    ):
        schema = pa.schema(
            dict(
                shape_id=pa.int64(),
                kind=pa.string(),
                area=pa.float64(),
                covered=pa.float64(),
            )
        )
        yield pa.record_batch(list(zip(*rows, strict=True)), schema)


def _iter_edge_pairs(batch: pa.RecordBatch) -> Iterable[tuple]:
    group_keys = zip(*(batch[name].to_pylist() for name in GROUP_COLUMNS))
    return zip(
        group_keys, _extract_edges(batch["ground"]), _extract_edges(batch["cover"])
    )


def _extract_edges(polygons: pa.Array) -> list[np.ndarray]:
    shapes = wkb.decode(polygons)
    mask = (shapes.kind[shapes.row] == POLYGON) & (shapes.start.real != shapes.end.real)
    left, right = np.sort([shapes.start[mask], shapes.end[mask]], axis=0)
    row_offsets = np.searchsorted(shapes.row[mask], np.arange(1, len(shapes)))
    return np.split(
        np.column_stack([left.real, left.imag, right.real, right.imag]), row_offsets
    )


def _measure_coverage(group_key: tuple, pairs: Iterator[tuple]) -> tuple:
    (shape_id, kind, min_x, max_x), first_pair = group_key, next(pairs)
    # Translate to a local origin so that doubles are precise enough for sliver polygons.
    origin = np.tile(first_pair[1][0, :2] if len(first_pair[1]) else [0.0, 0.0], 2)
    base_edges = first_pair[1] - origin
    uncovered_edges = _clip_to_strip(base_edges, min_x - origin[0], max_x - origin[0])[
        0
    ]
    covered_area = 0.0
    total_area = _subtract_covers(base_edges, [])[1]
    for chunk in batched(chain([first_pair], pairs), COVERS_PER_BATCH):
        uncovered_edges, _, subtracted_area = _subtract_covers(
            uncovered_edges, [cover - origin for *_, cover in chunk]
        )
        covered_area += subtracted_area
    return shape_id, kind, total_area, covered_area


def _subtract_covers(
    region: np.ndarray, covers: list[np.ndarray]
) -> tuple[np.ndarray, float, float]:
    """Subtract covers from a region and return the remaining edges, the uncovered area and the covered area."""
    if not len(region):
        return region, 0.0, 0.0
    edges, in_strip = _clip_to_strip(
        np.concatenate([region, *covers]), region[:, 0].min(), region[:, 2].max()
    )
    polygon_ids = np.repeat(
        np.arange(len(covers) + 1), [len(region), *map(len, covers)]
    )[in_strip]
    slab_bounds = np.unique(
        np.concatenate([edges[:, 0], edges[:, 2], *_find_crossings(edges)])
    )
    start_slab = np.searchsorted(slab_bounds, edges[:, 0])
    end_slab = np.searchsorted(slab_bounds, edges[:, 2])
    if (end_slab - start_slab).sum() > PIECES_PER_BATCH and len(slab_bounds) > 2:
        split_x = slab_bounds[len(slab_bounds) // 2]
        halves = [
            _subtract_covers(_clip_to_strip(region, *span)[0], covers)
            for span in ((-np.inf, split_x), (split_x, np.inf))
        ]
        uncovered_edges, uncovered_by_half, covered_by_half = zip(*halves, strict=True)
        return (
            np.concatenate(uncovered_edges),
            sum(uncovered_by_half),
            sum(covered_by_half),
        )

    edge_idx, slab_idx = wkb.expand_ranges(start_slab, end_slab - start_slab)
    mid_y = _interpolate_y(
        edges[edge_idx], (slab_bounds[slab_idx] + slab_bounds[slab_idx + 1]) / 2
    )
    order = np.lexsort((mid_y, slab_idx))
    edge_idx, slab_idx, area_below = (
        edge_idx[order],
        slab_idx[order],
        (mid_y * np.diff(slab_bounds)[slab_idx])[order],
    )
    # Each polygon has an even number of edges in a slab, which alternate between entering (+1) and exiting (-1) it.
    signs = np.empty(len(edge_idx), np.int64)
    signs[np.argsort(polygon_ids[edge_idx], kind="stable")] = 1 - 2 * (
        np.arange(len(edge_idx)) % 2
    )
    region_signs = signs * (polygon_ids[edge_idx] == 0)
    uncovered_signs = np.diff(
        region_signs.cumsum() * ((signs - region_signs).cumsum() == 0), prepend=0
    )
    uncovered_edges = _merge_adjacent_pieces(
        edges,
        slab_bounds,
        edge_idx[uncovered_signs != 0],
        slab_idx[uncovered_signs != 0],
    )
    return (
        uncovered_edges,
        float(-uncovered_signs @ area_below),
        float((uncovered_signs - region_signs) @ area_below),
    )


def _interpolate_y(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges.T
    return y1 + (y2 - y1) * ((x - x1) / (x2 - x1))


def _trim_edges(edges: np.ndarray, min_x: np.ndarray, max_x: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [min_x, _interpolate_y(edges, min_x), max_x, _interpolate_y(edges, max_x)]
    )


def _clip_to_strip(
    edges: np.ndarray, min_x: float, max_x: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges clipped to a vertical strip, and a mask of the input edges that overlap it."""
    in_strip = (edges[:, 0] < max_x) & (edges[:, 2] > min_x)
    return (
        _trim_edges(
            edges[in_strip],
            edges[in_strip, 0].clip(min=min_x),
            edges[in_strip, 2].clip(max=max_x),
        ),
        in_strip,
    )


def _find_crossings(edges: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the x coordinates at which two edges cross."""
    edges = edges[np.argsort(edges[:, 0])]
    next_idx = np.arange(1, len(edges) + 1)
    n_candidates = np.searchsorted(edges[:, 0], edges[:, 2]) - next_idx
    chunk_size = max(1, PIECES_PER_BATCH // len(edges))
    for start in range(0, len(edges), chunk_size):
        edges_a, edges_b = wkb.expand_ranges(
            next_idx[start : start + chunk_size],
            n_candidates[start : start + chunk_size],
        )
        edges_a, edges_b = edges[edges_a + start], edges[edges_b]
        min_x, max_x = edges_b[:, 0], np.minimum(edges_a[:, 2], edges_b[:, 2])
        dy_start, dy_end = (
            _interpolate_y(edges_a, x) - _interpolate_y(edges_b, x)
            for x in (min_x, max_x)
        )
        is_crossing = dy_start * dy_end < 0
        yield min_x[is_crossing] + (max_x - min_x)[is_crossing] * dy_start[
            is_crossing
        ] / (dy_start - dy_end)[is_crossing]


def _merge_adjacent_pieces(
    edges: np.ndarray,
    slab_bounds: np.ndarray,
    edge_idx: np.ndarray,
    slab_idx: np.ndarray,
) -> np.ndarray:
    """Merge pieces of the same edge in adjacent slabs into a single edge."""
    keys = np.sort(edge_idx * len(slab_bounds) + slab_idx)
    run_starts = keys[np.diff(keys, prepend=-2) != 1]
    run_ends = keys[np.diff(keys, append=-2) != 1]
    return _trim_edges(
        edges[run_starts // len(slab_bounds)],
        slab_bounds[run_starts % len(slab_bounds)],
        slab_bounds[run_ends % len(slab_bounds) + 1],
    )
