"""Connected components within groups of any size, without materializing all pairs or collecting a large group.

Each group is hash-partitioned into blocks of bounded size, and a few random pivots are replicated to every block. A
task links the members of a block and returns only a spanning forest, so near-duplicates connect through a pivot in
linear time. Members outside their group's largest component are then compared with all other members, one pair of
blocks (a tile) at a time, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.batches import CHUNK_BYTES
from zonepress.operators.components import connected_components
from zonepress.operators.joins import splittable_join
from zonepress.session import stage

NUM_PIVOTS = 8
EDGES_PER_TASK = 1_000_000
TILE_KEY = ["group", "block", "other_block"]

# Takes a batch and returns two functions of row indices: one builds the boolean matrix of candidate pairs for a slice,
# and the other verifies which of several candidate rows match a given row.
MatcherFactory = Callable[
    [pa.RecordBatch],
    tuple[Callable[[slice], np.ndarray], Callable[[int, np.ndarray], np.ndarray]],
]


def with_group_sizes(
    members: DataFrame, block_weight: int, weight: str = "1"
) -> DataFrame:
    """Add the ``size`` and required ``n_blocks`` of each member's ``group``, dropping singleton groups."""
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr(f"least(count(*), ceil(sum({weight}) / {block_weight})) AS n_blocks"),
    )
    return splittable_join(members, stage(sizes.filter("size > 1")), ["group"])


def connect_within_groups(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``parent``.

    Edges are matches within a group. Nodes that would be their own parent are omitted. ``members`` is the output of
    :func:`with_group_sizes`, including any extra columns the matcher needs, and is read twice.
    """
    blocked = members.selectExpr(
        "*",
        "node AS label",
        "pmod(xxhash64(node, group), n_blocks) AS home",
        f"pmod(xxhash64(group, node), size) < {NUM_PIVOTS} AS pivot",
    ).selectExpr(
        "*", "explode(IF(pivot, sequence(0, n_blocks - 1), array(home))) AS block"
    )
    labels = stage(
        _label_tiles(blocked.selectExpr("*", "block AS other_block"), matcher_factory)
    )
    edges = labels.select("node", "label")
    multi_block_labels = labels.filter("n_blocks > 1 AND block = home").select(
        "group", "node", "label"
    )
    if not multi_block_labels.isEmpty():
        edges = edges.union(
            stage(
                _label_tiles(
                    _build_pending_tiles(members, multi_block_labels), matcher_factory
                ).select("node", "label")
            )
        )
    edges = edges.filter("node != label")
    return stage(
        connected_components(edges.coalesce(1 + edges.count() // EDGES_PER_TASK))
    )


def _build_pending_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other group member."""
    component_sizes = labels.groupBy("group", "label").count()
    largest = component_sizes.groupBy("group").agg(
        F.expr("max(struct(count, label)) AS core"), F.expr("count(*) AS n_parts")
    )
    unresolved = splittable_join(labels, largest.filter("n_parts > 1"), ["group"])
    return (
        members.join(unresolved, ["group", "node"])
        .selectExpr("*", "ceil(n_blocks * (size - core.count) / size) AS n_loose")
        .selectExpr(
            "*",
            "ceil(n_blocks * core.count / size) AS n_core",
            "label = core.label AS in_core",
        )
        .selectExpr(
            "*",
            "IF(in_core, n_loose + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_loose)) AS home",
        )
        .selectExpr(
            "*", "explode(sequence(0, n_loose + IF(in_core, 0, n_core) - 1)) AS partner"
        )
        .selectExpr(
            *members.columns,
            "label",
            "home",
            "in_core AS pivot",
            "least(home, partner) AS block",
            "greatest(home, partner) AS other_block",
        )
    )


def _label_tiles(df: DataFrame, matcher_factory: MatcherFactory) -> DataFrame:
    """Label each row with the first node of its connected component within the tile. Pivots sort first."""
    passthrough_cols = ["group", "node", "n_blocks", "home", "block"]

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield batch.select(passthrough_cols).append_column(
                "label",
                batch["node"].take(_find_tile_components(batch, matcher_factory)),
            )

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(n_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, F.desc("pivot"), "node"
    )
    labelled_df = sorted_df.mapInArrow(
        label_partition,
        ", ".join(f"{name} long" for name in [*passthrough_cols, "label"]),
    )
    return labelled_df.filter("node != label OR n_blocks > 1")


def _tile_start_offsets(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEY])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = _tile_start_offsets(rows)
        split_points = starts[
            np.diff(starts * rows.nbytes // (len(rows) * CHUNK_BYTES), prepend=-1) > 0
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(split_points))
        remainder = rows[split_points[-1] :]
    if remainder is not None:
        yield remainder


def _find_tile_components(
    batch: pa.RecordBatch, matcher_factory: MatcherFactory
) -> np.ndarray:
    """Return, for each row, the index of the first row of its connected component within the tile."""
    find_candidates, verify = matcher_factory(batch)
    labels, home_blocks, blocks, other_blocks = (
        batch[name].to_numpy() for name in ("label", "home", *TILE_KEY[1:])
    )
    roots = np.empty(len(batch), np.int64)
    for start, end in pairwise([*_tile_start_offsets(batch).tolist(), len(batch)]):
        tile = slice(start, end)
        tile_roots = (labels[tile, None] == labels[tile]).argmax(axis=1)
        candidate_pairs = find_candidates(tile)
        if blocks[start] != other_blocks[start]:
            candidate_pairs &= home_blocks[tile, None] != home_blocks[tile]
        for row in range(end - start - 1):
            candidates = row + np.flatnonzero(
                candidate_pairs[row, row:] & (tile_roots[row:] != tile_roots[row])
            )
            if len(candidates):
                merged = np.zeros(len(tile_roots), bool)
                merged[tile_roots[row]] = merged[
                    tile_roots[candidates[verify(start + row, start + candidates)]]
                ] = True
                tile_roots[merged[tile_roots]] = merged.argmax()
        roots[tile] = start + tile_roots
    return roots
