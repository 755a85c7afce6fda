"""Spatial join on intersecting bounding boxes, implemented as an equi-join on grid cells.

The cells split even the largest municipality into many small groups. The grid is hierarchical, and each geometry is
assigned to the finest level whose cells are wider than it is: no box covers more than four cells, and clusters of
tiny boxes do not skew a single cell. Two geometries are joined on the level of the larger one. Each pair is produced
exactly once, without a ``distinct``. Only boxes are exploded to cells; the WKB is joined to the pairs afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from zonepress.operators.columns import with_column_once
from zonepress.operators.joins import fits_broadcast, size_aware_join, splittable_join
from zonepress.session import checkpoint_measuring

# Cell width on level 0 in metres, slightly larger than a typical zone.
CELL_SIZE = 200.0

# Ratio between the cell widths of consecutive levels.
LEVEL_FACTOR = 4

# Points are treated as boxes of this size, in metres.
SMALLEST_EXTENT = 0.001


class GridIndex(NamedTuple):
    """Rows with a bounding ``box``, a grid ``level`` and a ``box_id``, plus the levels in use and size estimates."""

    rows: DataFrame
    levels: list[int]
    box_bytes: int
    wkb_bytes: int

    @property
    def wkb_columns(self) -> list[str]:
        return [name for name, dtype in self.rows.dtypes if dtype == "binary"]


class _JoinLevel(NamedTuple):
    """A grid level to join on, with the SQL predicates that select each side's rows for it."""

    level: int
    left: str
    right: str


def build_grid_index(df: DataFrame, box: Column | str) -> GridIndex:
    """Index one side of a spatial join. ``box`` is a struct of min_x, min_y, max_x and max_y, or null."""
    extent = (
        f"(greatest(box.max_x - box.min_x, box.max_y - box.min_y) + {SMALLEST_EXTENT})"
    )
    level = f"int(ceil(log({LEVEL_FACTOR}, {extent} / {CELL_SIZE}))) AS level"
    wkb_bytes = (
        " + ".join(
            f"octet_length({name})" for name, dtype in df.dtypes if dtype == "binary"
        )
        or "0"
    )
    df, metrics = checkpoint_measuring(
        with_column_once(df, "box", box).selectExpr(
            "*", level, "monotonically_increasing_id() AS box_id"
        ),
        levels="collect_set(level)",
        box_bytes=f"count(box) * {80 + 16 * len(df.columns)}",
        wkb_bytes=f"coalesce(sum({wkb_bytes}), 0) + 32 * count(*)",
    )
    return GridIndex(
        df, sorted(metrics["levels"]) or [0], metrics["box_bytes"], metrics["wkb_bytes"]
    )


def join_on_boxes(
    left: GridIndex, right: GridIndex, on: Sequence[str], only: str = "true"
) -> DataFrame:
    """Join rows that match on the keys ``on``, whose boxes touch or overlap, and that satisfy the predicate ``only``.

    Non-key columns are prefixed with ``a_`` (left) or ``b_`` (right). ``only`` cannot reference WKB columns.
    """
    return with_wkb(
        with_wkb(find_candidate_pairs(left, right, on).filter(only), left, "a_"),
        right,
        "b_",
    )


def find_candidate_pairs(
    left: GridIndex, right: GridIndex, on: Sequence[str]
) -> DataFrame:
    """Like :func:`join_on_boxes`, but return each side's ``box_id`` instead of its geometries."""
    join_levels = [
        _JoinLevel(n, f"level = {n}", f"level <= {n}")
        for n in left.levels
        if min(right.levels) <= n
    ]
    join_levels += [
        _JoinLevel(n, f"level < {n}", f"level = {n}")
        for n in right.levels
        if min(left.levels) < n
    ]
    cell_keys = ["meeting", "cell_size", "cell_x", "cell_y"]
    candidates = size_aware_join(
        _explode_to_cells(
            left,
            [(join_level.level, join_level.left) for join_level in join_levels],
            on,
            "a_",
        ),
        4 * left.box_bytes * len(join_levels),
        _explode_to_cells(
            right,
            [(join_level.level, join_level.right) for join_level in join_levels],
            on,
            "b_",
        ),
        4 * right.box_bytes * len(join_levels),
        [*on, *cell_keys],
    )
    # To avoid duplicates, keep a pair only in the cell containing the south-west corner of the boxes' intersection.
    axis_conditions = (
        f"a_box.min_{axis} <= b_box.max_{axis} AND b_box.min_{axis} <= a_box.max_{axis}"
        f" AND cell_{axis} = floor(greatest(a_box.min_{axis}, b_box.min_{axis}) / cell_size)"
        for axis in "xy"
    )
    return candidates.filter(" AND ".join(axis_conditions)).drop(*cell_keys)


def with_wkb(pairs: DataFrame, index: GridIndex, prefix: str) -> DataFrame:
    """Replace the ``box_id`` of one side of the pairs with that side's WKB columns."""
    if index.wkb_columns:
        geometries = index.rows.selectExpr(
            *(f"{name} AS {prefix}{name}" for name in ("box_id", *index.wkb_columns))
        )
        geometries = geometries.hint(
            "broadcast"
            if fits_broadcast(pairs.sparkSession, index.wkb_bytes)
            else "merge"
        )
        pairs = splittable_join(pairs, geometries, [f"{prefix}box_id"])
    return pairs.drop(f"{prefix}box_id")


def _explode_to_cells(
    index: GridIndex,
    level_filters: list[tuple[int, str]],
    on: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Return one row per box, join level whose predicate it satisfies, and cell it touches on that level."""
    stack_args = ", ".join(
        f"{i}, {CELL_SIZE * LEVEL_FACTOR**level}D, {predicate}"
        for i, (level, predicate) in enumerate(level_filters)
    )
    df = index.rows.selectExpr(
        "*", f"stack({len(level_filters)}, {stack_args}) AS (meeting, cell_size, sent)"
    ).filter("sent")
    for axis in "xy":
        cells = f"sequence(floor(box.min_{axis} / cell_size), floor(box.max_{axis} / cell_size))"
        df = df.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    excluded_columns = {*on, "level", *index.wkb_columns}
    prefixed_columns = (
        f"{name} AS {prefix}{name}"
        for name in index.rows.columns
        if name not in excluded_columns
    )
    return df.selectExpr(
        *on, "meeting", "cell_size", "cell_x", "cell_y", *prefixed_columns
    )
