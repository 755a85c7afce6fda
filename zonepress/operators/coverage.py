"""Compute the area of each polygon covered by other polygons, per kind, without double-counting overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.kernels.coverage import GROUP_COLUMNS, covered_areas
from zonepress.operators.joins import splittable_join, tiled_join
from zonepress.operators.spatial_join import (
    build_grid_index,
    find_candidate_pairs,
    with_wkb,
)
from zonepress.session import run_concurrently, stage

# Above this many covers of one kind, a polygon is split across tasks into strips, limited by the average cover width.
COVERS_PER_STRIP = 256


def compute_covered_area(
    polygons: DataFrame, covers: DataFrame, group_col: str, min_area: float
) -> DataFrame:
    """Return each polygon's ``t_id``, ``area`` and ``covered`` area per ``kind`` of cover with the same ``group_col``.

    Duplicate geometries are measured only once. A null ``kind`` forms its own group, and kinds that cover no more
    than ``min_area`` are omitted.
    """
    spark = polygons.sparkSession
    bbox = geometry.box("geometrie")
    polygons = polygons.selectExpr(
        group_col, "t_id", "geometrie", "unhex(sha2(geometrie, 256)) AS digest"
    ).dropna()
    shapes = polygons.groupBy(group_col, "geometrie").agg(
        F.expr("min(t_id) AS shape_id")
    )
    covers = covers.select(group_col, "kind", "geometrie").distinct()
    shapes, covers = run_concurrently(
        spark,
        lambda: build_grid_index(shapes, bbox),
        lambda: build_grid_index(covers, bbox),
    )

    pairs = _split_into_strips(stage(find_candidate_pairs(shapes, covers, [group_col])))
    pairs = with_wkb(with_wkb(pairs, shapes, "a_"), covers, "b_")
    shape_coverage = stage(
        pairs.selectExpr(
            *GROUP_COLUMNS, "a_geometrie AS ground", "b_geometrie AS cover"
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *GROUP_COLUMNS
        )
        .sortWithinPartitions(*GROUP_COLUMNS)
        .mapInArrow(
            covered_areas, "shape_id bigint, kind string, area double, covered double"
        )
        .groupBy("shape_id", "kind")
        .agg(
            F.expr("max(area) AS area"),
            F.expr("least(sum(covered), max(area)) AS covered"),
        )
        .filter(f"covered > {min_area}")
    )
    shape_digests = shapes.rows.selectExpr(
        group_col, "unhex(sha2(geometrie, 256)) AS digest", "shape_id"
    )
    polygon_to_shape = stage(
        splittable_join(
            polygons.drop("geometrie"), shape_digests, [group_col, "digest"]
        ).drop("digest")
    )
    return tiled_join(polygon_to_shape, shape_coverage, ["shape_id"]).select(
        "t_id", group_col, "kind", "area", "covered"
    )


def _split_into_strips(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per polygon strip that the cover overlaps, bounded by ``west`` and ``east``."""
    group_keys = ["shape_id", "of_kind"]
    pairs = pairs.selectExpr(
        "*", "a_shape_id AS shape_id", "b_kind AS kind", "struct(b_kind) AS of_kind"
    )
    max_strips = "max(a_box.max_x - a_box.min_x) / greatest(avg(b_box.max_x - b_box.min_x), 0.001)"
    n_strips = F.expr(
        f"ceil(least(count(*) / {COVERS_PER_STRIP}, {max_strips})) AS n_strips"
    )
    pairs = splittable_join(
        pairs,
        pairs.groupBy(group_keys).agg(n_strips).filter("n_strips > 1"),
        group_keys,
        "left",
    )
    width_expr = "greatest(a_box.max_x - a_box.min_x, 0.001) / n_strips AS width"
    pairs = pairs.fillna({"n_strips": 1}).selectExpr("*", width_expr)
    first_strip, last_strip = (
        f"floor((b_box.{bound}_x - a_box.min_x) / width)" for bound in ("min", "max")
    )
    strip_range = f"sequence(least(greatest({first_strip}, 0), n_strips - 1), least({last_strip}, n_strips - 1))"
    return pairs.selectExpr("*", f"explode({strip_range}) AS strip").selectExpr(
        "*",
        "a_box.min_x + strip * width AS west",
        "IF(strip = n_strips - 1, a_box.max_x, a_box.min_x + (strip + 1) * width) AS east",
    )
