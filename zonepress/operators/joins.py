"""Skew-resistant joins.

A side is broadcast only after its size has been checked against ``spark.sql.autoBroadcastJoinThreshold``, almost
always by Spark itself. Above that threshold, every join shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.session import stage

# Target partition size when coalescing a join side that is read from many small checkpoint files.
BYTES_PER_TASK = 64 * 2**20

# A hot key's cross product is split into square tiles. These set the minimum side length and maximum tiles per partition.
TILE_SIDE = 128
TILES_PER_PARTITION = 16


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_salt: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A join adjacent to an aggregation on the same key meets neither condition, leaving the
    hot key in one task. Adding a hash of the key to the join condition forces dedicated shuffles for the join. Spark
    measures skew in shuffled bytes, so a hot key with few bytes is not split.

    Left rows with a null key never match. If ``null_salt`` is given, they are salted with that column.
    """
    hash_expr = left_hash_expr = f"hash({', '.join(on)})"
    if null_salt:
        left_hash_expr = f"IF({' OR '.join(f'{key} IS NULL' for key in on)}, hash({null_salt}), {hash_expr})"
    return (
        left.selectExpr("*", f"{left_hash_expr} AS join_route")
        .join(
            right.selectExpr("*", f"{hash_expr} AS join_route"),
            [*on, "join_route"],
            how,
        )
        .drop("join_route")
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join two DataFrames, distributing each key across tasks by its *output* row count.

    A key that is frequent on both sides has a small input but a huge output, which AQE does not detect. Keys are
    therefore counted first, and each hot key's cross product is split into tiles that go to different tasks.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        left.selectExpr(*on, "true AS is_left")
        .union(right.selectExpr(*on, "false"))
        .dropna()
    )
    tile_side = f"greatest({TILE_SIDE}, sqrt(n_left * n_right / {TILES_PER_PARTITION * n_partitions}))"
    hot_keys = stage(
        keys.groupBy(*on)
        .agg(
            F.expr("double(count_if(is_left)) AS n_left"),
            F.expr("double(count_if(NOT is_left)) AS n_right"),
        )
        .filter(f"n_left * n_right > {TILE_SIDE**2}")
        .selectExpr(
            *on,
            f"ceil(n_left / {tile_side}) AS left_parts",
            f"ceil(n_right / {tile_side}) AS right_parts",
        )
    )
    if hot_keys.isEmpty():
        return splittable_join(left, right.hint("merge"), on)
    tile_keys = [*on, "left_part", "right_part"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = ", ".join(df.columns)
        tiled = splittable_join(df, hot_keys, on, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({columns}), coalesce({side}_parts, 1)) AS {side}_part",
            f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )
        return tiled.repartition(n_partitions, *tile_keys)

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left").hint("merge"), tile_keys)
        .drop(*tile_keys[-2:])
    )


def lookup(df: DataFrame, dimension: DataFrame, *on: str) -> DataFrame:
    """Left-join a dimension table. Rows with null or unmatched foreign keys get nulls."""
    return splittable_join(df, dimension, on, "left", null_salt="t_id")


def enrich_if_referenced(
    df: DataFrame,
    reference_columns: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``enrich`` to rows with at least one non-null reference column. Other rows get nulls in the new columns.

    When the references are mostly null, scanning the input twice is cheaper than shuffling every row through the joins.
    """
    if not reference_columns:
        return df
    has_reference = " OR ".join(f"{column} IS NOT NULL" for column in reference_columns)
    return enrich(df.filter(has_reference)).unionByName(
        df.filter(f"NOT ({has_reference})"), allowMissingColumns=True
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return (
        n_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def coalesce_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce to one partition if the measured size is so small that AQE would do so after every shuffle anyway.

    The downstream plan is otherwise unchanged, but Spark can skip its exchanges.
    """
    conf = df.sparkSession.conf
    prefix = "spark.sql.adaptive.coalescePartitions"
    to_bytes = getattr(
        df.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    is_small = n_bytes <= to_bytes(conf.get(f"{prefix}.minPartitionSize"))
    return (
        df.coalesce(1)
        if is_small and conf.get(f"{prefix}.enabled").lower() == "true"
        else df
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so that neither side is collected on the driver.

    Spark estimates a side's size from its files, but encoded ids and repeated strings can be 100x larger in memory.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast ``df`` if its measured size bound is within the threshold; otherwise disable broadcasting."""
    return (
        df.hint("broadcast")
        if fits_broadcast(df.sparkSession, n_bytes)
        else disable_broadcast(df)
    )


def size_aware_join(
    left: DataFrame,
    left_bytes: int,
    right: DataFrame,
    right_bytes: int,
    on: Sequence[str],
) -> DataFrame:
    """Inner equi-join using measured sizes to pick the strategy, since Spark's estimates for checkpoints are unreliable.

    Broadcast the right side if it is small enough, otherwise the left. If neither is, fall back to :func:`tiled_join`.
    """
    spark = left.sparkSession
    if fits_broadcast(spark, right_bytes):
        return splittable_join(left, right.hint("broadcast"), on)
    if fits_broadcast(spark, left_bytes):
        n_partitions = max(
            2 * spark.sparkContext.defaultParallelism,
            int(right_bytes // BYTES_PER_TASK),
        )
        return splittable_join(left.hint("broadcast"), right.coalesce(n_partitions), on)
    return tiled_join(left, right, on)


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)
