"""Order-dependent operations on groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.sql import literal_list
from zonepress.session import checkpoint

# Runs are first detected within blocks of this many consecutive numbers.
BLOCK_SIZE = 4096


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number. The ``order_by`` columns must define an order without ties.

    A window function would sort each group in a single task. This range-partitions the rows instead, numbers them
    within each partition, and collects only one count per partition to the driver.
    """
    local_index = f"monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS {output_col}"
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS task_no", local_index
        )
    )
    row_counts = dict(sorted_df.groupBy("task_no").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{output_col} + array({literal_list(offsets)})[task_no]")
    ).drop("task_no")


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], number_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the maximal runs of consecutive numbers per key (gaps and islands), as ``first`` and ``last``.

    Runs are detected per block, and only those that touch a block boundary are regrouped for merging.
    However long a key's history is, a task processes only one block of it, or two rows per block.
    """
    key_list = ", ".join(keys)
    row_number = (
        f"row_number() OVER (PARTITION BY {key_list}, block ORDER BY {number_col})"
    )
    block_runs = (
        df.selectExpr(*keys, number_col, f"{number_col} div {block_size} AS block")
        .selectExpr("*", f"{number_col} - {row_number} AS run")
        .groupBy(*keys, "block", "run")
        .agg(F.min(number_col).alias("first"), F.max(number_col).alias("last"))
    )
    at_boundary = (
        f"first = block * {block_size} OR last + 1 = (block + 1) * {block_size}"
    )
    running_count = f"sum(last - first + 1) OVER (PARTITION BY {key_list}, alone_at ORDER BY first ROWS UNBOUNDED PRECEDING)"
    return (
        block_runs.selectExpr(
            *keys, "first", "last", f"IF({at_boundary}, NULL, first) AS alone_at"
        )
        .selectExpr("*", f"last - {running_count} AS run")
        .groupBy(*keys, "alone_at", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("alone_at", "run")
    )
