"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Add a column, given as a Column or SQL expression, that is evaluated exactly once per row.

    After a plain ``withColumn``, the optimizer inlines the expression into every filter that references the column,
    which would parse a file or intersect two polygons several times. Wrapping it in a generator prevents this.
    """
    return df.select(
        "*",
        F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr)).alias(name),
    )
