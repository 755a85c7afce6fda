"""Conform DataFrames to a target table schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepress.model.tables import Field


def conform_to_schema(
    df: DataFrame,
    fields: Iterable[Field],
    keep: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns by name to match the target schema, filling missing columns with null.

    Columns in ``keep`` are appended after the target columns, and those in ``ignore`` are dropped. Any other column
    that is not in the target schema raises a ``ValueError``.
    """
    target_types = {field.name: field.type for field in fields}
    input_columns = set(df.columns)
    if unknown_columns := input_columns - {*target_types, *keep, *ignore}:
        raise ValueError(
            f"the target has no column {', '.join(sorted(unknown_columns))}"
        )
    cast_exprs = (
        f"CAST({name if name in input_columns else 'NULL'} AS {type_}) AS {name}"
        for name, type_ in target_types.items()
    )
    return df.selectExpr(*cast_exprs, *keep)


def too_long_columns(fields: Iterable[Field]) -> Column:
    """Return the sorted, comma-separated names of columns that exceed their declared width, or null if none do."""
    max_widths = sorted((field.name, field.width) for field in fields if field.width)
    width_checks = ", ".join(
        f"IF(length({name}) > {width}, '{name}', NULL)" for name, width in max_widths
    )
    return F.expr(f"nullif(concat_ws(',', {width_checks}), '')")


def enforce_widths(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a lazy assertion that fails on the first string exceeding its column width, as a database insert would."""
    violations = too_long_columns(field for field in fields if field.name in df.columns)
    message = F.format_string("row %d is too long in %s", "t_id", violations)
    return df.filter(F.assert_true(violations.isNull(), message).isNull())
