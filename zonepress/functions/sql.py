"""Spark SQL helpers for building expressions that are generated from the model."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping


def literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return "NULL" if value is None else str(value)


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal_list(values: Iterable[str | int | None]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def null_safe_in(column: str, values: Collection[str | int | None]) -> str:
    """Build a null-safe ``IN`` predicate. ``values`` may include null, and the result is never null."""
    return f"coalesce({column} IN ({literal_list(values or [None])}), {column} IS NULL AND {None in values})"


def literal_map(entries: Mapping[str | int, str | int]) -> str:
    return f"map({literal_list(item for entry in entries.items() for item in entry)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once rather than per element inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_duplicates(array: str) -> str:
    """Build an expression for the non-null values that occur more than once in an array."""
    adjacent_duplicates = (
        "filter(sorted, (value, i) -> i > 0 AND value = sorted[i - 1])"
    )
    return let(
        "sorted", f"sort_array({array})", f"array_distinct({adjacent_duplicates})"
    )
