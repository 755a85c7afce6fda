"""Code list lookups and validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.sql import literal_list
from zonepress.model.capture import CANTONAL_TYPE, LAYERS

# Validation inlines the codes as SQL literals. They are part of the model, not data, and there are only a few dozen.
MAX_CODES = 100_000


def distinct_codes(codes: DataFrame) -> DataFrame:
    """Return one row per ``code_list`` and ``code_value``, with a ``retired`` flag and its first ``dispname``."""
    return codes.groupBy("code_list", F.expr("ilicode AS code_value")).agg(
        F.expr("bool_and(inactive) AS retired"),
        F.expr("min_by(dispname, itfcode) AS dispname"),
    )


def collect_code_lists(codes: DataFrame) -> dict[str, list[str]]:
    """Collect the sorted codes of each list to the driver, including retired codes."""
    rows = codes.select("code_list", "ilicode").take(MAX_CODES + 1)
    if len(rows) > MAX_CODES:
        raise ValueError(f"the code lists have more than {MAX_CODES} entries")
    code_lists = {}
    for name, code in sorted(set(rows)):
        code_lists.setdefault(name, []).append(code)
    return code_lists


def is_known_code(
    code_lists: Mapping[str, list[str]], column: str, value: str, layer: str
) -> str:
    """Build a SQL predicate that checks whether a non-null value is in its column's code list."""

    def is_in_list(name: str) -> str:
        return (
            f"{value} IN ({literal_list(code_lists[name])})"
            if name in code_lists
            else "false"
        )

    if column != CANTONAL_TYPE:
        return is_in_list(column)
    when_clauses = " ".join(f"WHEN '{name}' THEN {is_in_list(name)}" for name in LAYERS)
    return f"CASE {layer} {when_clauses} ELSE false END"
