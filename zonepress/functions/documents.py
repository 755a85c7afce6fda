"""SQL expressions that render documents as URLs and JSON objects."""

from __future__ import annotations

from pyspark.sql import SparkSession

from zonepress.functions.sql import let, literal
from zonepress.model.capture import WEB_PATH_COLUMNS
from zonepress.model.tables import Table

LINK_PREFIX_CONF_KEY = "spark.zonepress.linkPrefix"
DEFAULT_LINK_PREFIX = "https://plans.example/pdf/"


def get_link_prefix() -> str:
    """Return the plan register's base URL as a SQL literal. Captured web paths are relative to it."""
    return literal(
        SparkSession.active().conf.get(LINK_PREFIX_CONF_KEY, DEFAULT_LINK_PREFIX)
    )


def absolute_link(path: str) -> str:
    """Prepend the register's base URL to the path; null if the path is null."""
    return f"concat({get_link_prefix()}, {path})"


def published_value(column: str) -> str:
    """Return the published form of a capture column: web paths become absolute URLs, other columns are unchanged."""
    return absolute_link(column) if column in WEB_PATH_COLUMNS.values() else column


def json_object(*members: str) -> str:
    """Serialize members as compact JSON, keeping nulls. Hexadecimal escapes are lowercased to match database output."""
    escape_pattern = r"r'(?<!\\)((?:\\\\)*\\u00[01])' || digit"
    lowercase_expr = f"aggregate(split('ABCDEF', ''), text, (t, digit) -> regexp_replace(t, {escape_pattern}, '$1' || lower(digit)))"
    json_expr = (
        f"to_json(struct({', '.join(members)}), map('ignoreNullFields', 'false'))"
    )
    return let(
        "text", json_expr, rf"IF(contains(text, r'\u00'), {lowercase_expr}, text)"
    )


def document_as_json(table: Table, prefix: str = "") -> str:
    """Serialize a legal or plan document as JSON: all columns in table order, followed by its absolute link.

    ``prefix`` is prepended to the source column names, but not to the JSON keys.
    """
    path_column = WEB_PATH_COLUMNS[table.name]
    members = (f"{prefix}{column} AS {column}" for column in table.columns)
    return json_object(
        *members, f"{absolute_link(prefix + path_column)} AS {path_column}_absolut"
    )
