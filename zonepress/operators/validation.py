"""Validation of delivered files before they are loaded.

A file is self-contained: its ids and references are local to it. It is therefore validated in the task that parses
it, with no shuffle, and the same expressions work for both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from zonepress.functions.datasets import NAME_VERDICT_EXPR
from zonepress.functions.delivered import (
    child_text,
    objects,
    trimmed_text,
    try_cast_text,
)
from zonepress.functions.sql import literal, array_duplicates
from zonepress.model.capture import CAPTURE_TABLES, MODEL_NAME, REFERENCE_TARGETS
from zonepress.model.tables import Table
from zonepress.operators.codes import collect_code_lists, is_known_code
from zonepress.operators.columns import with_column_once
from zonepress.operators.parsing import parse

# Object-level faults: a missing or duplicate id, an unresolved reference, a code that is not in its code list,
# a value that cannot be cast to its type, or a string that is too long.
FAULT_TYPES = ("tid", "reference", "code", "value", "width")

# SQL for the number of objects in a parsed file.
N_OBJECTS = " + ".join(
    f"array_size({array_sql})"
    for array_sql in (*map(objects, CAPTURE_TABLES.values()), "strays")
)

# Objects whose element name matches no table are also reported, but that alone does not reject the file.
_UNKNOWN_OBJECT_FINDINGS = """transform(strays, (o, i) -> struct(
    i AS position, o._ELEMENT AS table_name, o._TID AS tid, string(NULL) AS column_name, '{}' AS fault, o._TID AS value
))"""


def validate(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``model_ok``, ``valid`` and ``findings``, an array with one struct per fault, to each parsed file."""
    code_lists = collect_code_lists(codes)
    findings = " || ".join(
        failed_checks_sql(table, _build_checks(table, code_lists))
        for table in CAPTURE_TABLES.values()
    )
    findings += f" || filter({_UNKNOWN_OBJECT_FINDINGS.format('tid')}, o -> o.tid IS NULL OR array_contains(shared, o.tid))"
    prepared = parsed.selectExpr(
        "*",
        f"{_duplicate_ids_sql()} AS shared",
        f"{_unresolved_references_sql()} AS unresolved",
    )
    return with_column_once(prepared, "faults", findings).selectExpr(
        *parsed.columns,
        f"faults || {_UNKNOWN_OBJECT_FINDINGS.format('unknown_class')} AS findings",
        f"IF(readable, model <=> {literal(MODEL_NAME)}, NULL) AS model_ok",
        f"readable AND model <=> {literal(MODEL_NAME)} AND array_size(faults) = 0 AS valid",
    )


def with_outcome(files: DataFrame, codes: DataFrame) -> DataFrame:
    """Add each file's ``outcome`` (bad_name, invalid or accepted) and its rejection ``reason``.

    The name is checked first, and a file with a bad name is not parsed at all.
    """
    name_checked = files.selectExpr("*", f"{NAME_VERDICT_EXPR} AS name_verdict")
    return validate(
        parse(name_checked, only_if="name_verdict = 'ok'"), codes
    ).selectExpr(
        "*",
        "CASE WHEN name_verdict != 'ok' THEN 'bad_name' WHEN valid THEN 'accepted' ELSE 'invalid' END AS outcome",
        """CASE
            WHEN name_verdict != 'ok' THEN name_verdict
            WHEN NOT readable THEN 'unreadable'
            WHEN NOT model_ok THEN 'model'
            WHEN NOT valid THEN array_join(sort_array(array_distinct(findings.fault)), ',')
        END AS reason""",
    )


def accepted(
    files: DataFrame, codes: DataFrame, *columns: str, with_geometry: bool = False
) -> DataFrame:
    """Return one row per accepted file, with ``file_id``, ``t_datasetname``, ``sent_at`` and the given projections.

    Rows are deduplicated after the projection to avoid shuffling the XML.
    """
    valid_files = validate(
        parse(files.filter(f"{NAME_VERDICT_EXPR} = 'ok'"), with_geometry=with_geometry),
        codes,
    ).filter("valid")
    return valid_files.selectExpr(
        "file_id", "t_datasetname", "sent_at", *columns
    ).dropDuplicates(["file_id"])


def explode_findings(validated: DataFrame) -> DataFrame:
    """Return one row per finding of each validated file. The object columns are null for file-level findings."""
    file_findings = """array(struct(
        int(NULL) AS position, string(NULL) AS table_name, string(NULL) AS tid, string(NULL) AS column_name,
        IF(readable, 'model', 'unreadable') AS fault, IF(readable, model, NULL) AS value
    ))"""
    return validated.selectExpr(
        "file_id",
        "file_name",
        f"inline(IF(model_ok, array(), {file_findings}) || coalesce(findings, array()))",
    )


class Check(NamedTuple):
    """A validation rule for one column of an object ``o``, with SQL for the reported value and failure condition."""

    column: str | None
    fault: str
    value: str
    broken: str


def failed_checks_sql(table: Table, checks: Iterable[Check]) -> str:
    """Build SQL for the array of findings for one table of a file. ``position`` is the index within that table."""
    check_exprs = ", ".join(
        f"IF({c.broken}, array({literal(c.column)}, '{c.fault}', {c.value}), NULL)"
        for c in checks
    )
    return f"""flatten(transform({objects(table)}, (o, i) -> transform(
        filter(array({check_exprs}), failed -> failed IS NOT NULL),
        failed -> struct(
            i AS position, '{table.name}' AS table_name, o._TID AS tid,
            failed[0] AS column_name, failed[1] AS fault, failed[2] AS value
        )
    )))"""


def _duplicate_ids_sql() -> str:
    """Build SQL for the object ids that occur more than once in a file."""
    return array_duplicates(
        " || ".join(
            f"{array_sql}._TID"
            for array_sql in (*map(objects, CAPTURE_TABLES.values()), "strays")
        )
    )


def _unresolved_references_sql() -> str:
    """Build SQL for the referenced keys missing from a file. The set difference is hash-based and usually empty."""
    tables = CAPTURE_TABLES.values()
    referenced_keys = " || ".join(
        f"transform({objects(table)}, o -> {_address(field.target, child_text(field))})"
        for table in tables
        for field in table.references
    )
    existing_keys = " || ".join(
        f"transform({objects(table)}, o -> {_address(table.name, 'o._TID')})"
        for table in tables
        if table.name in REFERENCE_TARGETS.values()
    )
    return f"array_except({referenced_keys}, {existing_keys} || array(NULL))"


def _build_checks(table: Table, code_lists: Mapping[str, list[str]]) -> Iterator[Check]:
    yield Check(
        None, "tid", "o._TID", "o._TID IS NULL OR array_contains(shared, o._TID)"
    )
    for field in (*table.references, *table.attributes):
        text = child_text(field) if field.target else trimmed_text(field)
        if field.target:
            is_unresolved = f"size(unresolved) > 0 AND array_contains(unresolved, {_address(field.target, text)})"
            yield Check(field.name, "reference", text, is_unresolved)
        elif field.type not in ("string", "binary"):
            yield Check(
                field.name,
                "value",
                text,
                f"{text} != '' AND {try_cast_text(text, field.type)} IS NULL",
            )
        if field.coded:
            is_known = is_known_code(code_lists, field.name, text, "o._LAYER")
            yield Check(field.name, "code", text, f"{text} != '' AND NOT ({is_known})")
        if field.width:
            yield Check(field.name, "width", text, f"length({text}) > {field.width}")


def _address(table_name: str, tid: str) -> str:
    """Build SQL for the composite key that matches a reference to its target: table, layer (if any) and id."""
    layer = "o._LAYER" if CAPTURE_TABLES[table_name].layered else "NULL"
    return f"IF({tid} IS NULL, NULL, concat_ws(' ', '{table_name}', {layer}, {tid}))"
