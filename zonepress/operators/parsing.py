"""Parse transfer file XML with an explicit schema derived from the capture model."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.datasets import DATASET_NAME_EXPR
from zonepress.functions.sql import literal, literal_map
from zonepress.model.capture import CAPTURE_TABLES
from zonepress.model.tables import Table
from zonepress.operators.columns import with_column_once
from zonepress.operators.joins import splittable_join
from zonepress.session import ensure_parallelism, stage

# Spark's XML parser accepts any root element and ignores everything after it. These patterns add the missing checks:
# the root must be TRANSFER, surrounded only by comments and processing instructions. The slow pattern that scans the
# full text runs only if there is content after what looks like the root's closing tag.
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_EPILOG = rf"(?>\s++|{_COMMENT_OR_PI})*+\z"
_DOCUMENT_START = rf"(?s)\A\uFEFF?(?>\s++|{_COMMENT_OR_PI}|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)*+<TRANSFER(?=[\s/>])"
_CONTENT = (
    rf"(?>[^<]++|<(?![!?]|/TRANSFER[\s>])|{_COMMENT_OR_PI}|<!\[CDATA\[.*?\]\]>)*+"
)
_VALID_START = literal(rf"{_DOCUMENT_START}(?:(?![^<>]*/>)|[^<>]*/>{_EPILOG})")
_TRAILING_CONTENT = literal(rf"</TRANSFER\s*>(?!(?s){_EPILOG})")
_VALID_END = literal(rf"{_DOCUMENT_START}{_CONTENT}</TRANSFER\s*>{_EPILOG}")
_IS_TRANSFER = f"xml_text RLIKE {_VALID_START} AND (xml_text NOT RLIKE {_TRAILING_CONTENT} OR xml_text RLIKE {_VALID_END})"

# The parser also accepts one character that is illegal in XML, and matches element names case-insensitively. To enforce
# case sensitivity, a name with the wrong case is doubled so that the parser treats it as unknown.
_HAS_LEGAL_CHARACTERS = r"NOT contains(xml_text, '\uFFFE')"
_CONTAINER_TAGS = "BASKET|DATASECTION|HEADERSECTION"
_CORRECT_CASE_TAG = rf"(?:[CA][12]|COORD|(?!{_CONTAINER_TAGS.lower()})[a-z_]++|ARC|POLYLINE|BOUNDARY|SURFACE|TRANSFER|{_CONTAINER_TAGS})[\s/>]"
_WRONG_CASE_TAG = literal(
    rf"(?s)<(?:(!\[CDATA\[.*?\]\]>)|(/?+)(?!{_CORRECT_CASE_TAG})(\w++)(?=[\s/>]))"
)

# The same applies to attribute names. Their pattern scans every tag, so it runs only if "=" follows an unexpected name.
_PARSED_ATTRIBUTES = "REF|TID|LAYER|TOPIC|MODEL"
_UNEXPECTED_ATTRIBUTE = literal(
    r"=(?<! REF=)(?<! TID=)(?<! LAYER=)(?<! (?:TOPIC|MODEL|BID|version|encoding)=)"
)
_WRONG_CASE_ATTRIBUTE_NAME = (
    rf"(?!(?:{_PARSED_ATTRIBUTES})[\s=])(?i:{_PARSED_ATTRIBUTES})(?=[\s=])"
)
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_TAG_PREFIX = rf"""(?:<[^\s<>!?/]++|\G(?<=["']))(?:\s++(?!{_WRONG_CASE_ATTRIBUTE_NAME})[^\s=<>/]++{_ATTRIBUTE_VALUE})*+\s++"""
_WRONG_CASE_ATTRIBUTE = literal(
    rf"(?s)(<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI})|({_TAG_PREFIX})({_WRONG_CASE_ATTRIBUTE_NAME})({_ATTRIBUTE_VALUE})"
)
_CASE_SENSITIVE_ATTRIBUTES = f"""IF(
    xml_text RLIKE {_UNEXPECTED_ATTRIBUTE}, regexp_replace(xml_text, {_WRONG_CASE_ATTRIBUTE}, '$1$2$3$3$4'), xml_text
)"""
_CASE_SENSITIVE_XML = (
    f"regexp_replace({_CASE_SENSITIVE_ATTRIBUTES}, {_WRONG_CASE_TAG}, '<$1$2$3$3')"
)

# Ids are compared exactly, so the parser must not trim attributes. Element text is trimmed where it is used.
_XML_OPTIONS = {"nullValue": "", "ignoreSurroundingSpaces": "false"}


def prepare_for_parsing(
    files: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Distribute the files across all cores with :func:`zonepress.session.ensure_parallelism` and add ``t_datasetname``."""
    return ensure_parallelism(files, reference_df).selectExpr("*", DATASET_NAME_EXPR)


def filter_new_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the files whose ``file_id`` is not in ``processed``. Staging the ids avoids an XML shuffle if few are new."""
    new_ids = stage(
        files.select("file_id").distinct().join(processed, "file_id", "left_anti")
    )
    return splittable_join(files, new_ids, ["file_id"], "left_semi")


def parse(
    files: DataFrame,
    tables: Collection[Table] = CAPTURE_TABLES.values(),
    with_geometry: bool = False,
    only_if: str = "true",
) -> DataFrame:
    """Parse the XML and add ``readable``, ``model`` and ``baskets`` (accessed via :mod:`zonepress.functions.delivered`).

    Each basket has a ``_TOPIC`` and one array of objects per table. Geometries remain XML fragments and are skipped
    unless ``with_geometry`` is set. If all tables are requested, ``strays`` lists the objects that match no table.
    Files that are malformed or do not satisfy ``only_if`` are marked unreadable and have no baskets.
    """
    basket_fields = ", ".join(
        f"{table.name}: array<{_object_schema(table, with_geometry)}>"
        for table in tables
    )
    unknown_exprs = []
    if len(tables) == len(CAPTURE_TABLES):
        basket_fields += ", xs_any: array<string>"
        has_unknown = (
            "exists(transfer.DATASECTION.BASKET.xs_any, others -> size(others) > 0)"
        )
        unknown_exprs = [
            f"IF({has_unknown}, {_unknown_objects_sql()}, array()) AS strays"
        ]
    schema = f"""
        HEADERSECTION struct<_MODEL: string>,
        DATASECTION struct<BASKET: array<struct<_TOPIC: string, {basket_fields}>>>,
        _corrupt_record string
    """
    xml_expr = f"IF({only_if} AND {_IS_TRANSFER} AND {_HAS_LEGAL_CHARACTERS}, {_CASE_SENSITIVE_XML}, NULL)"
    transfer = F.from_xml(F.expr(xml_expr), schema, _XML_OPTIONS)
    is_readable = "transfer IS NOT NULL AND transfer._corrupt_record IS NULL"
    return with_column_once(files, "transfer", transfer).selectExpr(
        *files.columns,
        f"{is_readable} AS readable",
        "transfer.HEADERSECTION._MODEL AS model",
        f"IF({is_readable}, coalesce(transfer.DATASECTION.BASKET, array()), NULL) AS baskets",
        *unknown_exprs,
    )


def _unknown_objects_sql() -> str:
    """Build SQL for the ``_ELEMENT`` and ``_TID`` of unknown objects. This re-parses the file, but is rarely needed."""
    unknown_tag = rf"(?!(?:TRANSFER|{_CONTAINER_TAGS}|{'|'.join(CAPTURE_TABLES)})[\s/>])([^\s/>!?]++)"
    start_tags_renamed = f"regexp_replace({_CASE_SENSITIVE_ATTRIBUTES}, {literal(f'<{unknown_tag}')}, '<stray ELEMENT=\"$1\"')"
    renamed_xml = f"regexp_replace({start_tags_renamed}, {literal(f'</{unknown_tag}')}, '</stray')"
    schema = "DATASECTION struct<BASKET: array<struct<stray: array<struct<_ELEMENT: string, _TID: string>>>>>"
    return f"flatten(array_compact(from_xml({renamed_xml}, '{schema}', {literal_map(_XML_OPTIONS)}).DATASECTION.BASKET.stray))"


def _object_schema(table: Table, with_geometry: bool) -> str:
    child_fields = [
        f"{field.name}: string"
        for field in table.attributes
        if with_geometry or field.type != "binary"
    ]
    child_fields += [
        f"{field.name}: struct<_REF: string>" for field in table.references
    ]
    return f"struct<_TID: string, _LAYER: string, {', '.join(child_fields)}>"
