"""Lookup tables referenced by features, each with its join key aliased to the name of the foreign key column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from zonepress.functions.documents import published_value
from zonepress.functions.sql import literal_list
from zonepress.model.capture import LAYERS, PLAN_FEATURE, ZONING_LAYERS
from zonepress.model.tables import Field, Tables
from zonepress.operators.joins import splittable_join

IS_ZONING = f"layer IN ({literal_list(ZONING_LAYERS)})"


def filter_by_layers(df: DataFrame, layers: Sequence[str]) -> DataFrame:
    return df.filter(f"layer IN ({literal_list(layers)})")


def direct_reference_columns(layers: Sequence[str]) -> list[str]:
    """Return the foreign key columns through which features of these layers can reference a document directly."""
    return [
        name
        for name in ("plandokument", "dokument")
        if PLAN_FEATURE[name].used_by(*layers)
    ]


def publication_projections(fields: Iterable[Field]) -> list[str]:
    """Build the SQL projections that map capture columns to the given publication columns."""
    return [f"{published_value(field.origin)} AS {field.name}" for field in fields]


def select_types(
    tables: Tables, *columns: str, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Select plan types keyed by ``typ`` and ``layer``, so that cross-layer references do not match."""
    return filter_by_layers(tables["plan_type"], layers).selectExpr(
        "t_id AS typ", "layer", *columns
    )


def select_documents(tables: Tables, *columns: str) -> DataFrame:
    """Select legal documents keyed by ``dokument``."""
    return tables["legal_document"].selectExpr("t_id AS dokument", *columns)


def select_titled_documents(tables: Tables, *columns: str) -> DataFrame:
    """Select legal documents with a title. Direct feature references require one; references via a type do not."""
    return (
        tables["legal_document"]
        .filter("titel IS NOT NULL")
        .selectExpr("t_id AS dokument", *columns)
    )


def select_plan_documents(tables: Tables, *columns: str) -> DataFrame:
    """Select plan documents keyed by ``plandokument``."""
    return tables["plan_document"].selectExpr("t_id AS plandokument", *columns)


def links(tables: Tables, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return the raw type-to-document links, which may contain duplicates and dangling references on either side."""
    return filter_by_layers(tables["type_document"], layers).select(
        "typ", "layer", "dokument"
    )


def select_links_with_type(tables: Tables, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Select links whose type exists, so the orphaned links of a deleted type, however many, are never aggregated."""
    return splittable_join(
        links(tables, layers),
        select_types(tables, layers=layers),
        ["typ", "layer"],
        "left_semi",
    )


def select_linked_documents(
    tables: Tables, *columns: str, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Select links whose type and document both exist, with the given document columns. May contain duplicates."""
    return splittable_join(
        select_links_with_type(tables, layers),
        select_documents(tables, *columns),
        ["dokument"],
    )
