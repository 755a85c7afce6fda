"""Classes for declaring table schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# DataFrames keyed by table name.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        type: the Spark SQL type. ``binary`` is a geometry in 2-D little-endian WKB.
        width: the maximum string length in characters.
        coded: whether values should come from a code list.
        target: for a foreign key, the table whose ``t_id`` it references.
        layers: the layers that use the column, or ``None`` for all layers.
        origin: for a published column, its source column in the capture model.
    """

    name: str
    type: str = "string"
    width: int | None = None
    coded: bool = False
    target: str | None = None
    layers: tuple[str, ...] | None = None
    origin: str | None = None

    def used_by(self, *layers: str) -> bool:
        return self.layers is None or any(layer in self.layers for layer in layers)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, fields, upsert key and the column that identifies the municipality."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("t_id",)
    dataset_column: str = "t_datasetname"

    @classmethod
    def of(cls, name: str, key: tuple[str, ...], **types: str) -> Table:
        """Create a table definition from column names and types alone."""
        return cls(
            name, tuple(Field(column, type_) for column, type_ in types.items()), key
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def layered(self) -> bool:
        return "layer" in self.columns

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.target]

    @property
    def attributes(self) -> list[Field]:
        """The descriptive fields, excluding ``t_*`` key columns, ``layer`` and foreign keys."""
        return [
            f
            for f in self.fields
            if not (f.name.startswith("t_") or f.name == "layer" or f.target)
        ]


def distinct_fields(tables: Iterable[Table]) -> list[Field]:
    """Return the fields of the given tables, deduplicated by name."""
    return list(
        {field.name: field for table in tables for field in table.fields}.values()
    )
