"""Map capture databases and exports with one table per layer to the ten layered tables that the jobs read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from zonepress.model.capture import (
    CAPTURE_TABLES,
    LABEL_POS,
    LAYERS,
    PERIMETER_LAYER,
    ZONING_LAYERS,
)
from zonepress.model.tables import Table, Tables
from zonepress.operators.conform import conform_to_schema
from zonepress.operators.joins import union_all
from zonepress.sources.lazy import LazyTables

# Table and column names in the per-layer layout.
ZONING_TOPIC = "nutzungsplanung"
ACCESS_TOPIC = "erschlssngsplnung"
TABLE_NAMES = {
    "plan_feature": "{topic}_{layer}",
    "plan_type": "{topic}_typ_{layer}",
    "type_document": "{topic}_typ_{layer}_dokument",
    "legal_document": "rechtsvorschrften_dokument",
    "document_edge": "rechtsvorschrften_hinweisweiteredokumente",
    "plan_document": "rechtsvorschrften_plandokument",
    "plan_perimeter": "verfahrenstand_vs_perimeter_verfahrensstand",
    "label_pos": "{topic}_{layer}_pos",
    "plan_office": "transfermetadaten_amt",
    "data_stock": "transfermetadaten_datenbestand",
}
PERIMETER_LABEL_TABLE = "verfahrenstand_vs_perimeter_pos"
COLUMN_NAMES = {
    "typ": "typ_{layer}",
    "objekt": "{layer}",
    "perimeter": "vs_perimeter_verfahrensstand",
}


def read_per_layer_tables(read: Callable[[Table], DataFrame]) -> Tables:
    """Return the capture tables, using ``read`` to load each table of the per-layer layout.

    ``layer`` is a literal in each branch of the union, so filtering on a layer prunes the other layers' tables.
    """
    return LazyTables(partial(_read_layered_table, read))


def get_table_layers(table: Table) -> tuple[str, ...]:
    return (*LAYERS, PERIMETER_LAYER) if table is LABEL_POS else LAYERS


def get_layer_table(table: Table, layer: str) -> Table:
    """Return the table definition for one layer. Each field's ``origin`` is its name in the layered table."""
    name_template = (
        PERIMETER_LABEL_TABLE if layer == PERIMETER_LAYER else TABLE_NAMES[table.name]
    )
    fields = (
        replace(
            field,
            name=COLUMN_NAMES.get(field.name, field.name).format(layer=layer),
            origin=field.name,
        )
        for field in table.fields
        if field.name != "layer" and field.used_by(layer)
    )
    topic = ZONING_TOPIC if layer in ZONING_LAYERS else ACCESS_TOPIC
    return Table(name_template.format(layer=layer, topic=topic), tuple(fields))


def split_by_layer(tables: Tables) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and DataFrame of each of the 35 tables. This is the inverse of :func:`read_per_layer_tables`."""
    for table in CAPTURE_TABLES.values():
        if not table.layered:
            yield TABLE_NAMES[table.name], tables[table.name]
            continue
        for layer in get_table_layers(table):
            layer_table, df = get_layer_table(table, layer), tables[table.name].filter(
                f"layer = '{layer}'"
            )
            yield layer_table.name, df.selectExpr(
                *(f"{field.origin} AS {field.name}" for field in layer_table.fields)
            )


def _read_layered_table(read: Callable[[Table], DataFrame], table: Table) -> DataFrame:
    if not table.layered:
        return read(replace(table, name=TABLE_NAMES.get(table.name, table.name)))
    layer_dfs = []
    for layer in get_table_layers(table):
        layer_table = get_layer_table(table, layer)
        aliases = (f"{field.name} AS {field.origin}" for field in layer_table.fields)
        layer_dfs.append(
            conform_to_schema(
                read(layer_table).selectExpr(f"'{layer}' AS layer", *aliases),
                table.fields,
            )
        )
    return union_all(layer_dfs)
