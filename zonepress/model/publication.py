"""The publication model: twelve denormalised tables that a map server can render without joins."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from zonepress.model import capture
from zonepress.model.tables import Field, Table

# Published widths of the columns that are narrower than in the capture model.
WIDTH_OVERRIDES = {
    "rechtsstatus": 20,
    "typ_kt": 60,
    "verbindlichkeit": 30,
    "nutzungsziffer_art": 20,
    "planungsart": 30,
    "verfahrensstufe": 30,
}


def _to_published_fields(
    fields: Iterable[Field], prefix: str = ""
) -> tuple[Field, ...]:
    """Convert capture fields to publication fields. Geometry fields and already prefixed fields keep their names."""
    return tuple(
        replace(
            field,
            name=(
                field.name
                if field.name.startswith(prefix) or field.type == "binary"
                else prefix + field.name
            ),
            width=WIDTH_OVERRIDES.get(field.name, field.width),
            origin=field.name,
        )
        for field in fields
    )


FEATURE_FIELDS = _to_published_fields(capture.PLAN_FEATURE.attributes)
TYPE_FIELDS = _to_published_fields(capture.PLAN_TYPE.attributes, "typ_")
PLAN_FIELDS = _to_published_fields(capture.PLAN_DOCUMENT.attributes, "plan_")
LABEL_FIELDS = _to_published_fields(capture.LABEL_POS.attributes, "pos_")
PERIMETER_FIELDS = _to_published_fields(capture.PLAN_PERIMETER.attributes)

# Each field aggregates one column across all of a feature's documents into a string of unbounded length.
DOCUMENT_FIELDS = tuple(
    Field(
        "dok_id" if field.name == "dokumentid" else f"dok_{field.name}",
        origin=field.name,
    )
    for field in capture.LEGAL_DOCUMENT.attributes
)


def select_fields(fields: Iterable[Field], *names: str) -> list[Field]:
    """Select fields by name, in the given order."""
    by_name = {field.name: field for field in fields}
    return [by_name[name] for name in names]


def type_fields(*layers: str) -> list[Field]:
    return [field for field in TYPE_FIELDS if field.used_by(*layers)]


def _publication_table(name: str, *fields: Field) -> Table:
    common_fields = (
        Field("bfs_nr", "int"),
        Field("t_id", "bigint"),
        Field("t_ili_tid"),
    )
    return Table(name, common_fields + fields, dataset_column="bfs_nr")


def _feature_table(layer: str) -> Table:
    *attributes, geometry = FEATURE_FIELDS
    plan_fields = (
        PLAN_FIELDS if capture.PLAN_FEATURE["plandokument"].used_by(layer) else ()
    )
    return _publication_table(
        layer,
        geometry,
        *type_fields(layer),
        *attributes,
        *DOCUMENT_FIELDS,
        *plan_fields,
    )


_LABEL_TYPE_FIELDS = select_fields(
    TYPE_FIELDS,
    "typ_bezeichnung",
    "typ_abkuerzung",
    "typ_verbindlichkeit",
    "typ_bemerkungen",
    "typ_kt",
    "typ_code_kommunal",
)

FEATURE_TABLES = {layer: _feature_table(layer) for layer in capture.LAYERS}
ZONING_LABELS = _publication_table(
    "nutzungsplanung_beschriftung", *_LABEL_TYPE_FIELDS, *LABEL_FIELDS
)
ACCESS_LABELS = _publication_table(
    "erschliessung_beschriftung", *_LABEL_TYPE_FIELDS, *LABEL_FIELDS
)
PERIMETERS = _publication_table("vs_perimeter_verfahrensstand", *PERIMETER_FIELDS)
PERIMETER_LABELS = _publication_table(
    "vs_perimeter_beschriftung",
    *select_fields(PERIMETER_FIELDS, "verfahrensstufe", "name_nummer"),
    *select_fields(
        LABEL_FIELDS, "pos", "pos_ori", "pos_hali", "pos_vali", "pos_groesse"
    ),
)
TRANSFER_METADATA = _publication_table(
    "transfermetadaten",
    Field("amt_name", width=80, origin="aname"),
    *_to_published_fields(
        [capture.PLAN_OFFICE["amtimweb"], *capture.DATA_STOCK.attributes]
    ),
)

PUBLICATION_TABLES = {
    table.name: table
    for table in (
        *FEATURE_TABLES.values(),
        ZONING_LABELS,
        ACCESS_LABELS,
        PERIMETERS,
        PERIMETER_LABELS,
        TRANSFER_METADATA,
    )
}

# Features that exceed their publication table's column widths, untruncated, with the names of the offending columns.
QUARANTINE = _publication_table(
    "quarantine",
    Field("layer"),
    Field("too_long"),
    *FEATURE_FIELDS,
    *TYPE_FIELDS,
    *PLAN_FIELDS,
)

# The document references used for the last JSON build, and their cascades, each with its connected component.
CASCADE_EDGES = Table.of(
    "cascade_edge",
    key=("ursprung", "hinweis"),
    ursprung="bigint",
    hinweis="bigint",
    component="bigint",
)
CASCADE_MEMBERS = Table.of(
    "cascade_member",
    key=("dokument", "dok_referenz"),
    dokument="bigint",
    dok_referenz="bigint",
    n_cascades="bigint",
    component="bigint",
)

# A digest of every type, link and document used for the last JSON build.
INPUT_DIGESTS = Table.of(
    "input_digest",
    ("reference", "id"),
    reference="string",
    id="bigint",
    digest="binary",
)

# The catalog name of each publication table.
PUBLIC_NAMES = {
    table: f"nutzungsplanung_{name}" for name, table in PUBLICATION_TABLES.items()
}
