"""The capture model: the normalised schema in which municipalities deliver their plans."""

from __future__ import annotations

from dataclasses import replace

from zonepress.model.tables import Field, Table

# Inclusive range of municipality numbers allowed to deliver data.
FIRST_MUNICIPALITY, LAST_MUNICIPALITY = 2401, 2622

# The model name that a transfer file must declare in its header.
MODEL_NAME = "Landplan_V2"

# Bounding box of valid coordinates in metres: west, south, east, north.
COORDINATE_BOUNDS = (2_000_000.0, 1_000_000.0, 3_000_000.0, 2_000_000.0)

# Coded columns use the code list of the same name, except this one, which uses the list named after the row's layer.
CANTONAL_TYPE = "typ_kt"

# WKB geometry types.
POINT, LINE, POLYGON = 1, 2, 3

BASE_ZONES = "grundnutzung"
OVERLAY_AREAS = "ueberlagernd_flaeche"
OVERLAY_LINES = "ueberlagernd_linie"
OVERLAY_POINTS = "ueberlagernd_punkt"
ACCESS_AREAS = "erschliessung_flaechenobjekt"
ACCESS_LINES = "erschliessung_linienobjekt"
ACCESS_POINTS = "erschliessung_punktobjekt"
PERIMETER_LAYER = "perimeter"

ZONING_LAYERS = (BASE_ZONES, OVERLAY_AREAS, OVERLAY_LINES, OVERLAY_POINTS)
ACCESS_LAYERS = (ACCESS_AREAS, ACCESS_LINES, ACCESS_POINTS)
LAYERS = ZONING_LAYERS + ACCESS_LAYERS

GEOMETRY_KIND = {
    BASE_ZONES: POLYGON,
    OVERLAY_AREAS: POLYGON,
    OVERLAY_LINES: LINE,
    OVERLAY_POINTS: POINT,
    ACCESS_AREAS: POLYGON,
    ACCESS_LINES: LINE,
    ACCESS_POINTS: POINT,
}


def _coded_field(name: str, layers: tuple[str, ...] | None = None) -> Field:
    return Field(name, width=255, coded=True, layers=layers)


def _capture_table(name: str, *fields: Field) -> Table:
    return Table(
        name,
        (
            Field("t_id", "bigint"),
            Field("t_basket", "bigint"),
            Field("t_datasetname"),
            *fields,
        ),
    )


PLAN_FEATURE = _capture_table(
    "plan_feature",
    Field("layer"),
    Field("t_ili_tid"),
    Field("name_nummer", width=20),
    _coded_field("rechtsstatus"),
    Field("publiziertab", "date"),
    Field("bemerkungen", width=240),
    Field("erfasser", width=80),
    Field("datum", "date"),
    Field("dokument", "bigint", target="legal_document", layers=ZONING_LAYERS),
    Field("plandokument", "bigint", target="plan_document", layers=(OVERLAY_AREAS,)),
    Field("typ", "bigint", target="plan_type"),
    Field("geometrie", "binary"),
)

PLAN_TYPE = _capture_table(
    "plan_type",
    Field("layer"),
    Field("t_ili_tid"),
    _coded_field("typ_kt"),
    Field("code_kommunal", width=12),
    Field("nutzungsziffer", "decimal(3,2)", layers=(BASE_ZONES,)),
    _coded_field("nutzungsziffer_art", layers=(BASE_ZONES,)),
    Field("geschosszahl", "int", layers=(BASE_ZONES,)),
    Field("bezeichnung", width=80),
    Field("abkuerzung", width=12),
    _coded_field("verbindlichkeit"),
    Field("bemerkungen", width=240),
)

TYPE_DOCUMENT = _capture_table(
    "type_document",
    Field("layer"),
    Field("typ", "bigint", target="plan_type"),
    Field("dokument", "bigint", target="legal_document"),
)

LEGAL_DOCUMENT = _capture_table(
    "legal_document",
    Field("t_ili_tid"),
    Field("dokumentid", width=16),
    Field("titel", width=80),
    Field("offiziellertitel", width=240),
    Field("abkuerzung", width=10),
    Field("offiziellenr", width=20),
    _coded_field("kanton"),
    Field("gemeinde", "int"),
    Field("publiziertab", "date"),
    _coded_field("rechtsstatus"),
    Field("textimweb", width=1023),
    Field("bemerkungen", width=240),
    Field("rechtsvorschrift", "boolean"),
)

DOCUMENT_EDGE = _capture_table(
    "document_edge",
    Field("ursprung", "bigint", target="legal_document"),
    Field("hinweis", "bigint", target="legal_document"),
)

PLAN_DOCUMENT = _capture_table(
    "plan_document",
    Field("t_ili_tid"),
    Field("plandokumentid", width=16),
    Field("titel", width=80),
    Field("offiziellertitel", width=240),
    Field("offiziellenr", width=20),
    _coded_field("kanton"),
    Field("gemeinde", "int"),
    Field("publiziertab", "date"),
    _coded_field("rechtsstatus"),
    Field("planimweb", width=1023),
    Field("bemerkungen", width=240),
)

PLAN_PERIMETER = _capture_table(
    "plan_perimeter",
    _coded_field("planungsart"),
    _coded_field("verfahrensstufe"),
    Field("name_nummer", width=20),
    Field("bemerkungen", width=240),
    Field("erfasser", width=80),
    Field("datum", "date"),
    Field("geometrie", "binary"),
)

LABEL_POS = _capture_table(
    "label_pos",
    Field("layer"),
    Field("objekt", "bigint", target="plan_feature", layers=LAYERS),
    Field("perimeter", "bigint", target="plan_perimeter", layers=(PERIMETER_LAYER,)),
    Field("ori", "int"),
    _coded_field("hali"),
    _coded_field("vali"),
    _coded_field("groesse"),
    Field("pos", "binary"),
)

PLAN_OFFICE = _capture_table(
    "plan_office", Field("aname", width=80), Field("amtimweb", width=1023)
)

DATA_STOCK = _capture_table(
    "data_stock",
    Field("stand", "date"),
    Field("lieferdatum", "date"),
    Field("bemerkungen", width=240),
    Field("amt", "bigint", target="plan_office"),
)

CAPTURE_TABLES = {
    table.name: table
    for table in (
        PLAN_FEATURE,
        PLAN_TYPE,
        TYPE_DOCUMENT,
        LEGAL_DOCUMENT,
        DOCUMENT_EDGE,
        PLAN_DOCUMENT,
        PLAN_PERIMETER,
        LABEL_POS,
        PLAN_OFFICE,
        DATA_STOCK,
    )
}

# The table referenced by each foreign key column.
REFERENCE_TARGETS = {
    field.name: field.target
    for table in CAPTURE_TABLES.values()
    for field in table.references
}

ENUM_CODE = Table.of(
    "enum_code",
    key=("code_list", "itfcode"),
    code_list="string",
    itfcode="int",
    ilicode="string",
    seq="int",
    inactive="boolean",
    dispname="string",
    description="string",
)

TRANSFER_FILE = Table.of(
    "transfer_file",
    key=("file_id",),
    file_id="bigint",
    file_name="string",
    sent_at="timestamp",
    sender="string",
    xml_text="string",
)

# Draft files submitted for validation only.
TRIAL_FILE = replace(TRANSFER_FILE, name="trial_file")

# Constraints that objects must satisfy in addition to basic validation; see :mod:`zonepress.plans.trials`.
MODEL_RULE = Table.of(
    "model_rule",
    key=("rule_id",),
    rule_id="bigint",
    **dict.fromkeys(
        ("kind", "table_name", "layer", "column_name", "with_column", "from_table"),
        "string",
    ),
    **dict.fromkeys(("min_value", "max_value"), "decimal(12,2)"),
)

# Municipal boundaries, one row per part of a municipality's territory.
MUNICIPAL_BORDER = Table.of(
    "municipal_border",
    key=("border_id",),
    border_id="bigint",
    t_datasetname="string",
    geometrie="binary",
)

INPUT_TABLES = CAPTURE_TABLES | {
    table.name: table
    for table in (ENUM_CODE, TRANSFER_FILE, TRIAL_FILE, MODEL_RULE, MUNICIPAL_BORDER)
}

# The column that holds the relative web path in each document table.
WEB_PATH_COLUMNS = {LEGAL_DOCUMENT.name: "textimweb", PLAN_DOCUMENT.name: "planimweb"}

# Minimum and maximum values of numeric attributes. Angles are in gon.
VALUE_RANGES = {
    "ori": (0, 399),
    "gemeinde": (1, 9999),
    "geschosszahl": (0, 50),
    "nutzungsziffer": (0, 9.99),
}

# Attributes and foreign keys required on every delivered object.
MANDATORY_COLUMNS = {
    "plan_feature": ("rechtsstatus", "publiziertab", "typ", "geometrie"),
    "plan_type": ("typ_kt", "code_kommunal", "bezeichnung", "verbindlichkeit"),
    "type_document": ("typ", "dokument"),
    "legal_document": ("titel", "publiziertab", "rechtsstatus"),
    "document_edge": ("ursprung", "hinweis"),
    "plan_document": ("titel", "publiziertab", "rechtsstatus"),
    "plan_perimeter": ("planungsart", "verfahrensstufe", "geometrie"),
    "label_pos": ("objekt", "perimeter", "pos"),
    "plan_office": ("aname",),
    "data_stock": ("stand", "amt"),
}

# Keys that must be unique within each layer of a delivery.
DELIVERY_UNIQUE_KEYS = {
    "plan_type": ("code_kommunal",),
    "type_document": ("typ", "dokument"),
    "document_edge": ("ursprung", "hinweis"),
}
