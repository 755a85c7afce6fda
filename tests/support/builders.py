"""Builders for small synthetic test inputs: table rows, WKB geometries and transfer files."""

from __future__ import annotations

import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonepress.model.capture import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}

CODES = [
    dict(
        code_list=name,
        itfcode=ordinal,
        ilicode=code,
        inactive=code == "vorlaeufig",
        dispname=code.upper(),
    )
    for name, codes in {
        "rechtsstatus": ["gueltig", "aufgehoben", "vorlaeufig"],
        "grundnutzung": ["Wohnen", "Gewerbe"],
        "ueberlagernd_punkt": ["Baum"],
        "verbindlichkeit": ["bindend"],
    }.items()
    for ordinal, code in enumerate(codes)
]

EAST, NORTH = 2_600_000, 1_200_000


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of the named input table.

    Primary keys default to a sequence starting at 1, and basket, dataset and layer have fixed defaults.
    Any other omitted column is null.
    """
    table = INPUT_TABLES[name]
    assert all(set(row) <= set(table.columns) for row in rows)
    defaults = dict(t_basket=1, t_datasetname="2401", layer="grundnutzung")
    schema = pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"t_id": n, **defaults, **row} for n, row in enumerate(rows, 1)], schema
        ),
        path,
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for name in INPUT_TABLES:
        write_table(
            folder / f"{name}.parquet" / "first.parquet",
            name,
            {"enum_code": CODES, **rows}.get(name, []),
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_edges(*pairs: tuple[int | None, int | None]) -> list[dict]:
    return [dict(ursprung=source, hinweis=target) for source, target in pairs]


def _pack_vertices(points) -> bytes:
    return b"".join(struct.pack("<dd", EAST + x, NORTH + y) for x, y in points)


def point(x: float, y: float) -> bytes:
    return struct.pack("<BI", 1, 1) + _pack_vertices([(x, y)])


def line(*points) -> bytes:
    return struct.pack("<BII", 1, 2, len(points)) + _pack_vertices(points)


def polygon(*rings) -> bytes:
    """Build a WKB polygon from open rings, closing each by repeating its first vertex."""
    closed_rings = (
        struct.pack("<I", len(ring) + 1) + _pack_vertices([*ring, ring[0]])
        for ring in rings
    )
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(closed_rings)


def square(
    x: float, y: float, width: float, height: float | None = None
) -> list[tuple[float, float]]:
    return [
        (x, y),
        (x + width, y),
        (x + width, y + (height or width)),
        (x, y + (height or width)),
    ]


def xml_object(
    table: str, tid: str | None, layer: str | None = None, **children: str
) -> str:
    """Build an object's XML element. Child values are not escaped; references are written as REF attributes."""
    references = {field.name for field in INPUT_TABLES[table].references}
    attrs = "".join(
        f' {name}="{value}"'
        for name, value in (("TID", tid), ("LAYER", layer))
        if value is not None
    )
    body = (
        f'<{name} REF="{text}"/>' if name in references else f"<{name}>{text}</{name}>"
        for name, text in children.items()
    )
    return f"<{table}{attrs}>{''.join(body)}</{table}>"


def xml_vertex(x: float, y: float, *arc_point: float) -> str:
    endpoint = f"<C1>{EAST + x}</C1><C2>{NORTH + y}</C2>"
    if not arc_point:
        return f"<COORD>{endpoint}</COORD>"
    return f"<ARC>{endpoint}<A1>{EAST + arc_point[0]}</A1><A2>{NORTH + arc_point[1]}</A2></ARC>"


def xml_line(*vertices) -> str:
    return f"<POLYLINE>{''.join(xml_vertex(*vertex) for vertex in vertices)}</POLYLINE>"


def xml_surface(*rings) -> str:
    return f"<SURFACE>{''.join(f'<BOUNDARY>{xml_line(*ring)}</BOUNDARY>' for ring in rings)}</SURFACE>"


def xml_transfer(*objects: str, model: str = "Landplan_V2") -> str:
    basket = f'<BASKET BID="b1" TOPIC="Zonen">{"".join(objects)}</BASKET>'
    return f'<TRANSFER><HEADERSECTION MODEL="{model}"/><DATASECTION>{basket}</DATASECTION></TRANSFER>'


def make_delivery(
    file_id: int,
    text: str | None,
    name: str = "2401_plan.xtf",
    sent: str = "2024-03-01",
) -> dict:
    sent_at = datetime.fromisoformat(sent).replace(tzinfo=UTC)
    return dict(
        file_id=file_id,
        file_name=name,
        sent_at=sent_at,
        sender="Planwerk",
        xml_text=text,
    )
