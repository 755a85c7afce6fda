"""Random test inputs drawn from small pools of edge-case values to force collisions of every kind."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

from tests.support.builders import (
    make_delivery,
    point,
    xml_line,
    xml_object,
    xml_transfer,
    xml_vertex,
)
from zonepress.model.capture import CAPTURE_TABLES, LAYERS
from zonepress.model.tables import Field

_EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "a",
        "A",
        "ä",
        "🌳",
        "～",
        'x;"y"\\',
        "b, c",
        "1\t2\n",
        "5111",
        "/x.pdf",
        "HTTP://x",
        " /X.pdf",
    ],
    "int": [-1, 0, 9, 10, 399, 400],
    "date": [date(1900, 1, 1), date(2019, 12, 31), date(2020, 1, 1)],
    "boolean": [True, False],
    "decimal(3,2)": [Decimal("0.50"), Decimal("9.99")],
    "binary": [point(0, 0), point(0, 1)],
}
_EDGE_CASE_CODES = [
    "gueltig",
    "Gueltig",
    "gueltig ",
    "vorlaeufig",
    "",
    "Wohnen",
    "Baum",
    "bindend",
    "🌳" * 20,
    "x" * 21,
    "y" * 61,
]
_ROW_COUNTS = {
    "plan_feature": 160,
    "label_pos": 200,
    "type_document": 60,
    "document_edge": 14,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every capture table, with primary keys starting at 0.

    A third of the rows duplicate another row under a new key, often with one foreign key changed.
    """
    rng = random.Random(seed)

    def generate_value(field: Field, layer: str):
        if not field.used_by(layer) or rng.random() < 0.15:
            return None
        if not field.target:
            return rng.choice(
                _EDGE_CASE_CODES if field.coded else _EDGE_CASE_VALUES[field.type]
            )
        if CAPTURE_TABLES[field.target].layered and rng.random() < 0.8:
            return LAYERS.index(layer) + len(LAYERS) * rng.randrange(3)
        return rng.randrange(16) if rng.random() < 0.9 else 999

    tables = {}
    for name, table in CAPTURE_TABLES.items():
        rows = []
        for key in range(_ROW_COUNTS.get(name, 14)):
            layer = (
                "perimeter"
                if name == "label_pos" and key >= 180
                else LAYERS[key % len(LAYERS)]
            )
            row = {
                field.name: generate_value(field, layer)
                for field in (*table.attributes, *table.references)
            }
            row |= dict(
                layer=layer,
                t_ili_tid=rng.choice([None, "one", "One", f"id{key}"]),
                t_basket=key % 2,
            )
            rows.append(
                {**row, "t_datasetname": rng.choice(["2400", "2401", "2622", "0999"])}
            )
        for original in rows[: len(rows) // 2]:
            changed_fields = rng.sample(
                table.references, min(len(table.references), rng.randrange(2))
            )
            rows.append(
                {
                    **original,
                    **{
                        field.name: generate_value(field, original["layer"])
                        for field in changed_fields
                    },
                }
            )
        tables[name] = [
            {column: {**row, "t_id": key}[column] for column in table.columns}
            for key, row in enumerate(rows)
        ]
    return tables


def generate_edge_case_deliveries(seed: int) -> list[dict]:
    """Generate small transfer files that share a few object IDs and send timestamps.

    Some files are invalid, truncated, resubmitted or duplicated.
    """
    rng = random.Random(seed)
    values_by_field = {
        "rechtsstatus": ["gueltig", "gueltig", " vorlaeufig\n", ""],
        "publiziertab": ["2020-02-29"],
        "bemerkungen": ["a &amp; b", "a &#38; b", "<![CDATA[<ARC>]]>", " ", "🌳" * 240],
        "typ": ["t"],
        "dokument": ["d", "D"],
        "geometrie": [
            xml_vertex(1, 2),
            xml_line((0, 0), (2, 0, 1, 1), (3, 0)),
            xml_line((0, 0), (2, 0), (3, 0, 1, 1)),
        ],
    }
    invalid_children = [
        dict(datum="2021-02-29"),
        dict(rechtsstatus="Gueltig"),
        dict(typ="d"),
        dict(erfasser="x" * 81),
    ]

    def generate_children() -> dict[str, str]:
        return {
            name: rng.choice(values)
            for name, values in values_by_field.items()
            if rng.random() < 0.8
        }

    rows = []
    for file_id in range(-5, 45):
        objects = [
            xml_object("plan_feature", tid, LAYERS[0], **generate_children())
            for tid in rng.sample("fgFh", 3)
        ]
        objects += [
            xml_object("legal_document", tid, titel=rng.choice(["", "Reglement"]))
            for tid in "dD"
        ]
        objects += [xml_object("plan_type", "t", LAYERS[0])] * rng.choice([1] * 9 + [2])
        if rng.random() < 0.2:
            objects.append(
                xml_object(
                    "plan_feature", "faulty", LAYERS[0], **rng.choice(invalid_children)
                )
            )
        text = xml_transfer(*rng.sample(objects, len(objects)))
        text = rng.choice(
            [text] * 12 + [text[:-9], None, "", xml_transfer(), xml_transfer()]
        )
        name = rng.choice(["2401_a.xtf", "2401_a.xtf", "2622", "2623_b.xtf", "26"])
        rows.append(
            make_delivery(
                file_id,
                text,
                name,
                rng.choice(["2023-12-31 23:59:59", "2024-01-01", "2024-01-08"]),
            )
        )
    return rows + rows[::7]
