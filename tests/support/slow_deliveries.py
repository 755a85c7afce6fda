"""Independent reference implementation that parses transfer files one at a time with the standard library."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

from tests.support.builders import read_table
from zonepress.model.capture import CAPTURE_TABLES


def text_of(element: ElementTree.Element, name: str) -> str | None:
    child = element.find(name)
    if child is None:
        return None
    return child.get("REF") or (child.text or "").strip(" \t\r\n") or None


def parse_child_value(element: ElementTree.Element, name: str):
    """Cast a child element's value to its column type. Return None if it is missing or invalid for that type."""
    text = text_of(element, name)
    type_ = CAPTURE_TABLES[element.tag][name].type
    if text is None or type_ == "string":
        return text
    if type_ == "boolean":
        return {"true": True, "false": False}.get(text)
    if type_ == "int":
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    if type_ == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None
    number = (
        Decimal(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
        else Decimal(10)
    )
    return number if abs(number) < 10 and number == round(number, 2) else None


def parts_of(
    element: ElementTree.Element, name: str = "geometrie"
) -> list[list[tuple[float, ...]]]:
    """Return the geometry's rings, line or point as lists of vertices.

    A vertex is (x, y), or (x, y, arc_x, arc_y) if it is the endpoint of an arc.
    """
    geometry = element.find(name)
    if geometry is None or len(geometry) == 0:
        return []
    return [
        [
            tuple(
                float(v.findtext(axis))
                for axis in ("C1", "C2", "A1", "A2")
                if v.findtext(axis)
            )
            for v in part
        ]
        for part in list(geometry.iter("POLYLINE")) or [geometry]
    ]


@dataclass
class Delivery:
    file_id: int
    file_name: str
    sent_at: datetime
    sender: str | None
    xml_text: str | None
    codes: set[tuple[str, str]]

    def __post_init__(self):
        try:
            self.root = ElementTree.fromstring(self.xml_text or "")
        except ElementTree.ParseError:
            self.root = ElementTree.Element("broken")
        self.dataset = self.file_name[:4]
        self.well_named = (
            bool(re.fullmatch("[0-9]{4}", self.dataset))
            and 2401 <= int(self.dataset) <= 2622
        )
        self.readable = self.root.tag == "TRANSFER"
        self.baskets = self.root.findall("DATASECTION/BASKET") if self.readable else []
        self.objects = [element for basket in self.baskets for element in basket]
        self.model_ok = (
            self.root.find("HEADERSECTION[@MODEL='Landplan_V2']") is not None
        )
        self.faults = Counter(self._faults())
        self.valid = self.readable and self.model_ok and not self.faults
        self.accepted = self.valid and self.well_named

    def of(self, table: str) -> list[ElementTree.Element]:
        return [element for element in self.objects if element.tag == table]

    def _faults(self):
        objects_by_tid = defaultdict(list)
        for element in self.objects:
            objects_by_tid[element.get("TID")].append(element)
        for element in self.objects:
            table, layer = CAPTURE_TABLES[element.tag], element.get("LAYER")
            if not element.get("TID") or len(objects_by_tid[element.get("TID")]) > 1:
                yield "tid"
            for field in (*table.attributes, *table.references):
                text = text_of(element, field.name)
                if text is None or field.type == "binary":
                    continue
                if field.target:
                    ignore_layer = not (
                        table.layered and CAPTURE_TABLES[field.target].layered
                    )
                    if not any(
                        o.tag == field.target
                        and (ignore_layer or o.get("LAYER") == layer)
                        for o in objects_by_tid[text]
                    ):
                        yield "reference"
                    continue
                if (
                    field.coded
                    and (layer if field.name == "typ_kt" else field.name, text)
                    not in self.codes
                ):
                    yield "code"
                if parse_child_value(element, field.name) is None:
                    yield "value"
                if field.width and len(text) > field.width:
                    yield "width"


def read_deliveries(folder: str) -> list[Delivery]:
    """Read the transfer files, deduplicated by file_id and ordered by sent_at and file_id."""
    codes = {
        (row["code_list"], row["ilicode"]) for row in read_table(folder, "enum_code")
    }
    rows_by_id = {row["file_id"]: row for row in read_table(folder, "transfer_file")}
    return sorted(
        (Delivery(**row, codes=codes) for row in rows_by_id.values()),
        key=lambda f: (f.sent_at, f.file_id),
    )


def group_accepted_by_dataset(files: list[Delivery]) -> dict[str, list[Delivery]]:
    grouped = defaultdict(list)
    for file in files:
        if file.accepted:
            grouped[file.dataset].append(file)
    return dict(grouped)
