"""Streaming splitter that breaks a transfer file into smaller transfer files at object boundaries."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa

PARTS_SCHEMA = (
    "basket int, n_before bigint, xml_text string, readable boolean, model string"
)
_ARROW_SCHEMA = pa.schema(
    dict(
        basket="int32",
        n_before="int64",
        xml_text="string",
        readable="bool",
        model="string",
    )
)
_ENVELOPE_TAGS = ["TRANSFER", "DATASECTION", "BASKET"]


def cut_into_parts(
    batches: Iterator[pa.RecordBatch], part_chars: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a file's ordered, ``<``-delimited records into single-basket parts of about ``part_chars`` characters.

    Each record includes the file size, which is the only way to detect a trailing ``<`` because no record follows it.
    A final summary row with null ``xml_text`` holds ``readable``, ``model`` and the total basket and object counts.
    """
    splitter = _XmlSplitter(part_chars)
    separator = b""
    bytes_read = 0
    file_size = 0
    try:
        for batch in filter(len, batches):
            splitter.parser.Parse(
                data := separator
                + b"<".join(batch.column(0).to_numpy(zero_copy_only=False))
            )
            bytes_read, file_size = bytes_read + len(data), batch.column(1)[0].as_py()
            separator, completed_parts, splitter.finished = b"<", splitter.finished, []
            yield pa.RecordBatch.from_pylist(completed_parts, _ARROW_SCHEMA)
        splitter.parser.Parse(
            b"<" if file_size - bytes_read in (1, 1 + len(BOM_UTF8)) else b"", True
        )
        readable = splitter.root == _ENVELOPE_TAGS[0]
    except (expat.ExpatError, LookupError, ValueError):
        readable = False
    summary_row = dict(
        basket=splitter.n_baskets,
        n_before=splitter.n_objects,
        readable=readable,
        model=splitter.model,
    )
    yield pa.RecordBatch.from_pylist([*splitter.finished, summary_row], _ARROW_SCHEMA)


class _XmlSplitter:
    def __init__(self, part_chars: int):
        self.root = self.model = None
        self.n_baskets = self.n_objects = self._n_before = self._n_chars = 0
        self.finished = []
        self._open = []
        self._held = []
        self._part_chars = part_chars
        self.parser = expat.ParserCreate()
        self.parser.StartElementHandler, self.parser.EndElementHandler = (
            self._start,
            self._end,
        )
        self.parser.CharacterDataHandler = lambda text: self._hold(
            escape(text, {"\r": "&#13;"})
        )

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        self.root = self.root or name
        self._open.append(name)
        self.n_baskets += self._open == _ENVELOPE_TAGS
        if self._open[1:] == ["HEADERSECTION"]:
            self.model = attributes.get("MODEL")
        self._hold(
            f"<{name}{''.join(f' {key}={quoteattr(value)}' for key, value in attributes.items())}>"
        )

    def _end(self, name: str) -> None:
        self._hold(f"</{name}>")
        ends_basket = self._open == _ENVELOPE_TAGS
        self._open.pop()
        self.n_objects += (ends_object := self._open == _ENVELOPE_TAGS)
        if self._held and (
            ends_basket or ends_object and self._n_chars >= self._part_chars
        ):
            text = f"<TRANSFER><DATASECTION><BASKET>{''.join(self._held)}</BASKET></DATASECTION></TRANSFER>"
            self.finished.append(
                dict(basket=self.n_baskets - 1, n_before=self._n_before, xml_text=text)
            )
            self._held, self._n_chars, self._n_before = [], 0, self.n_objects

    def _hold(self, text: str) -> None:
        if (
            len(self._open) > len(_ENVELOPE_TAGS)
            and self._open[: len(_ENVELOPE_TAGS)] == _ENVELOPE_TAGS
        ):
            self._held.append(text)
            self._n_chars += len(text)
