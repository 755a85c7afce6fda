"""Read web archives in the WACZ format (ZIP packages) without extracting them.

A package holds WARC files as stored members under ``archive/``, and CDXJ indexes of their records under ``indexes/``.
Reading takes three steps, and each returns a DataFrame that can be filtered before the next:

    read_records(read_index(list_members(packages)).where("url LIKE '%.example/%'"))

Only the ZIP directory, the indexes and the byte ranges of the selected records are fetched. Packages can be on any
file system that pyarrow supports and all executors can access.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.kernels.locations import resolve_file_system
from zonepress.llm import zip_directory
from zonepress.llm.batches import CHUNK_BYTES, map_rows
from zonepress.operators.joins import splittable_join
from zonepress.session import stage

# Records that start in the same byte range of this size go to one task, so large packages are read in parallel.
RANGE_BYTES = 32 * 2**20
GZIP_MAGIC = b"\x1f\x8b"
PAGE_ID_FIELD = "WARC-Page-ID"

RECORD_SCHEMA = (
    "package string, position long, record_type string, record_id string, refers_to string, url string, date string, "
    "page_id string, declared_digest string, payload binary, payload_digest string, error string"
)


def list_members(packages: DataFrame) -> DataFrame:
    """List the members of each ``package``: ``name``, compression ``method``, ``data_offset`` and stored ``size``.

    Package paths are deduplicated and nulls are ignored. An unreadable package raises an error.
    """

    def read_members(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with _open(row["package"]) as package:
                try:
                    yield from (
                        row | member._asdict()
                        for member in zip_directory.iter_members(package)
                    )
                except ValueError as error:
                    raise ValueError(f"{row['package']}: {error}") from error

    paths = _repartition_by_keys(
        packages.select("package").dropna().distinct(), "package"
    )
    return map_rows(
        paths,
        read_members,
        "package string, name string, method int, data_offset long, size long",
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``url``, ``timestamp``, and ``position`` and ``length`` in the ``package``.

    Records listed in several indexes are deduplicated. An entry whose archive is missing or compressed as a whole
    cannot be read by byte range; its position is null, and :func:`read_records` reports it as an error.
    """
    members = stage(members)

    def read_lines(indexes: Iterable[dict]) -> Iterator[dict]:
        for index in indexes:
            with _open(index["package"]) as package:
                member = _MemberStream(
                    package, index["method"], index["data_offset"], index["size"]
                )
                content = io.BufferedReader(member)
                for line in (
                    gzip.GzipFile(fileobj=content)
                    if content.peek(2)[:2] == GZIP_MAGIC
                    else content
                ):
                    yield {
                        "package": index["package"],
                        "line": line.decode(errors="replace").strip(),
                    }

    indexes = _repartition_by_keys(
        members.filter(F.col("name").rlike(r"^indexes/.*\.cdxj?(\.gz)?$")),
        "package",
        "name",
    )
    entry_schema = "url string, filename string, offset string, length string"
    entries = (
        map_rows(indexes, read_lines, "package string, line string")
        .filter("line != '' AND NOT startswith(line, '!')")
        .selectExpr("package", "split(line, ' ', 3) AS parts")
        .selectExpr(
            "package",
            "get(parts, 1) AS timestamp",
            f"from_json(get(parts, 2), '{entry_schema}') AS entry",
        )
        .select("package", "timestamp", "entry.*")
        .withColumns(
            {name: F.col(name).try_cast("long") for name in ("offset", "length")}
        )
    )
    archives = members.filter(
        f"startswith(name, 'archive/') AND method = {zip_directory.STORED}"
    ).selectExpr(
        "package",
        "substring(name, length('archive/') + 1) AS filename",
        "data_offset",
        "size",
    )
    position_expr = "IF(offset >= 0 AND length BETWEEN 1 AND size - offset, data_offset + offset, NULL) AS position"
    joined = splittable_join(entries, archives, ["package", "filename"], "left")
    return joined.selectExpr(
        "package", "url", "timestamp", position_expr, "length"
    ).distinct()


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC record of each index entry: its main headers, its ``payload`` and the payload's base32 SHA-1.

    The payload of an HTTP record is its raw body. Revisit records have no payload; see :func:`resolve_revisits`. An
    unreadable record produces a row with ``error`` set instead of failing the job. Empty input gives an empty result.
    """

    def fetch_records(rows: Iterable[dict]) -> Iterator[dict]:
        for uri, package_entries in groupby(rows, itemgetter("package")):
            with _open(uri) as package:
                for batch in _group_contiguous_entries(package_entries):
                    start = batch[0]["position"]
                    data = (
                        b""
                        if start is None
                        else package.read_at(sum(row["length"] for row in batch), start)
                    )
                    read = io.BytesIO(data).read
                    yield from (row | _try_parse_record(read, row) for row in batch)

    selected = entries.select("package", "position", "length", "url")
    range_id = F.expr(f"coalesce(position div {RANGE_BYTES}, xxhash64(url))")
    ordered = _repartition_by_keys(selected, "package", range_id).sortWithinPartitions(
        "package", "position"
    )
    return map_rows(ordered, fetch_records, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, taken from the referenced record for revisits, else from the row.

    The struct is null for a revisit whose original is not in ``records``. ``records`` is scanned more than once.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    originals = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("original").alias("original")
    )
    revisits = splittable_join(
        records.filter(is_revisit).drop("original"), originals, ["refers_to"], "left"
    )
    return non_revisits.unionByName(revisits)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _repartition_by_keys(df: DataFrame, *keys) -> DataFrame:
    """Repartition small but expensive rows by key. The explicit count stops Spark from coalescing the partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = resolve_file_system(uri)
    return fs.open_input_file(path)


class _MemberStream(io.RawIOBase):
    """A readable stream over a stored or deflated ZIP member, fetched and decompressed in chunks."""

    def __init__(
        self, package: pa.NativeFile, method: int, data_offset: int, size: int
    ):
        if method not in (zip_directory.STORED, zip_directory.DEFLATED):
            raise ValueError(f"ZIP compression method {method} is not supported")
        self._stored = package.get_stream(data_offset, size)
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS)
            if method == zip_directory.DEFLATED
            else None
        )
        self._ready = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not (n_read := self._ready.readinto(buffer)):
            raw = (
                self._inflater and self._inflater.unconsumed_tail
            ) or self._stored.read(CHUNK_BYTES)
            content = (
                self._inflater.decompress(raw, CHUNK_BYTES) if self._inflater else raw
            )
            if not (raw or content):
                break
            self._ready = io.BytesIO(content)
        return n_read


def _group_contiguous_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group contiguous entries into batches that each need a single read of at most about ``CHUNK_BYTES``."""
    batch, end = [], None
    for entry in entries:
        if batch and (
            end is None
            or entry["position"] != end
            or end - batch[0]["position"] >= CHUNK_BYTES
        ):
            yield batch
            batch = []
        batch.append(entry)
        end = None if entry["position"] is None else entry["position"] + entry["length"]
    if batch:
        yield batch


def _try_parse_record(read: Callable[[int], bytes], entry: dict) -> dict:
    if entry["position"] is None:
        return {"error": "the index entry points outside the stored archives"}
    try:
        return _parse_record(read(entry["length"]))
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}


def _parse_record(data: bytes) -> dict:
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    head, _, body = data.partition(b"\r\n\r\n")
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n\t", " ")
        .replace("\r\n ", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    size = headers.get("content-length", "")
    if not version.startswith("WARC/") or not size.isdecimal() or int(size) > len(body):
        raise ValueError("not a complete WARC record")
    payload = body[: int(size)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    has_payload = headers.get("warc-type") != "revisit"
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": headers.get(PAGE_ID_FIELD.lower()),
        "declared_digest": headers.get("warc-payload-digest"),
        "payload": payload if has_payload else None,
        "payload_digest": payload_digest(payload) if has_payload else None,
    }
