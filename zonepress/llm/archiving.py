"""Write web pages as WARC records in WACZ packages, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.kernels.locations import resolve_file_system
from zonepress.llm.batches import map_rows
from zonepress.llm.web_archives import PAGE_ID_FIELD, payload_digest
from zonepress.operators.joins import splittable_join
from zonepress.session import stage
from zonepress.sources.files import Folder

ARCHIVE_NAME = "pages.warc.gz"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# WARC 1.1 profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Archive every page (``page_id``, ``url``, ``html``) and return each new ``package`` with its ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the rest as revisit records that refer to it. Rows tied for the largest id and rows with a null
    id are all written as responses. A null ``html`` becomes an empty payload and a null ``url`` becomes
    ``about:blank``. Empty input produces no packages. Invalid UTF-8 is preserved in payloads and percent-encoded in
    URLs.

    Each task attempt writes to unique file names, and only packages from successful attempts are returned. Read the
    returned paths instead of listing the output directory, which may contain files from failed attempts.
    """
    payloads_df = pages.selectExpr(
        "bigint(page_id)", "binary(string(url))", "binary(coalesce(string(html), ''))"
    )
    payloads_df = payloads_df.toDF("page_id", "url", "payload").withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    duplicates_df = stage(
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    now, output_dir = datetime.now(UTC), Folder(pages.sparkSession, output_dir).resolve(
        "."
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        fs, path = resolve_file_system(output_dir)
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}") as sink, zipfile.ZipFile(
                sink, "w"
            ) as package:
                n_records = _write_package(
                    package, chain([first_row], rows), now, package_bytes
                )
            yield {"package": f"{output_dir}/{name}", "n_records": n_records}

    records_df = splittable_join(payloads_df, duplicates_df, ["content"], "left")
    return stage(
        map_rows(records_df, write_partition, "package string, n_records long")
    )


def _write_package(
    package: zipfile.ZipFile, pages: Iterable[dict], now: datetime, max_bytes: int
) -> int:
    """Write pages until the archive or its index reaches ``max_bytes``, then the index, page list and manifest."""
    date = f"{now:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{now:%Y%m%d%H%M%S}"
    index = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for page in pages:
            url = quote(page["url"] or "about:blank", safe=string.punctuation)
            record = zlib.compress(_record(page, url, date), 1, 16 + zlib.MAX_WBITS)
            entry = {
                "url": url,
                "filename": ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode())
            page_list.append({"url": url, "ts": date})
            yield record
            offset = offset + len(record)
            index_bytes = index_bytes + len(index[-1])
            if max(offset, index_bytes) >= max_bytes:
                return

    resources = [
        _write_zip_member(package, f"archive/{ARCHIVE_NAME}", iter_records()),
        _write_zip_member(package, "indexes/index.cdxj", sorted(index)),
        _write_zip_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(line)}\n".encode() for line in page_list),
        ),
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index)


def _write_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT key (reversed host labels, then the path), so pages from the same site sort together."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"


def _record(page: dict, url: str, date: str) -> bytes:
    is_revisit = (
        None not in (page["page_id"], page["response_id"])
        and page["page_id"] != page["response_id"]
    )
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["response_id"], page["content"])
            if is_revisit
            else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
