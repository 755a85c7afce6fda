"""Tests for WACZ web archive packages: round trips and reading packages written by Python's zipfile module."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm import jobs, zip_directory
from zonepress.llm.archiving import write_packages
from zonepress.llm.web_archives import (
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def read_all_records(packages_df):
    return read_records(read_index(list_members(packages_df)))


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data, compression in members:
            package.writestr(name, data, compression)
    return buffer.getvalue()


def make_resource_record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(body)}"
    return f"{header}\r\n\r\n{body}\r\n\r\n".encode()


@pytest.mark.parametrize(
    "wide_from", [2**31, 40, 0], ids=["plain", "partly ZIP64", "ZIP64"]
)
def test_lists_members_of_standard_and_zip64_directories(monkeypatch, wide_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", wide_from)
    contents = {"a": b"short", "ä/b": b"x" * 100, "empty": b"", "c": b"last"}
    data = make_zip(
        [(*member, zipfile.ZIP_STORED) for member in contents.items()],
        b"PK\x05\x06" + b" misleading" * 4,
    )
    assert (b"PK\x06\x06" in data) == (wide_from < 2**31)
    members = zip_directory.iter_members(pa.BufferReader(data))
    assert {
        name: data[offset : offset + size] for name, _, offset, size in members
    } == contents


def test_lists_members_beyond_16_bit_entry_limit():
    data = make_zip((str(n), b"", zipfile.ZIP_STORED) for n in range(66_000))
    assert sum(1 for _ in zip_directory.iter_members(pa.BufferReader(data))) == 66_000


@pytest.mark.parametrize("kept", [slice(0), slice(-5), slice(20, None)])
def test_rejects_truncated_package(kept):
    with pytest.raises(ValueError):
        list(
            zip_directory.iter_members(
                pa.BufferReader(make_zip([("a", b"text", zipfile.ZIP_STORED)])[kept])
            )
        )


def test_reads_third_party_package_with_compressed_indexes_and_invalid_entries(
    table, tmp_path
):
    plain = make_resource_record("http://a.example/", "first")
    gzipped = gzip.compress(make_resource_record("http://b.example/", "second"))

    def make_index_line(url, filename, offset, length):
        entry = {
            "url": url,
            "filename": filename,
            "offset": str(offset),
            "length": length,
        }
        return f"key 20240101000000 {json.dumps(entry)}\n".encode()

    valid_lines = make_index_line("a", "a.warc", 4, len(plain)) + make_index_line(
        "b", "b.warc.gz", 0, len(gzipped)
    )
    invalid_lines = (
        make_index_line("cut", "b.warc.gz", 0, 30)
        + make_index_line("beyond", "a.warc", 5, len(plain))
        + make_index_line("lost", "c.warc", 0, 9)
    )
    members = [
        ("archive/a.warc", b"junk" + plain, zipfile.ZIP_STORED),
        ("archive/b.warc.gz", gzipped, zipfile.ZIP_STORED),
        (
            "indexes/one.cdx.gz",
            gzip.compress(b"!meta\n" + valid_lines) + gzip.compress(invalid_lines),
            zipfile.ZIP_STORED,
        ),
        ("indexes/two.cdxj", valid_lines * 20_000, zipfile.ZIP_DEFLATED),
    ]
    (path := tmp_path / "foreign.wacz").write_bytes(make_zip(members))
    records_df = read_all_records(
        table([(str(path),), (str(path),), (None,)], "package string")
    )
    expected = [
        ("http://a.example/", "first", False),
        ("http://b.example/", "second", False),
    ]
    expected += [(url, None, True) for url in ("cut", "beyond", "lost")]
    assert_rows(
        records_df.selectExpr("url", "string(payload)", "error IS NOT NULL"), expected
    )


def test_edge_case_pages_round_trip(table, target):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_prose(500_000, 1),
        "same",
        "same",
        "same",
    ]
    pages = [
        (n, [None, "http://é.example/a b\r\nc"][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    pages += [pages[-1], (None, "", "same")]
    packages_df = write_packages(
        table([(*page, 0) for page in pages], f"{PAGES_SCHEMA}, payload int"),
        target,
        package_bytes=900,
    )
    assert packages_df.count() > 3
    for row in packages_df.collect():
        with zipfile.ZipFile(row.package.removeprefix("file:")) as package:
            assert (
                gzip.decompress(package.read("archive/pages.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == row.n_records
            )

    original_ids = {
        0: 1,
        len(htmls) - 3: len(htmls) - 1,
        len(htmls) - 2: len(htmls) - 1,
    }
    expected = [
        (n, n in original_ids, original_ids.get(n, n), html or "")
        for n, _, html in pages
    ]
    records_df = resolve_revisits(read_all_records(packages_df), "page_id", "payload")
    columns = [
        "bigint(page_id)",
        "record_type = 'revisit'",
        "bigint(original.page_id)",
        "string(original.payload)",
    ]
    assert_rows(records_df.selectExpr(*columns), expected)


def test_small_payloads_skip_deduplication_and_index_can_be_filtered_by_url(
    table, target
):
    pages_df = table(
        [(n, f"http://site.example/{n}", "tiny") for n in range(5)], PAGES_SCHEMA
    )
    index_df = read_index(
        list_members(write_packages(pages_df, target, min_revisit_bytes=5))
    )
    assert_rows(
        read_records(index_df.filter("url LIKE '%/3'")).select(
            "page_id", "record_type"
        ),
        [("3", "response")],
    )


def test_archives_invalid_utf8_bytes(table, target):
    # Synthetic page encoded in Latin-1.
    page_df = table(
        [(1, b"http://a.example/caf\xe9", b"caf\xe9")],
        "page_id long, url binary, html binary",
    )
    records_df = read_all_records(
        write_packages(
            page_df.selectExpr("page_id", "string(url)", "string(html)"), target
        )
    )
    assert_rows(
        records_df.selectExpr("url", "hex(payload)"),
        [("http://a.example/caf%E9", "636166E9")],
    )


def test_empty_input_yields_no_records(table, target):
    assert (
        read_all_records(write_packages(table([], PAGES_SCHEMA), target)).collect()
        == []
    )


def test_archive_report_on_sample_with_duplicate_payloads(
    spark, sample_rows, table, tmp_path
):
    pages = [(row["page_id"], row["url"], row["html"]) for row in sample_rows("pages")]
    pages += [(-page_id - 1, url, html) for page_id, url, html in pages[::3]]
    table(pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows(jobs.archive_report(spark, str(tmp_path)), expected)
