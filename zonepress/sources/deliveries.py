"""Read transfer files from the ``transfer_file`` table or directly from a delivery path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from zonepress.functions.sql import let, literal
from zonepress.model.capture import TRANSFER_FILE
from zonepress.sources.files import Folder
from zonepress.sources.tables import Source, open_tables, table_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_NAME = "substring_index(path, '/', -1)"


def open_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's ``transfer_file`` table, falling back to the raw files for a path without that table."""
    if isinstance(source, str) and not Folder(
        spark, table_path(source, TRANSFER_FILE)
    ).exists("."):
        return read_transfer_files(spark, source)
    return open_tables(spark, source)["transfer_file"]


def read_transfer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, or every file in a folder regardless of name, as ``transfer_file`` rows.

    Spark skips empty files and files whose names it treats as hidden. These are added from the directory listing
    with empty content, so they are rejected instead of silently dropped.
    """
    folder = Folder(spark, path)
    files = spark.read.load(path, "binaryFile", _BINARY_FILE_SCHEMA)
    listing = [(entry.rpartition("/")[2], entry) for entry in folder.entries()]
    listing_df = spark.createDataFrame(listing, "name string, at string")
    skipped_entries = listing_df.join(
        files.selectExpr(f"{_FILE_NAME} AS name"), "name", "left_anti"
    ).collect()
    if skipped_files := [
        (row.at, *status, b"")
        for row in skipped_entries
        if (status := folder.file_status(row.at))
    ]:
        files = files.union(spark.createDataFrame(skipped_files, _BINARY_FILE_SCHEMA))
    return _as_transfer_files(files)


def watch_transfer_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream new files from a folder. Files must be placed there atomically and be neither empty nor hidden."""
    return _as_transfer_files(reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA))


def _as_transfer_files(files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the ``transfer_file`` schema, using the modification time as ``sent_at``."""
    return files.selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime, length), 1) AS file_id",
        f"{_FILE_NAME} AS file_name",
        "modificationTime AS sent_at",
        "CAST(NULL AS string) AS sender",
        f"{_decode_content_sql()} AS xml_text",
    )


def _decode_content_sql() -> str:
    """Build SQL that decodes ``content`` based on its byte order mark or XML declaration.

    The result is null if the bytes are invalid in the detected encoding.
    """

    def decode_utf16_sql(byte_order: str, unit_template: str) -> str:
        bmp, high, low = (
            unit_template.format(byte)
            for byte in (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]")
        )
        return rf"IF(bytes RLIKE r'(?s)\A(?:{bmp}|{high}{low})*+\z', decode(content, 'UTF-16{byte_order}'), NULL)"

    declares_encoding = (
        r"""bytes RLIKE r'(?i)\A<\?xml[^>]*encoding\s*=\s*.({})\W'""".format
    )
    c1_bytes = bytes(range(0x80, 0xA0))
    cp1252_mapping = ", ".join(
        literal(c1_bytes.decode(encoding, "replace"))
        for encoding in ("latin-1", "cp1252")
    )
    decode_expr = rf"""CASE
        WHEN bytes RLIKE r'\A(\xFE\xFF|\x00<)' THEN {decode_utf16_sql("BE", "{}.")}
        WHEN bytes RLIKE r'\A(\xFF\xFE|<\x00)' THEN {decode_utf16_sql("LE", ".{}")}
        WHEN {declares_encoding("ISO-8859-1|latin-?1")} THEN bytes
        WHEN {declares_encoding("windows-1252|cp1252")} THEN translate(bytes, {cp1252_mapping})
        ELSE try_validate_utf8(string(content))
    END"""
    return let("bytes", "decode(content, 'ISO-8859-1')", decode_expr)
