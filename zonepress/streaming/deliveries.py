"""Streaming jobs over incoming ``transfer_file`` rows.

Files can arrive months late and must never be dropped, so there is no watermark. To keep state small, the XML text
is reduced to a validation outcome, a length or a hash before the first stateful operator. Each job stores its table
and checkpoint under ``target``, resumes from there, and gives the same result for any arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.datasets import DATASET_NAME_EXPR
from zonepress.functions.delivered import child_values, project_objects
from zonepress.model.capture import LEGAL_DOCUMENT, TRANSFER_FILE
from zonepress.model.logs import IMPORT_LOG
from zonepress.model.tables import Table
from zonepress.operators.parsing import prepare_for_parsing
from zonepress.operators.validation import accepted, with_outcome
from zonepress.plans.imports import import_deliveries, count_stored_rows
from zonepress.sources.deliveries import watch_transfer_files
from zonepress.sources.store import TableStore, replace, upsert
from zonepress.sources.tables import open_tables
from zonepress.streaming.runner import (
    Pace,
    create_file_reader,
    materialize_aggregate,
    read_stream,
    run_stream,
)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"

_REGISTER_FIELDS = [
    LEGAL_DOCUMENT[name]
    for name in (
        "titel",
        "offiziellenr",
        "rechtsstatus",
        "publiziertab",
        "rechtsvorschrift",
    )
]

DOCUMENT_REGISTER = Table.of(
    "document_register",
    key=("t_datasetname", "t_ili_tid"),
    t_datasetname="string",
    t_ili_tid="string",
    file_id="bigint",
    **{field.name: field.type for field in _REGISTER_FIELDS},
    first_sent_at="timestamp",
    n_files="bigint",
)

DISTINCT_FILES = Table.of(
    "distinct_file",
    key=("file_name", "text_sha256"),
    first_file_id="bigint",
    file_name="string",
    text_sha256="string",
    first_sent_at="timestamp",
    n_sent="bigint",
)

WEEKLY_INTAKE = Table.of(
    "weekly_intake",
    key=("week_start", "outcome"),
    week_start="date",
    outcome="string",
    n_files="bigint",
    n_bytes="bigint",
)

DELIVERY_DAYS = Table.of(
    "delivery_day",
    key=("t_datasetname", "day"),
    t_datasetname="string",
    day="date",
    first_sent_at="timestamp",
    last_file="struct<sent_at: timestamp, file_id: bigint>",
    n_files="bigint",
)


def _read_delivery_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    return prepare_for_parsing(
        read_stream(spark, source, TRANSFER_FILE, pace),
        open_tables(spark, source)["transfer_file"],
    )


def stream_import_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    inbox: str | None = None,
) -> DataFrame:
    """Import files as they arrive, keeping the latest valid file of each municipality loaded.

    If ``inbox`` is set, transfer files are streamed from that folder instead of the table. Returns one row per
    municipality with the loaded file and the counts of stored objects, accepted files and rejected files.
    """
    store = TableStore(spark, target)
    enum_codes_df = open_tables(spark, source)["enum_code"]

    def import_batch(batch_df: DataFrame, _: int) -> None:
        import_deliveries(batch_df, enum_codes_df, store)

    if inbox:
        stream_df = watch_transfer_files(create_file_reader(spark, pace), inbox)
    else:
        stream_df = read_stream(spark, source, TRANSFER_FILE, pace)
    run_stream(
        stream_df.writeStream.foreachBatch(import_batch), store.root, "import", pace
    )
    files_df = (
        store.read(IMPORT_LOG)
        .filter("status != 'bad_name'")
        .unionByName(count_stored_rows(store), allowMissingColumns=True)
    )
    return files_df.groupBy("t_datasetname").agg(
        F.expr("max(file_id) FILTER (WHERE status = 'current') AS file_id"),
        F.expr("max(sent_at) FILTER (WHERE status = 'current') AS sent_at"),
        F.expr("coalesce(sum(n_rows), 0) AS n_objects"),
        F.expr("count_if(status IN ('current', 'superseded')) AS n_accepted"),
        F.expr("count_if(status = 'invalid') AS n_rejected"),
    )


def stream_upsert_documents(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest version of every legal document delivered in an accepted file into the document register."""
    files_df = _read_delivery_stream(spark, source, pace)
    documents_expr = project_objects(
        LEGAL_DOCUMENT, "o._TID AS t_ili_tid", *child_values(_REGISTER_FIELDS)
    )
    version_columns = ", ".join(
        ["file_id", *(field.name for field in _REGISTER_FIELDS)]
    )
    register_df = (
        accepted(
            files_df,
            open_tables(spark, source)["enum_code"],
            f"{documents_expr} AS documents",
        )
        .selectExpr("file_id", "t_datasetname", "sent_at", "inline(documents)")
        .groupBy("t_datasetname", "t_ili_tid")
        .agg(
            F.expr(
                f"max_by(struct({version_columns}), struct(sent_at, file_id)) AS newest"
            ),
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("count(*) AS n_files"),
        )
        .select("t_datasetname", "t_ili_tid", "newest.*", "first_sent_at", "n_files")
    )
    return materialize_aggregate(
        register_df,
        "update",
        upsert,
        TableStore(spark, target),
        DOCUMENT_REGISTER,
        pace,
    )


def stream_resent_files(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate files by name and content hash, recording the first delivery and the delivery count of each."""
    distinct_files_df = (
        read_stream(spark, source, TRANSFER_FILE, pace)
        .selectExpr(
            "file_id", "file_name", "sent_at", "sha2(xml_text, 256) AS text_sha256"
        )
        .dropDuplicates(["file_id"])
        .groupBy("file_name", "text_sha256")
        .agg(
            F.expr("min(struct(sent_at, file_id)).file_id AS first_file_id"),
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("count(*) AS n_sent"),
        )
    )
    return materialize_aggregate(
        distinct_files_df,
        "update",
        upsert,
        TableStore(spark, target),
        DISTINCT_FILES,
        pace,
    )


def stream_weekly_deliveries(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate file and byte counts by validation outcome and week. Weeks start on Monday in UTC."""
    files_df = _read_delivery_stream(spark, source, pace)
    files_df = files_df.selectExpr(
        "*", "coalesce(octet_length(xml_text), 0) AS n_bytes"
    )
    weekly_df = (
        with_outcome(files_df, open_tables(spark, source)["enum_code"])
        .selectExpr(
            "file_id",
            f"date_sub({_UTC_DAY}, weekday({_UTC_DAY})) AS week_start",
            "outcome",
            "n_bytes",
        )
        .dropDuplicates(["file_id"])
        .groupBy("week_start", "outcome")
        .agg(F.expr("count(*) AS n_files"), F.expr("sum(n_bytes) AS n_bytes"))
    )
    return materialize_aggregate(
        weekly_df, "complete", replace, TableStore(spark, target), WEEKLY_INTAKE, pace
    )


def stream_delivery_sessions(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each municipality's files. A gap of more than 24 hours ends a session of corrections.

    Files from the same UTC day always share a session, so the stream pre-aggregates to one row per municipality and
    day. Sessions are derived from those rows, so their cost is bounded by the number of days, not the number of files.
    """
    daily_df = (
        read_stream(spark, source, TRANSFER_FILE, pace)
        .selectExpr("file_id", "sent_at", DATASET_NAME_EXPR)
        .dropDuplicates(["file_id"])
        .groupBy("t_datasetname", F.expr(f"{_UTC_DAY} AS day"))
        .agg(
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("max(struct(sent_at, file_id)) AS last_file"),
            F.expr("count(*) AS n_files"),
        )
    )
    window_spec = "OVER (PARTITION BY t_datasetname ORDER BY day)"
    gap_micros = f"unix_micros(first_sent_at) - unix_micros(lag(last_file.sent_at) {window_spec})"
    return (
        materialize_aggregate(
            daily_df, "update", upsert, TableStore(spark, target), DELIVERY_DAYS, pace
        )
        .selectExpr("*", f"{gap_micros} > {24 * 3600 * 10**6} AS after_pause")
        .selectExpr("*", f"count_if(after_pause) {window_spec} AS session_no")
        .groupBy("t_datasetname", "session_no")
        .agg(
            F.expr("min(first_sent_at) AS first_sent_at"),
            F.expr("max(last_file).sent_at AS last_sent_at"),
            F.expr("max(last_file).file_id AS last_file_id"),
            F.expr("sum(n_files) AS n_files"),
        )
        .drop("session_no")
    )
