"""Import jobs that load deliveries into the capture tables, replacing each municipality's data in full."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.datasets import DATASET_NAME_EXPR, NAME_VERDICT_EXPR
from zonepress.functions.sql import literal_map, literal_list
from zonepress.model.capture import CAPTURE_TABLES, ENUM_CODE
from zonepress.model.logs import ACCEPTED_FILES, IMPORT_LOG, LOST_CONTENT, REFUSED_FILES
from zonepress.model.publication import FEATURE_TABLES
from zonepress.operators.joins import union_all
from zonepress.operators.large_files import PART_CHARS, LargeFile
from zonepress.operators.objects import to_capture_rows, extract_capture_rows
from zonepress.operators.parsing import filter_new_files, parse, prepare_for_parsing
from zonepress.operators.validation import N_OBJECTS, with_outcome
from zonepress.plans.publication import build_all_changes
from zonepress.session import run_concurrently
from zonepress.sources.deliveries import open_deliveries, read_transfer_files
from zonepress.sources.lazy import LazyTables
from zonepress.sources.store import (
    DESTINATION,
    Change,
    TableStore,
    append,
    replace,
    upsert,
)
from zonepress.sources.tables import Source, open_tables, table_path


def open_capture_store(
    spark: SparkSession, source: Source, target: str | None = None
) -> TableStore:
    """Open the store at ``target``, initializing it from ``source`` if it has no capture tables yet."""
    store = TableStore(spark, target)
    initial_tables = [*CAPTURE_TABLES.values(), ENUM_CODE]
    if any(store.has(table) for table in (*initial_tables, IMPORT_LOG)):
        return store
    if isinstance(source, str) and not TableStore(spark, source).commit_no:
        return store.adopt(
            {table: table_path(source, table) for table in initial_tables}
        )
    tables = open_tables(spark, source)
    return store.commit(
        *(
            replace(tables[table.name], table)
            for table in initial_tables
            if table.name in tables
        )
    )


def import_deliveries(
    files: DataFrame, codes: DataFrame, store: TableStore, run_no: int | None = None
) -> TableStore:
    """Import the files that are not yet in the store's import log.

    Each file's name and content are validated; rejected files are stored in full with the reason. Only the latest
    accepted file per municipality is loaded, and only if it is newer than the currently loaded one. It replaces the
    municipality's rows in all ten capture tables; content that they cannot store is recorded in ``lost_content``.

    Rows, log entries and rejected files are committed atomically, so a failed run changes nothing, and the import is
    idempotent. ``run_no`` identifies the run in the log and defaults to the next run number.
    """
    new_files = prepare_for_parsing(files)
    if store.has(IMPORT_LOG):
        new_files = filter_new_files(new_files, store.read(IMPORT_LOG))
    validation_change, next_key = run_concurrently(
        store.spark,
        lambda: store.prepare(_validate_files(new_files, codes)),
        lambda: _get_next_key(store),
    )
    return _commit_import(
        store, validation_change, partial(_load_files, files), next_key, run_no
    )


def import_large_file(
    path: str, codes: DataFrame, store: TableStore, part_chars: int = PART_CHARS
) -> TableStore:
    """Import one large file from the file system in chunks, so that each task holds only a few chunks in memory.

    The validation result and rows match :func:`import_deliveries`, but a rejected file's text is not stored.
    """
    input_files = (
        read_transfer_files(store.spark, path)
        .drop("xml_text")
        .selectExpr("*", DATASET_NAME_EXPR)
    )
    new_files = input_files.selectExpr("*", f"{NAME_VERDICT_EXPR} AS reason").join(
        store.read(IMPORT_LOG), "file_id", "left_anti"
    )
    if len(file_rows := new_files.take(2)) > 1:
        raise IsADirectoryError(
            f"large files are imported one by one, and {path} holds several"
        )
    if not file_rows:
        return store

    outcome = "bad_name"
    reason = file_rows[0].reason
    n_keys = None
    if reason == "ok":
        file = LargeFile(store.spark, path, codes, part_chars)
        reason = file.refusal()
        n_keys = file.n_baskets + file.n_objects
        outcome = "invalid" if reason else "accepted"

    def load_rows(winners: list[Row], first_keys: list[int]) -> DataFrame:
        keys = dict(
            winners[0].asDict(),
            first_basket=first_keys[0],
            first_object=first_keys[0] + file.n_baskets,
        )
        return to_capture_rows(
            file.linked_objects().withColumns(
                {name: F.lit(key) for name, key in keys.items()}
            )
        )

    destination = REFUSED_FILES if reason else ACCEPTED_FILES
    validation_result = {
        "outcome": outcome,
        "reason": reason,
        "n_keys": n_keys,
        DESTINATION: destination.name,
    }
    validated_files = new_files.withColumns(
        {name: F.lit(value) for name, value in validation_result.items()}
    )
    return _commit_import(
        store,
        store.prepare(append(validated_files, ACCEPTED_FILES, REFUSED_FILES)),
        load_rows,
        _get_next_key(store),
    )


def _commit_import(
    store: TableStore,
    validation_change: Change,
    load_rows: Callable[[list[Row], list[int]], DataFrame],
    next_key: int,
    run_no: int | None = None,
) -> TableStore:
    """Log the validated files and load those that are now their municipality's latest, each with its own key range."""
    validated_files = validation_change.rows
    current_files = store.read(IMPORT_LOG).filter("status = 'current'")
    latest_files = _get_latest_files(validated_files, current_files)
    if not latest_files and validated_files.isEmpty():
        return store

    run_no = run_no or store.facts.get("last_run_no", 0) + 1
    *first_keys, next_key = accumulate(
        (file.n_keys for file in latest_files), initial=next_key
    )
    changes = [
        validation_change,
        upsert(
            _build_log_entries(validated_files, current_files, latest_files, run_no),
            IMPORT_LOG,
        ),
    ]
    if latest_files:
        changes.append(
            _route_to_tables(
                load_rows(latest_files, first_keys),
                [file.t_datasetname for file in latest_files],
            )
        )
    return store.commit(*changes, last_run_no=run_no, next_key=next_key)


def _validate_files(files: DataFrame, codes: DataFrame) -> Change:
    """Validate and deduplicate files, routing each to accepted or rejected. Only rejected files keep their text."""
    validated_files = with_outcome(files, codes).selectExpr(
        "file_id",
        "file_name",
        "t_datasetname",
        "sent_at",
        "sender",
        "outcome",
        "reason",
        f"array_size(baskets) + {N_OBJECTS} AS n_keys",
        "IF(outcome = 'accepted', NULL, xml_text) AS xml_text",
        f"IF(outcome = 'accepted', '{ACCEPTED_FILES.name}', '{REFUSED_FILES.name}') AS {DESTINATION}",
    )
    return append(
        validated_files.dropDuplicates(["file_id"]), ACCEPTED_FILES, REFUSED_FILES
    )


def _get_next_key(store: TableStore) -> int:
    """Return a key above all keys ever used. Foreign keys count too, so a dangling one never matches a new row."""
    if "next_key" in store.facts:
        return store.facts["next_key"]
    key_dfs = []
    for table in filter(store.has, CAPTURE_TABLES.values()):
        key_columns = ["t_id", "t_basket", *(field.name for field in table.references)]
        key_dfs.append(store.read(table).select(F.greatest(*key_columns).alias("key")))
    return (
        union_all(key_dfs).selectExpr("greatest(max(key), 0) + 1").first()[0]
        if key_dfs
        else 1
    )


def _get_latest_files(
    validated_files: DataFrame, current_files: DataFrame
) -> list[Row]:
    """Collect new files that are their municipality's latest. The municipality number range bounds the result size."""
    candidates = validated_files.filter("outcome = 'accepted'").unionByName(
        current_files, allowMissingColumns=True
    )
    latest = candidates.groupBy("t_datasetname").agg(
        F.expr("max(struct(sent_at, file_id, n_keys)) AS latest")
    )
    is_new = "latest.n_keys IS NOT NULL"
    return sorted(
        latest.filter(is_new)
        .select("t_datasetname", "latest.file_id", "latest.n_keys")
        .collect()
    )


def _build_log_entries(
    validated_files: DataFrame,
    current_files: DataFrame,
    winners: list[Row],
    run_no: int,
) -> DataFrame:
    """Build log entries for the new files, plus updated entries for the loaded files that they supersede."""
    loaded_file_ids = literal_list([file.file_id for file in winners] or [None])
    replaced_datasets = literal_list([file.t_datasetname for file in winners] or [None])
    status_expr = f"""CASE
        WHEN file_id IN ({loaded_file_ids}) THEN 'current'
        WHEN outcome = 'accepted' THEN 'superseded'
        ELSE outcome
    END"""
    new_entries = validated_files.selectExpr(
        "*", f"{run_no} AS run_no", f"{status_expr} AS status"
    ).select(*IMPORT_LOG.columns)
    return new_entries.unionByName(
        current_files.filter(f"t_datasetname IN ({replaced_datasets})").withColumn(
            "status", F.lit("superseded")
        )
    )


def _load_files(
    files: DataFrame, winners: list[Row], first_keys: list[int]
) -> DataFrame:
    """Re-parse the files selected for loading, this time with geometries, and return their capture rows."""
    first_key_by_file_id = {file.file_id: key for file, key in zip(winners, first_keys)}
    first_key_expr = (
        f"bigint({literal_map(first_key_by_file_id)}[file_id]) AS first_key"
    )
    selected_files = files.filter(
        f"file_id IN ({literal_list(first_key_by_file_id)})"
    ).dropDuplicates(["file_id"])
    parsed = parse(
        selected_files.selectExpr(
            "file_id", DATASET_NAME_EXPR, first_key_expr, "xml_text"
        ),
        with_geometry=True,
    )
    return extract_capture_rows(parsed, sum(file.n_keys for file in winners))


def _route_to_tables(rows: DataFrame, datasets: list[str]) -> Change:
    """Route rows to the ten capture tables and ``lost_content``, replacing the given municipalities' data."""
    destinations_expr = f"""CASE
        WHEN table_name NOT IN ({literal_list(CAPTURE_TABLES)}) THEN array('{LOST_CONTENT.name}')
        WHEN unreadable_geometry IS NOT NULL THEN array(table_name, '{LOST_CONTENT.name}')
        ELSE array(table_name)
    END"""
    routed = rows.selectExpr("*", f"explode({destinations_expr}) AS {DESTINATION}")
    return replace(routed, *CAPTURE_TABLES.values(), LOST_CONTENT, datasets=datasets)


def count_stored_rows(store: TableStore) -> DataFrame:
    """Count the stored rows per capture table and municipality as ``n_rows``."""
    stored = store.read_across(CAPTURE_TABLES.values(), "t_datasetname")
    return stored.groupBy("table_name", "t_datasetname").agg(
        F.expr("count(*) AS n_rows")
    )


def _imported(
    spark: SparkSession, source: Source, target: str | None, deliveries: Source | None
) -> TableStore:
    files = open_deliveries(spark, deliveries or source)
    return import_deliveries(
        files,
        open_tables(spark, source)["enum_code"],
        open_capture_store(spark, source, target),
    )


def import_replace_datasets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    deliveries: Source | None = None,
) -> DataFrame:
    """Import deliveries into the capture tables at ``target``, initializing them from ``source`` if they are new.

    ``deliveries`` is a transfer file, a directory of them or a source with a deliveries table; default is ``source``.
    Returns the row count per table and municipality, with the source file ID for imported data.
    """
    store = _imported(spark, source, target, deliveries)
    current_files = (
        store.read(IMPORT_LOG)
        .filter("status = 'current'")
        .select("t_datasetname", "file_id")
    )
    counts = count_stored_rows(store).join(current_files, "t_datasetname", "left")
    return counts.select("table_name", "t_datasetname", "n_rows", "file_id")


def import_and_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    deliveries: Source | None = None,
) -> DataFrame:
    """Run the full pipeline: validate files, replace the delivered municipalities and rebuild the publication.

    Capture and publication tables are both stored at ``target``. The two steps commit separately, and rerunning
    after a failure in either produces the same tables. Returns summary columns of all layers' published features.
    """
    store = _imported(spark, source, target, deliveries)
    store.commit(*build_all_changes(LazyTables(store.read)))
    columns = (
        "bfs_nr",
        "t_ili_tid",
        "rechtsstatus",
        "publiziertab",
        "typ_kt",
        "plan_titel",
        "dok_titel",
    )
    return store.read_across(FEATURE_TABLES.values(), *columns).withColumnRenamed(
        "table_name", "layer"
    )
