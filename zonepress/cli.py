"""Command-line interface. Run ``python -m zonepress --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from zonepress.jobs import JOBS
from zonepress.model.capture import CAPTURE_TABLES
from zonepress.model.logs import (
    ACCEPTED_FILES,
    FINDINGS,
    IMPORT_AUDIT,
    IMPORT_LOG,
    LOST_CONTENT,
    REFUSED_FILES,
)
from zonepress.model.publication import PUBLIC_NAMES, PUBLICATION_TABLES, QUARANTINE
from zonepress.plans.database_transfer import transfer_publication
from zonepress.plans.deliveries import import_validate_files
from zonepress.plans.imports import (
    open_capture_store,
    import_and_publish,
    import_large_file,
    import_replace_datasets,
)
from zonepress.plans.json_updates import rebuild_json, republish_json_municipality
from zonepress.plans.publication import count_published_rows, rebuild_publication
from zonepress.plans.republication import publish_municipality
from zonepress.session import build_session
from zonepress.sources.database import Database
from zonepress.sources.deliveries import open_deliveries
from zonepress.sources.store import TableStore
from zonepress.sources.tables import open_tables

STORED_TABLES = {
    **PUBLICATION_TABLES,
    **CAPTURE_TABLES,
    **{
        table.name: table
        for table in (
            IMPORT_LOG,
            REFUSED_FILES,
            FINDINGS,
            LOST_CONTENT,
            IMPORT_AUDIT,
            QUARANTINE,
        )
    },
}

MAX_SHOWN_ROWS = 40

# Exit codes: 1 if a file was rejected, 2 if the command could not be run as specified.
REFUSED, UNUSABLE = 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except (AnalysisException, SparkRuntimeException, OSError) as error:
        return _report_usage_error(str(error).splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "zonepress", description="Import, check and publish municipal land-use plans."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, requires_source: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_source:
            subparser.add_argument(
                "--source",
                required=True,
                help="folder of <table>.parquet, or a table store",
            )
        return subparser

    deliveries_help = (
        "a transfer file, a folder of them, or a folder with transfer_file.parquet"
    )
    subparser = add_command("validate", _validate)
    subparser.add_argument("deliveries", help=deliveries_help)
    subparser.add_argument("--target", help="table store that receives the findings")

    subparser = add_command("import", _import)
    subparser.add_argument("deliveries", help=deliveries_help)
    subparser.add_argument(
        "--target",
        required=True,
        help="table store with the capture tables; starts as --source if new",
    )
    mode = subparser.add_mutually_exclusive_group()
    mode.add_argument(
        "--large",
        action="store_true",
        help="read one file in parts, because no task can hold it",
    )
    mode.add_argument(
        "--publish",
        action="store_true",
        help="then rebuild the publication in the same store",
    )

    subparser = add_command("publish", _publish)
    subparser.add_argument(
        "--target", required=True, help="table store with the publication tables"
    )
    subparser.add_argument(
        "--municipality", type=int, help="replace this municipality only"
    )
    subparser.add_argument(
        "--schema", help="name the tables in this schema of the session's catalog"
    )
    scope = subparser.add_mutually_exclusive_group()
    scope.add_argument(
        "--json",
        action="store_true",
        help="fill the feature tables with document cascades as JSON",
    )
    scope.add_argument(
        "--strict",
        action="store_true",
        help="fail if a text is too long for its column",
    )

    subparser = add_command("transfer", _transfer, requires_source=False)
    subparser.add_argument(
        "settings",
        type=Path,
        help='JSON file with the "source" and the "target" database',
    )

    output_help = (
        "new folder for all rows as plain Parquet; without it the first rows are shown"
    )
    subparser = add_command("run", _run)
    subparser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'list'"
    )
    subparser.add_argument("--target", help="where a job that writes keeps its tables")
    subparser.add_argument("--output", help=output_help)

    subparser = add_command("read", _read, requires_source=False)
    subparser.add_argument("store", help="a table store")
    subparser.add_argument(
        "table", choices=STORED_TABLES, metavar="TABLE", help=", ".join(STORED_TABLES)
    )
    subparser.add_argument("--output", help=output_help)

    subparser = add_command("compact", _compact, requires_source=False)
    subparser.add_argument("store", help="a table store")

    add_command("list", _list, requires_source=False)
    return parser


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_SHOWN_ROWS, truncate=60)


def _report_usage_error(message: str) -> int:
    print(f"zonepress: {message}", file=sys.stderr)
    return UNUSABLE


def _validate(options: argparse.Namespace) -> int | None:
    """Validate transfer files without loading them. Exits with 1 if any is invalid."""
    spark = build_session()
    target = TableStore(spark, options.target).root
    results_df = import_validate_files(
        spark, options.source, target, options.deliveries
    )
    if results_df.isEmpty():
        return _report_usage_error(f"no transfer files at {options.deliveries}")
    _write_or_show(results_df.groupBy("valid").count())
    if results_df.filter("NOT valid").isEmpty():
        return None
    _write_or_show(TableStore(spark, target).read(FINDINGS).drop("file_id"))
    return REFUSED


def _import(options: argparse.Namespace) -> int | None:
    """Replace the delivered municipalities in the capture tables. Exits with 1 if any file is rejected."""
    spark = build_session()
    deliveries_df = open_deliveries(spark, options.deliveries)
    if deliveries_df.isEmpty():
        return _report_usage_error(f"no transfer files at {options.deliveries}")
    if options.large:
        enum_codes_df = open_tables(spark, options.source)["enum_code"]
        import_large_file(
            options.deliveries,
            enum_codes_df,
            open_capture_store(spark, options.source, options.target),
        )
    else:
        job = import_and_publish if options.publish else import_replace_datasets
        job(spark, options.source, options.target, options.deliveries)
    log_df = (
        TableStore(spark, options.target)
        .read(IMPORT_LOG)
        .join(deliveries_df, "file_id", "left_semi")
    )
    _write_or_show(log_df.groupBy("status").count())
    rejected_df = log_df.filter("reason IS NOT NULL").select(
        "file_name", "status", "reason"
    )
    if rejected_df.isEmpty():
        return None
    _write_or_show(rejected_df)
    return REFUSED


def _publish(options: argparse.Namespace) -> int | None:
    """Rebuild the publication tables from the capture tables, partitioned by municipality."""
    spark = build_session()
    bfs_nr = options.municipality
    if options.strict and bfs_nr is not None:
        return _report_usage_error(
            "--strict checks a whole publication, not one municipality"
        )
    if options.schema:
        TableStore(spark, options.target).expose(options.schema, PUBLIC_NAMES)
    if bfs_nr is not None:
        job = republish_json_municipality if options.json else publish_municipality
        counts_df = count_published_rows(
            job(spark, options.source, options.target, bfs_nr)
        ).filter(f"bfs_nr = {bfs_nr}")
    elif options.json:
        counts_df = count_published_rows(
            rebuild_json(spark, options.source, options.target)
        )
    else:
        counts_df = count_published_rows(
            rebuild_publication(spark, options.source, options.target, options.strict)
        )
    _write_or_show(
        counts_df.groupBy("table_name")
        .sum("n_rows")
        .toDF("table_name", "n_rows")
        .orderBy("table_name")
    )
    return None


def _transfer(options: argparse.Namespace) -> None:
    """Rebuild the publication tables of one database from the capture tables of another."""
    settings = json.loads(options.settings.read_text())
    _write_or_show(
        transfer_publication(
            build_session(),
            Database(**settings["source"]),
            Database(**settings["target"]),
        )
    )


def _run(options: argparse.Namespace) -> int | None:
    """Run one job by name."""
    job = JOBS[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        return _report_usage_error(
            f"{options.job} writes no tables; use --output to keep its result"
        )
    job_kwargs = {"target": options.target} if options.target else {}
    _write_or_show(job(build_session(), options.source, **job_kwargs), options.output)
    return None


def _read(options: argparse.Namespace) -> int | None:
    """Show or export the current content of a stored table."""
    store = TableStore(build_session(), options.store)
    if not store.commit_no:
        return _report_usage_error(f"no table store at {options.store}")
    _write_or_show(store.read(STORED_TABLES[options.table]), options.output)
    return None


def _compact(options: argparse.Namespace) -> int | None:
    """Compact each table fragmented by small commits into a single folder, without changing any rows."""
    store = TableStore(build_session(), options.store)
    if not store.commit_no:
        return _report_usage_error(f"no table store at {options.store}")
    n_folders_before = len(store.live_folders())
    store.compact([*STORED_TABLES.values(), ACCEPTED_FILES])
    print(f"{n_folders_before} folders before, {len(store.live_folders())} now")
    return None


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
