"""A store of Parquet tables with atomic multi-table commits.

Overwriting partitions in place cannot replace a municipality safely: a failure leaves the tables inconsistent, and
a table with no rows in the delivery keeps its stale data. Instead, every run writes to a new folder and then adds
a small commit file that lists the folders of each table::

    <root>/data/<commit>-<id>/...   immutable Parquet data
    <root>/commits/<commit>.json    the latest commit describes the current state

File layout and partition pruning are left to Spark: a folder may be partitioned by municipality, in which case a
partition filter excludes the municipalities that later commits have replaced.

The store never deletes files; :meth:`TableStore.live_folders` lists the folders that a retention job must keep.
Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepress.functions.sql import literal, null_safe_in
from zonepress.model.tables import Field, Table, distinct_fields
from zonepress.operators.conform import conform_to_schema
from zonepress.operators.joins import union_all
from zonepress.session import TEXT_CODEC, new_staging_path, run_concurrently
from zonepress.sources.files import Folder
from zonepress.sources.views import build_folders_query, replace_views

# Column holding each row's target table in a single-pass, multi-table write. Each table's files then also contain
# the other tables' columns, which are null and never read.
DESTINATION = "destination"

# Every row stores its table name so that one scan can read multiple tables. The overhead in Parquet is negligible.
_STORED_IN = "stored_in"

# Maximum number of upserts to merge on read. The next upsert triggers a full rewrite of the table.
MAX_PENDING_UPSERTS = 16


@dataclasses.dataclass(frozen=True)
class Change:
    """A pending write to one or more tables. Created by :func:`replace`, :func:`append` and :func:`upsert`."""

    mode: Literal["replace", "append", "upsert"]
    rows: DataFrame
    tables: tuple[Table, ...]
    datasets: Sequence[Any] | None = None
    partitioned: bool = False
    folder: str | None = None
    keeps_order: bool = False

    @property
    def routing(self) -> list[str]:
        """The partition columns of the write."""
        return [DESTINATION] * (len(self.tables) > 1) + [
            self.tables[0].dataset_column
        ] * self.partitioned

    def by_municipality(self) -> Change:
        """Return a copy partitioned by dataset. One rebalance shuffle limits file counts and splits large datasets."""
        change = dataclasses.replace(self, partitioned=True, keeps_order=False)
        return dataclasses.replace(
            change, rows=self.rows.hint("rebalance", *change.routing)
        )

    def in_given_order(self) -> Change:
        """Return a copy that skips the sort on write. Use it for wide, already clustered rows to avoid spilling."""
        return dataclasses.replace(self, keeps_order=True)


def replace(
    rows: DataFrame, *tables: Table, datasets: Sequence[Any] | None = None
) -> Change:
    """Overwrite entire tables, or only the given datasets, including those that have no data in ``rows``.

    If ``datasets`` is given, the output is partitioned by dataset, so the rows should be clustered accordingly.
    """
    return Change("replace", rows, tables, datasets, partitioned=datasets is not None)


def append(rows: DataFrame, *tables: Table) -> Change:
    """Append rows to the tables."""
    return Change("append", rows, tables)


def upsert(rows: DataFrame, table: Table) -> Change:
    """Insert rows, replacing stored rows with the same key. ``rows`` must be unique by key."""
    return Change("upsert", rows, (table,))


class _TablePart(NamedTuple):
    """One data folder of a table, with its datasets (``None`` means any) and those replaced by later commits."""

    path: str
    datasets: Sequence[Any] | None = None
    replaced: Sequence[Any] = ()
    upsert: bool = False
    adopted: bool = False
    partitioned: bool = False

    def live_rows(self, table: Table) -> str:
        return (
            f"NOT {null_safe_in(table.dataset_column, self.replaced)}"
            if self.replaced
            else "true"
        )


class TableStore:
    """The tables under ``root`` as of the latest commit. Without ``root``, a new store in the shared staging folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_staging_path(spark, "store")).rstrip("/")
        self._folder = Folder(spark, self.root)
        latest = self._folder.last("commits/*.json") if root else None
        self._state = (
            json.loads(self._folder.read(latest))
            if latest
            else {"number": 0, "tables": {}, "facts": {}}
        )

    @property
    def commit_no(self) -> int:
        return self._state["number"]

    @property
    def facts(self) -> Mapping[str, Any]:
        """Small metadata values that jobs commit with their data, such as the next unused key."""
        return self._state["facts"]

    def has(self, table: Table) -> bool:
        return bool(self._parts(table))

    def last_change(self, *tables: Table) -> int:
        """Return the number of the latest commit to any of the tables, or 0 if there is none."""
        return max(
            self._state.get("changed", {}).get(table.name, 0) for table in tables
        )

    def live_folders(self) -> set[str]:
        """Return the data folders referenced by the current commit."""
        return {
            self._folder.resolve(part["path"])
            for parts in self._state["tables"].values()
            for part in parts
        }

    def read(self, table: Table, with_commit_no: bool = False) -> DataFrame:
        """Read a table, optionally including the number of the commit that wrote each row."""
        parts = self._parts(table)
        df = self._scan(table, [part for part in parts if not part.upsert])
        if pending_upserts := [part for part in parts if part.upsert]:
            updates_df = self._scan(table, pending_upserts)
            if len(pending_upserts) > 1:
                row_number = F.row_number().over(
                    Window.partitionBy(*table.key).orderBy(F.desc("commit_no"))
                )
                updates_df = (
                    updates_df.withColumn("age", row_number)
                    .filter("age = 1")
                    .drop("age")
                )
            df = _upsert_by_key(df, updates_df, table.key)
        return df if with_commit_no else df.drop("commit_no")

    def read_across(self, tables: Iterable[Table], *columns: str) -> DataFrame:
        """Read ``table_name`` followed by the given columns from multiple tables, in as few scans as possible.

        Each column must be ``commit_no`` or exist in at least one of the tables.
        """
        tables = list(tables)
        combined = Table(
            "",
            (Field(_STORED_IN), *distinct_fields(tables)),
            dataset_column=tables[0].dataset_column,
        )
        shared_parts, scans = [], []
        for table in tables:
            parts = self._parts(table)
            if any(part.upsert for part in parts):
                scans.append(
                    self.read(table, with_commit_no=True).withColumn(
                        _STORED_IN, F.lit(table.name)
                    )
                )
                continue
            shared_parts += [part for part in parts if not part.adopted]
            if adopted_parts := [part for part in parts if part.adopted]:
                scans.append(
                    self._scan(table, adopted_parts).withColumn(
                        _STORED_IN, F.lit(table.name)
                    )
                )
        df = union_all([self._scan(combined, shared_parts), *scans], allow_missing=True)
        return df.selectExpr(f"{_STORED_IN} AS table_name", *columns)

    def adopt(self, paths: Mapping[Table, str]) -> TableStore:
        """Register Parquet tables in place as the current data, without copying. Missing ones are treated as empty."""
        folders = {
            table.name: Folder(self.spark, path) for table, path in paths.items()
        }
        existing = {
            name: folder.resolve(".")
            for name, folder in folders.items()
            if folder.exists(".")
        }
        return self._record(
            {name: [_TablePart(path, adopted=True)] for name, path in existing.items()},
            {},
        )

    def prepare(self, change: Change) -> Change:
        """Stage a change's data before committing, so that other changes in the same commit can be derived from it."""
        folder = self._write(change)
        columns = [
            f"{field.name} {field.type}" for field in distinct_fields(change.tables)
        ]
        staged_df = self.spark.read.schema(", ".join(columns)).parquet(
            self._folder.resolve(folder)
        )
        return dataclasses.replace(change, rows=staged_df, folder=folder)

    def commit(self, *changes: Change, **facts: Any) -> TableStore:
        """Write all changes concurrently, then commit them atomically."""
        changes = [self._compacted(change) for change in changes]
        folders = run_concurrently(
            self.spark, *(partial(self._write, change) for change in changes)
        )
        tables = {}
        for change, folder in zip(changes, folders):
            for table in change.tables:
                path = (
                    folder
                    if len(change.tables) == 1
                    else f"{folder}/{DESTINATION}={table.name}"
                )
                tables[table.name] = parts = _get_surviving_parts(
                    self._parts(table), change
                )
                if self._folder.exists(path):
                    is_pending = change.mode == "upsert" and bool(parts)
                    parts.append(
                        _TablePart(
                            path,
                            change.datasets,
                            upsert=is_pending,
                            partitioned=change.partitioned,
                        )
                    )
        return self._record(tables, facts)._update_views(
            table for change in changes for table in change.tables
        )

    def compact(self, tables: Iterable[Table]) -> TableStore:
        """Compact each table that spans multiple folders into one folder, in a single commit. The data is unchanged.

        Partitioning by municipality is preserved.
        """
        changes = []
        for table in tables:
            if len(parts := self._parts(table)) > 1:
                change = replace(self.read(table, with_commit_no=True), table)
                changes.append(
                    change.by_municipality()
                    if all(part.partitioned for part in parts)
                    else change
                )
        return self.commit(*changes) if changes else self

    def expose(self, schema: str, view_names: Mapping[Table, str]) -> TableStore:
        """Register tables as views in a schema of the session catalog. Later commits keep the views up to date.

        The views are updated atomically, just after each commit. If a run fails between the commit and the update,
        they show the previous version until the next commit to their tables or the next call to this method.
        """
        self.compact(
            table
            for table in view_names
            if any(part.upsert for part in self._parts(table))
        )
        view_metadata = {
            "schema": schema,
            "views": {table.name: name for table, name in view_names.items()},
        }
        if any(self.facts.get(key) != value for key, value in view_metadata.items()):
            self._record({}, view_metadata)
        return self._update_views(view_names)

    def _update_views(self, tables: Iterable[Table]) -> TableStore:
        queries, views = {}, self.facts.get("views", {})
        for table in filter(lambda table: table.name in views, tables):
            non_empty_parts = (
                p
                for p in self._parts(table)
                if not p.partitioned or self._folder.last(f"{p.path}/*=*")
            )
            folder_filters = {
                self._folder.resolve(part.path): part.live_rows(table)
                for part in non_empty_parts
            }
            queries[views[table.name]] = build_folders_query(table, folder_filters)
        if queries:
            replace_views(
                self.spark, self.facts["schema"], self._folder.resolve("views"), queries
            )
        return self

    def _parts(self, table: Table) -> list[_TablePart]:
        entries = self._state["tables"].get(table.name, [])
        return [
            _TablePart(
                **{name: part[name] for name in _TablePart._fields if name in part}
            )
            for part in entries
        ]

    def _scan(self, table: Table, parts: list[_TablePart]) -> DataFrame:
        """Read the parts, using one scan per group with the same partitioning and the same replaced datasets."""
        if not parts:
            return (
                conform_to_schema(self.spark.range(0).select(), table.fields)
                .selectExpr("*", "0 AS commit_no")
                .filter("false")
            )
        path_groups = defaultdict(list)
        for part in parts:
            path_groups[part.live_rows(table), part.partitioned].append(
                self._folder.resolve(part.path)
            )
        # ignoreInvalidPartitionPaths allows partition discovery across multiple base paths.
        reader = self.spark.read.schema(f"{table.schema}, commit_no int").option(
            "ignoreInvalidPartitionPaths", True
        )
        df = union_all(
            reader.parquet(*paths).filter(predicate)
            for (predicate, _), paths in path_groups.items()
        )
        return df.selectExpr(*table.columns, "commit_no")

    def _compacted(self, change: Change) -> Change:
        """Convert an upsert to a full rewrite if too many are pending or the table has a view.

        Views do not merge upserts on read.
        """
        table = change.tables[0]
        limit = 0 if table.name in self.facts.get("views", {}) else MAX_PENDING_UPSERTS
        if (
            change.mode != "upsert"
            or sum(part.upsert for part in self._parts(table)) < limit
        ):
            return change
        return replace(
            _upsert_by_key(
                self.read(table, with_commit_no=True), self._stamped(change), table.key
            ),
            table,
        )

    def _stamped(self, change: Change) -> DataFrame:
        """Conform the change's rows to the target schema, adding ``commit_no`` unless they already have it."""
        df = change.rows
        if "commit_no" not in df.columns:
            df = df.selectExpr("*", f"{self.commit_no + 1} AS commit_no")
        routing = [DESTINATION] if len(change.tables) > 1 else []
        return conform_to_schema(
            df,
            distinct_fields(change.tables),
            keep=["commit_no", *routing],
            ignore=[DESTINATION],
        )

    def _write(self, change: Change) -> str:
        if change.folder:
            return change.folder
        folder = f"data/{self.commit_no + 1:08d}-{uuid.uuid4().hex}"
        df, (first_table, *other_tables) = self._stamped(change), change.tables
        df = df.selectExpr(
            "*",
            f"{DESTINATION if other_tables else literal(first_table.name)} AS {_STORED_IN}",
        )
        # Sort each file by dataset so that reads filtered to one dataset can skip the rest.
        sort_columns = dict.fromkeys(
            change.routing
            + [first_table.dataset_column] * (first_table.dataset_column in df.columns)
        )
        if sort_columns and not change.keeps_order:
            df = df.sortWithinPartitions(*sort_columns)
        with (
            _allow_concurrent_writers(self.spark, len(change.tables))
            if change.keeps_order
            else nullcontext()
        ):
            df.write.partitionBy(*change.routing).parquet(
                self._folder.resolve(folder), compression=TEXT_CODEC
            )
        return folder

    def _record(
        self, tables: dict[str, list[_TablePart]], facts: Mapping[str, Any]
    ) -> TableStore:
        changed_tables = {
            name: [part._asdict() for part in parts] for name, parts in tables.items()
        }
        state = {
            "number": self.commit_no + 1,
            "tables": {**self._state["tables"], **changed_tables},
            "changed": {
                **self._state.get("changed", {}),
                **dict.fromkeys(changed_tables, self.commit_no + 1),
            },
            "facts": {**self.facts, **facts},
        }
        self._folder.create(f"commits/{state['number']:08d}.json", json.dumps(state))
        self._state = state
        return self


@contextmanager
def _allow_concurrent_writers(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Let each task write to ``n_files`` partitions without sorting, unless the session already sets a limit.

    Spark has no per-write option for this. The session setting does not change the rows of concurrent writes.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    is_unset = spark.conf.get(conf_key, None) is None
    if is_unset:
        spark.conf.set(conf_key, n_files + 1)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(conf_key)


def _get_surviving_parts(parts: list[_TablePart], change: Change) -> list[_TablePart]:
    if change.mode != "replace":
        return list(parts)
    if change.datasets is None:
        return []
    retained_parts = []
    for part in parts:
        replaced = {*part.replaced, *change.datasets}
        if part.datasets is not None:
            replaced &= set(part.datasets)
            if replaced == set(part.datasets):
                continue
        retained_parts.append(part._replace(replaced=sorted(replaced, key=str)))
    return retained_parts


def _upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    update_keys_df = updates_df.selectExpr(
        *(f"{column} AS newer_{column}" for column in key)
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> newer_{column}" for column in key)
    )
    return existing_df.join(update_keys_df, join_condition, "left_anti").unionByName(
        updates_df
    )
