"""Readers for job input tables that always apply the declared schemas."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonepress.functions.sql import literal
from zonepress.model.tables import Table, Tables
from zonepress.sources.files import Folder
from zonepress.sources.lazy import LazyTables
from zonepress.sources.per_layer import (
    ACCESS_TOPIC,
    ZONING_TOPIC,
    read_per_layer_tables,
)
from zonepress.sources.store import TableStore

# A folder with one ``<table>.parquet`` per table (layered or per-layer layout), the root of a table store,
# or a mapping of table names to DataFrames.
Source = str | Tables


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    if isinstance(source, Mapping):
        return source
    store = TableStore(spark, str(source))
    if store.commit_no:
        return LazyTables(store.read)
    if Folder(spark, str(source)).last(f"{{{ZONING_TOPIC},{ACCESS_TOPIC}}}_*.parquet"):
        return open_layer_export(spark, source)
    return LazyTables(partial(_read_parquet, spark, source))


def open_layer_export(spark: SparkSession, folder: str) -> Tables:
    """Open the capture tables from a per-layer Parquet export. A missing table raises an error only when scanned."""

    def read_table(table: Table) -> DataFrame:
        if Folder(spark, table_path(folder, table)).exists("."):
            return _read_parquet(spark, folder, table)
        error_expr = (
            f"raise_error({literal(f'{table_path(folder, table)} is missing')})"
        )
        columns = (
            f"CAST({error_expr} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
        return spark.range(1).filter(f"{error_expr} IS NULL").selectExpr(*columns)

    return read_per_layer_tables(read_table)


def _read_parquet(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return ``tables`` with the named entries overridden by the given DataFrames."""
    return ChainMap(overrides, tables)
