"""Session catalog views over tables stored as Parquet folders. Querying them requires only Spark.

The views are permanent: with a metastore they are visible to other sessions, and without one they last for the
lifetime of the application.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from zonepress.functions.sql import quote_identifier, literal
from zonepress.model.tables import Table
from zonepress.session import run_concurrently

# Single-value view that selects between the old and new version of the views being replaced.
SWITCH_VIEW = "zonepress_switch"


def build_folders_query(table: Table, folder_filters: Mapping[str, str]) -> str:
    """Build a SQL query that unions the Parquet folders, each filtered by its own predicate."""
    columns = ", ".join(
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    )
    selects = [
        f"SELECT {columns} FROM parquet.{quote_identifier(path)} WHERE {predicate}"
        for path, predicate in folder_filters.items()
    ]
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"


def replace_views(
    spark: SparkSession, schema: str, location: str, queries: Mapping[str, str]
) -> None:
    """Atomically replace the definitions of multiple views, creating the schema at ``location`` if needed.

    A catalog can only replace one view at a time. Each view is therefore first redefined as a union of its old and
    new query, conditional on the switch view. The switch is then updated, and finally each view drops its old query.
    A failure at any step leaves the views either all old or all new.
    """
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {literal(location)}"
    )
    views = {
        f"{quote_identifier(schema)}.{quote_identifier(name)}": query
        for name, query in queries.items()
    }
    switch_view = f"{quote_identifier(schema)}.{SWITCH_VIEW}"
    version = literal(uuid.uuid4().hex)

    def define_transition_view(view: str) -> None:
        old_query = (
            spark.sql(f"DESCRIBE EXTENDED {view}")
            .filter("col_name = 'View Text'")
            .first()
            .data_type
        )
        is_switched = f"(SELECT version FROM {switch_view}) = {version}"
        selects = (
            f"SELECT * FROM ({old_query}) WHERE NOT {is_switched}",
            f"SELECT * FROM ({views[view]}) WHERE {is_switched}",
        )
        define_view(spark, view, " UNION ALL ".join(selects))

    if len(existing_views := list(filter(spark.catalog.tableExists, views))) > 1:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {switch_view} AS SELECT '' AS version")
        run_concurrently(
            spark, *(partial(define_transition_view, view) for view in existing_views)
        )
        define_view(spark, switch_view, f"SELECT {version} AS version")
    run_concurrently(
        spark,
        *(partial(define_view, spark, view, query) for view, query in views.items()),
    )


def define_view(spark: SparkSession, view: str, query: str) -> None:
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
