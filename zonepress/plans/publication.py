"""Flat publication jobs that rebuild the twelve publication tables from the capture tables.

Every job overwrites its tables in the store at ``target`` in one commit and returns the result read back from it.
Without a ``target``, it writes to a new store in the session's shared directory. Strings are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.datasets import BFS_NR_EXPR
from zonepress.model import capture
from zonepress.model.publication import (
    ACCESS_LABELS,
    FEATURE_TABLES,
    PERIMETER_FIELDS,
    PERIMETER_LABELS,
    PERIMETERS,
    PUBLIC_NAMES,
    PUBLICATION_TABLES,
    QUARANTINE,
    TRANSFER_METADATA,
    ZONING_LABELS,
)
from zonepress.model.tables import Tables, distinct_fields
from zonepress.operators.catalogue import IS_ZONING, publication_projections
from zonepress.operators.conform import enforce_widths, too_long_columns
from zonepress.operators.flatten import (
    TYPE_KEY,
    flat_features,
    unmerged_features,
    with_salted_type_key,
)
from zonepress.operators.joins import lookup
from zonepress.operators.labels import feature_labels, perimeter_labels
from zonepress.session import run_concurrently
from zonepress.sources.buckets import BucketedTable
from zonepress.sources.store import DESTINATION, Change, TableStore, replace
from zonepress.sources.tables import (
    Source,
    open_layer_export,
    open_tables,
    override_tables,
)


def feature_change(tables: Tables, layers: Sequence[str] = capture.LAYERS) -> Change:
    """Build the change that overwrites the layers' feature tables, in a single pass over the features."""
    rows = flat_features(tables, layers).withColumnRenamed("layer", DESTINATION)
    return replace(rows, *(FEATURE_TABLES[layer] for layer in layers)).in_given_order()


def label_change(tables: Tables, layers: Sequence[str] = capture.LAYERS) -> Change:
    destination_expr = f"IF({IS_ZONING}, '{ZONING_LABELS.name}', '{ACCESS_LABELS.name}') AS {DESTINATION}"
    target_tables = dict.fromkeys(
        ZONING_LABELS if layer in capture.ZONING_LAYERS else ACCESS_LABELS
        for layer in layers
    )
    return replace(
        feature_labels(tables, layers).selectExpr("*", destination_expr).drop("layer"),
        *target_tables,
    )


def perimeter_change(tables: Tables) -> Change:
    return replace(
        tables["plan_perimeter"].selectExpr(
            BFS_NR_EXPR, "t_id", *publication_projections(PERIMETER_FIELDS)
        ),
        PERIMETERS,
    )


def perimeter_label_change(tables: Tables) -> Change:
    return replace(perimeter_labels(tables), PERIMETER_LABELS)


def metadata_change(tables: Tables, with_office_name: bool = False) -> Change:
    data_stocks = tables["data_stock"].selectExpr(
        BFS_NR_EXPR, "t_id", "stand", "lieferdatum", "bemerkungen", "amt"
    )
    name_columns = ["aname AS amt_name"] if with_office_name else []
    offices = tables["plan_office"].selectExpr("t_id AS amt", "amtimweb", *name_columns)
    return replace(lookup(data_stocks, offices, "amt").drop("amt"), TRANSFER_METADATA)


_CHANGE_BUILDERS = (
    feature_change,
    label_change,
    perimeter_change,
    perimeter_label_change,
    metadata_change,
)


def build_all_changes(tables: Tables) -> list[Change]:
    """Build the changes that overwrite all twelve publication tables."""
    return [build_change(tables) for build_change in _CHANGE_BUILDERS]


def count_published_rows(store: TableStore) -> DataFrame:
    """Count the stored rows per publication table and municipality as ``n_rows``."""
    stored = store.read_across(PUBLICATION_TABLES.values(), "bfs_nr")
    return stored.groupBy("table_name", "bfs_nr").agg(F.expr("count(*) AS n_rows"))


def _publish(spark: SparkSession, change: Change, target: str | None) -> DataFrame:
    return TableStore(spark, target).commit(change).read(change.tables[0])


def publish_layer(
    spark: SparkSession, source: Source, layer: str, target: str | None = None
) -> DataFrame:
    """Overwrite one layer's table with denormalized rows: feature, type and legal documents aggregated into strings.

    A feature's documents are those linked to its type, plus its directly linked document if that has a title.
    Features that differ only in their documents are merged into one row.
    """
    return _publish(
        spark, feature_change(open_tables(spark, source), [layer]), target
    ).drop("t_id")


def publish_base_zoning(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the base zones with their type, usage ratio and legal documents."""
    return publish_layer(spark, source, capture.BASE_ZONES, target)


def publish_overlay_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay areas with their type, legal documents and plan document."""
    return publish_layer(spark, source, capture.OVERLAY_AREAS, target)


def publish_overlay_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay lines with their type and legal documents."""
    return publish_layer(spark, source, capture.OVERLAY_LINES, target)


def publish_overlay_points(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay points with their type and legal documents, keeping document URLs relative."""
    return publish_layer(spark, source, capture.OVERLAY_POINTS, target)


def publish_access_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access areas with their type and the type's legal documents."""
    return publish_layer(spark, source, capture.ACCESS_AREAS, target)


def publish_access_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access lines with their type and the type's legal documents."""
    return publish_layer(spark, source, capture.ACCESS_LINES, target)


def publish_access_points(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access points with their type and the type's legal documents."""
    return publish_layer(spark, source, capture.ACCESS_POINTS, target)


def publish_zoning_labels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the labels of the four zoning layers as one table, with the type of the labelled feature."""
    return _publish(
        spark, label_change(open_tables(spark, source), capture.ZONING_LAYERS), target
    ).drop("t_id")


def publish_access_labels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the labels of the three road-access layers as one table, with the type of the labelled feature."""
    return _publish(
        spark, label_change(open_tables(spark, source), capture.ACCESS_LAYERS), target
    ).drop("t_id")


def publish_perimeters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the perimeters of planning procedures with their municipality number."""
    return _publish(spark, perimeter_change(open_tables(spark, source)), target).drop(
        "t_ili_tid"
    )


def publish_perimeter_labels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the labels of perimeters with the stage and name of the procedure."""
    return _publish(
        spark, perimeter_label_change(open_tables(spark, source)), target
    ).drop("t_ili_tid")


def publish_transfer_metadata(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    with_office_name: bool = False,
) -> DataFrame:
    """Publish the metadata of each delivered dataset with its office's URL and, optionally, the office's name."""
    return _publish(
        spark, metadata_change(open_tables(spark, source), with_office_name), target
    ).drop("t_ili_tid")


def rebuild_publication(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    by_municipality: bool = True,
) -> TableStore:
    """Overwrite all twelve tables in one commit.

    Strings that exceed their column width are written in full; with ``strict``, the job fails and commits nothing.
    ``by_municipality`` partitions the tables by ``bfs_nr`` at the cost of one shuffle, so that a single municipality
    can be read or overwritten without scanning the other partitions.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)

    def prepare_change(build_change: Callable[[Tables], Change]) -> Change:
        change = build_change(tables)
        if strict:
            change = replace(
                enforce_widths(change.rows, distinct_fields(change.tables)),
                *change.tables,
            )
        return store.prepare(change.by_municipality() if by_municipality else change)

    return store.commit(
        *run_concurrently(
            spark,
            *(
                partial(prepare_change, build_change)
                for build_change in _CHANGE_BUILDERS
            ),
        )
    )


def publish_all_tables(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite all twelve tables in one commit, and count the stored rows per table and municipality.

    The tables are not partitioned, which suits a publication that is always rebuilt and read in full.
    """
    return count_published_rows(
        rebuild_publication(spark, source, target, strict, by_municipality=False)
    )


def publish_by_name(
    spark: SparkSession,
    source: Source,
    target: str,
    schema: str,
    strict: bool = False,
    by_municipality: bool = True,
) -> TableStore:
    """Overwrite all twelve tables and expose each to SQL as ``<schema>.nutzungsplanung_<table>``, even if empty.

    If a run fails, all twelve names still resolve to the previous publication. They also reflect every later commit
    to ``target``, such as the replacement of one municipality.
    """
    store = TableStore(spark, target)
    if store.facts.get("schema") != schema:
        store.expose(schema, PUBLIC_NAMES)
    return rebuild_publication(spark, source, target, strict, by_municipality)


def bucket_features(
    spark: SparkSession, source: Source, name: str | None = None
) -> Tables:
    """Write the features to a new catalog table bucketed by type, and return a source that uses that table.

    Publishing from it shuffles geometries only for merged features. This pays off when types and documents change
    more often than features; the features must be re-bucketed after an import.
    """
    tables = open_tables(spark, source)
    features = with_salted_type_key(tables["plan_feature"])
    bucketed_table = BucketedTable(
        spark, features.schema.toDDL(), [TYPE_KEY], name=name
    )
    bucketed_table.append(bucketed_table.align(features))
    return override_tables(tables, plan_feature=bucketed_table.read())


def publish_from_buckets(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Bucket the features by type, then publish all seven feature tables from the buckets without shuffling them."""
    store = TableStore(spark, target).commit(
        feature_change(bucket_features(spark, source))
    )
    columns = (
        "bfs_nr",
        "t_ili_tid",
        "rechtsstatus",
        "publiziertab",
        "geometrie",
        "typ_kt",
        "plan_titel",
        "dok_titel",
    )
    return store.read_across(FEATURE_TABLES.values(), *columns).toDF("layer", *columns)


def publish_layer_export(
    spark: SparkSession, export: str, target: str | None = None
) -> TableStore:
    """Overwrite all twelve tables from a Parquet export of a capture database with one table per layer.

    All other jobs also accept such a directory as ``source``, and read only the tables for the layers they need.
    """
    return TableStore(spark, target).commit(
        *build_all_changes(open_layer_export(spark, export))
    )


def publish_conform_target(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the features that fit the publication's column widths, and quarantine the rest without truncation.

    A database would reject the entire load because of one oversized string. This job writes each feature unmerged,
    with its aggregated documents, and reports whether it was written and, if not, which columns are too long.
    """
    routed = (
        unmerged_features(open_tables(spark, source))
        .withColumn("too_long", too_long_columns(QUARANTINE.fields))
        .selectExpr(
            "*", f"IF(too_long IS NULL, layer, '{QUARANTINE.name}') AS {DESTINATION}"
        )
    )
    target_tables = [*FEATURE_TABLES.values(), QUARANTINE]
    store = TableStore(spark, target).commit(replace(routed, *target_tables))
    return store.read_across(
        target_tables, "t_id", "layer", "bfs_nr", "too_long"
    ).selectExpr(
        "t_id",
        "coalesce(layer, table_name) AS layer",
        "bfs_nr",
        "too_long IS NULL AS written",
        "too_long",
    )
