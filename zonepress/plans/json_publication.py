"""JSON publication jobs that write feature tables whose ``dok_id`` lists full documents, including their cascades.

This is an alternative format for the seven feature tables. Documents are serialized as JSON objects, sorted by key
and joined with ``;``. Features are not merged. See :mod:`zonepress.plans.publication` for the meaning of ``target``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.model import capture
from zonepress.model.publication import FEATURE_TABLES
from zonepress.operators.json_features import JsonForm, json_features
from zonepress.sources.store import DESTINATION, TableStore, replace
from zonepress.sources.tables import Source, open_tables


def _stored(rows: DataFrame, layers: Sequence[str], target: str | None) -> TableStore:
    change = replace(
        rows.withColumnRenamed("layer", DESTINATION),
        *(FEATURE_TABLES[layer] for layer in layers),
    )
    return TableStore(rows.sparkSession, target).commit(change)


def publish_json_layer(
    spark: SparkSession,
    source: Source,
    layer: str,
    target: str | None = None,
    form: JsonForm = JsonForm.CASCADES,
) -> DataFrame:
    """Overwrite one layer's table in the JSON format, and return the populated columns read back from the store."""
    rows = json_features(open_tables(spark, source), [layer], form)
    populated_columns = [
        column for column in rows.columns if column not in ("t_id", "layer")
    ]
    return (
        _stored(rows, [layer], target)
        .read(FEATURE_TABLES[layer])
        .select(*populated_columns)
    )


def json_all_layers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite all seven feature tables in the JSON format in one commit, computing the cascades only once.

    Returns the total row count and the count of rows with documents, per table and municipality.
    """
    store = _stored(
        json_features(open_tables(spark, source), capture.LAYERS),
        capture.LAYERS,
        target,
    )
    return (
        store.read_across(FEATURE_TABLES.values(), "bfs_nr", "dok_id")
        .groupBy("table_name", "bfs_nr")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(dok_id) AS n_with_documents"))
    )


def json_base_zoning(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the base zones with the cascades of their type-level and directly linked documents."""
    return publish_json_layer(spark, source, capture.BASE_ZONES, target)


def json_base_zoning_first_version(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the base zones in the legacy format: type-level cascades, then the direct document without cascade."""
    return publish_json_layer(
        spark, source, capture.BASE_ZONES, target, JsonForm.FIRST_VERSION
    )


def json_base_zoning_all_reachable(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the base zones with all documents reachable from type-level or direct links, including short branches."""
    return publish_json_layer(
        spark, source, capture.BASE_ZONES, target, JsonForm.ALL_REACHABLE
    )


def json_overlay_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay areas with their document cascades and their plan document."""
    return publish_json_layer(spark, source, capture.OVERLAY_AREAS, target)


def json_overlay_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay lines with the cascades of their type-level and directly linked documents."""
    return publish_json_layer(spark, source, capture.OVERLAY_LINES, target)


def json_overlay_points(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the overlay points with the cascades of their type-level and directly linked documents."""
    return publish_json_layer(spark, source, capture.OVERLAY_POINTS, target)


def json_access_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access areas with the cascades of their type-level documents."""
    return publish_json_layer(spark, source, capture.ACCESS_AREAS, target)


def json_access_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access lines with the cascades of their type-level documents."""
    return publish_json_layer(spark, source, capture.ACCESS_LINES, target)


def json_access_points(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the road-access points with the cascades of their type-level documents."""
    return publish_json_layer(spark, source, capture.ACCESS_POINTS, target)
