"""Change history across a municipality's accepted deliveries, which is otherwise lost when its dataset is overwritten.

Files are ordered by ``sent_at``, then ``file_id``. Row numbering is distributed across tasks, so a municipality that
sends a large share of the files does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepress.functions.delivered import (
    child_text,
    child_values,
    parse_coordinates,
    project_objects,
)
from zonepress.functions.sql import let
from zonepress.model.capture import PLAN_FEATURE
from zonepress.operators.joins import splittable_join
from zonepress.operators.numbering import find_consecutive_runs, with_row_number
from zonepress.plans.deliveries import read_accepted_files
from zonepress.sources.tables import Source


def _read_ordered_deliveries(
    spark: SparkSession, source: Source, *members: str, with_geometry: bool = False
) -> DataFrame:
    """Read the accepted files with their ``features``, assigning consecutive ``file_no`` values within each dataset."""
    features_sql = project_objects(PLAN_FEATURE, "o._TID AS t_ili_tid", *members)
    files = read_accepted_files(
        spark, source, f"{features_sql} AS features", with_geometry=with_geometry
    )
    return with_row_number(files, ["t_datasetname", "sent_at", "file_id"], "file_no")


def delivery_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff each delivery against the previous one, returning added, removed and changed features and changed columns."""
    value_exprs = {
        field.name: child_text(field)
        for field in (*PLAN_FEATURE.attributes, *PLAN_FEATURE.references)
    }
    geometry_xml_sql = child_text(PLAN_FEATURE["geometrie"])
    normalized_geometry_sql = let(
        "shape",
        parse_coordinates(geometry_xml_sql),
        f"IF(shape.parts IS NULL, {geometry_xml_sql}, to_json(shape))",
    )
    value_exprs["geometrie"] = f"sha2({normalized_geometry_sql}, 256)"
    column_names = sorted(value_exprs)
    state_sql = (
        f"array({', '.join(value_exprs[name] for name in column_names)}) AS state"
    )
    files = _read_ordered_deliveries(spark, source, state_sql, with_geometry=True)

    features = files.selectExpr("t_datasetname", "file_no", "inline(features)")
    previous_features = features.selectExpr(
        "t_datasetname", "file_no + 1 AS file_no", "t_ili_tid", "state AS before"
    )
    changes = features.join(
        previous_features, ["t_datasetname", "file_no", "t_ili_tid"], "full"
    ).filter("NOT state <=> before")
    previous_files = files.selectExpr(
        "t_datasetname", "file_no + 1 AS file_no", "file_id AS previous_file_id"
    )
    file_pairs = files.select("t_datasetname", "file_no", "file_id").join(
        previous_files, ["t_datasetname", "file_no"]
    )
    changed_columns_sql = ", ".join(
        f"IF(state[{i}] <=> before[{i}], NULL, '{name}')"
        for i, name in enumerate(column_names)
    )
    return splittable_join(
        changes, file_pairs, ["t_datasetname", "file_no"]
    ).selectExpr(
        "file_id",
        "t_ili_tid",
        "t_datasetname",
        "previous_file_id",
        "CASE WHEN before IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"IF(before IS NULL OR state IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
    )


def feature_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each feature's legal status.

    A version is a run of consecutive deliveries with the same status, valid from its first file until the file after
    its last. A feature that is removed and later reappears starts a new version.
    """
    status_fields = [PLAN_FEATURE["rechtsstatus"], PLAN_FEATURE["publiziertab"]]
    files = _read_ordered_deliveries(spark, source, *child_values(status_fields))
    features = files.selectExpr("t_datasetname", "file_no", "inline(features)")
    versions = find_consecutive_runs(
        features,
        ["t_ili_tid", "t_datasetname", *(field.name for field in status_fields)],
        "file_no",
    )
    version_starts = files.selectExpr(
        "file_no AS first", "file_id AS from_file_id", "sent_at AS valid_from"
    )
    version_ends = files.selectExpr(
        "t_datasetname", "file_no - 1 AS last", "sent_at AS valid_to"
    )
    versions = splittable_join(versions, version_starts, ["first"])
    versions = splittable_join(
        versions, version_ends, ["t_datasetname", "last"], "left"
    )
    return versions.selectExpr(
        "t_datasetname",
        "t_ili_tid",
        "from_file_id",
        *(field.name for field in status_fields),
        "valid_from",
        "valid_to",
        "last - first + 1 AS n_files",
    )
