"""Summary reports on zoning plans for maps and planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.datasets import BFS_NR_EXPR
from zonepress.functions.sql import literal_list
from zonepress.model.capture import BASE_ZONES
from zonepress.model.tables import Tables
from zonepress.operators import catalogue
from zonepress.operators.catalogue import filter_by_layers
from zonepress.operators.codes import distinct_codes
from zonepress.operators.joins import lookup, splittable_join, union_all
from zonepress.session import checkpoint_measuring
from zonepress.sources.tables import Source, open_tables

# 2^14 buckets give the HyperLogLog sketch a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def decode_feature_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature with the display names of its own codes and its type's codes, null for unknown codes."""
    tables = open_tables(spark, source)
    codes = distinct_codes(tables["enum_code"])

    def add_display_name(df: DataFrame, column: str) -> DataFrame:
        names = codes.selectExpr(
            "code_list AS layer",
            f"code_value AS {column}",
            f"dispname AS {column}_text",
        )
        if column == "typ_kt":
            return lookup(df, names, column, "layer")
        return lookup(df, names.filter(f"layer = '{column}'").drop("layer"), column)

    type_code_columns = ("typ_kt", "verbindlichkeit", "nutzungsziffer_art")
    types = tables["plan_type"]
    for column in type_code_columns:
        types = add_display_name(types, column)
    text_columns = [f"{column}_text" for column in type_code_columns]
    features = add_display_name(tables["plan_feature"], "rechtsstatus")
    features = lookup(
        features,
        types.selectExpr("t_id AS typ", "layer", *text_columns),
        "typ",
        "layer",
    )
    return features.select("t_id", "layer", "rechtsstatus_text", *text_columns)


def municipality_legend(spark: SparkSession, source: Source) -> DataFrame:
    """Build each municipality's map legend: the types in use, with their feature and label counts."""
    tables = open_tables(spark, source)
    legend_columns = ("typ_kt", "code_kommunal", "bezeichnung")
    label_counts = (
        tables["label_pos"]
        .groupBy(F.expr("objekt AS t_id"), "layer")
        .agg(F.expr("count(*) AS n_labels"))
    )
    type_stats = (
        tables["plan_feature"]
        .join(label_counts, ["t_id", "layer"], "left")
        .groupBy(F.expr(BFS_NR_EXPR), "typ", "layer")
        .agg(
            F.expr("count(*) AS n_features"),
            F.expr("coalesce(sum(n_labels), 0) AS n_labels"),
            F.expr("max(publiziertab) AS latest"),
        )
    )
    return (
        splittable_join(
            type_stats,
            catalogue.select_types(tables, *legend_columns),
            ["typ", "layer"],
        )
        .groupBy("bfs_nr", "layer", *legend_columns)
        .agg(
            F.expr("sum(n_features) AS n_features"),
            F.expr("sum(n_labels) AS n_labels"),
            F.expr("max(latest) AS latest_publiziertab"),
        )
    )


def _compute_zone_areas(tables: Tables) -> DataFrame:
    """Return each base zone with its cantonal type and area. The area is null for a missing or unreadable geometry."""
    zones = filter_by_layers(tables["plan_feature"], [BASE_ZONES])
    zones = zones.select(
        "t_id",
        "t_datasetname",
        "typ",
        "layer",
        geometry.area("geometrie").alias("area"),
    )
    return lookup(
        zones,
        catalogue.select_types(tables, "typ_kt", layers=[BASE_ZONES]),
        "typ",
        "layer",
    )


def zoning_area_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the zoned area per municipality and cantonal type, and its share of the municipality's total."""
    return (
        _compute_zone_areas(open_tables(spark, source))
        .groupBy(F.expr(BFS_NR_EXPR), "typ_kt")
        .agg(
            F.expr("count(*) AS n_features"),
            F.expr("coalesce(sum(area), 0) AS area_m2"),
        )
        .selectExpr(
            "*",
            "try_divide(area_m2, sum(area_m2) OVER (PARTITION BY bfs_nr)) AS area_share",
        )
    )


def approx_zone_area_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p5, p50 and p95 base zone area per cantonal type, as a baseline for detecting slivers."""
    quantiles_expr = (
        f"percentile_approx(area, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS sizes"
    )
    return (
        _compute_zone_areas(open_tables(spark, source))
        .groupBy("typ_kt")
        .agg(F.expr("count(area) AS n_features"), F.expr(quantiles_expr))
        .filter("n_features > 0")
        .selectExpr(
            "typ_kt",
            "n_features",
            "sizes[0] AS p05_m2",
            "sizes[1] AS p50_m2",
            "sizes[2] AS p95_m2",
        )
    )


def approx_documents_per_type(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct legal documents that govern each cantonal type, across all municipalities.

    A type's documents are added to the sketch once if the type is in use, not once per feature.
    """
    tables = open_tables(spark, source)
    features = tables["plan_feature"].select("typ", "layer", "dokument")
    used_types = features.groupBy("typ", "layer").count()
    feature_docs = splittable_join(
        features, catalogue.select_titled_documents(tables), ["dokument"], "left_semi"
    )
    type_docs = splittable_join(
        catalogue.select_linked_documents(tables),
        used_types,
        ["typ", "layer"],
        "left_semi",
    )
    facts = used_types.unionByName(
        feature_docs.unionByName(type_docs), allowMissingColumns=True
    )
    return (
        splittable_join(
            facts,
            catalogue.select_types(tables, "typ_kt"),
            ["typ", "layer"],
            "left",
            null_salt="dokument",
        )
        .groupBy("layer", "typ_kt")
        .agg(
            F.expr("sum(count) AS n_features"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(dokument, {SKETCH_BITS})) AS n_documents"
            ),
        )
    )


def approx_most_cited_documents(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return the documents that receive at least ``share`` of all citations by features, types and other documents.

    A frequent-items sketch with ``2 / share`` counters finds the candidates without shuffling the citations. A second
    scan counts only those candidates, so the reported counts are exact.
    """
    tables = open_tables(spark, source)
    fk_columns = {
        "plan_feature": "dokument",
        "type_document": "dokument",
        "document_edge": "hinweis",
    }
    citations = union_all(
        tables[name].selectExpr(f"{col} AS dokument")
        for name, col in fk_columns.items()
    ).dropna()
    candidates = citations.freqItems(["dokument"], share / 2).first()[0]
    candidate_expr = f"IF(dokument IN ({literal_list(candidates or [None])}), dokument, NULL) AS dokument"
    counts, metrics = checkpoint_measuring(
        citations.groupBy(F.expr(candidate_expr)).agg(
            F.expr("count(*) AS n_citations")
        ),
        n_total="sum(n_citations)",
    )
    counts = counts.withColumn("n_total", F.lit(metrics["n_total"]).cast("bigint"))
    return counts.filter(f"dokument IS NOT NULL AND n_citations >= {share} * n_total")
