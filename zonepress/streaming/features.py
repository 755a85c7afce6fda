"""Streaming job that publishes features as they are captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.model.capture import PLAN_FEATURE
from zonepress.model.publication import DOCUMENT_FIELDS, select_fields
from zonepress.operators import catalogue
from zonepress.operators.flatten import with_document_texts, with_aggregated_documents
from zonepress.operators.joins import lookup
from zonepress.session import new_staging_path, stage
from zonepress.sources.tables import open_tables
from zonepress.streaming.runner import Pace, read_stream, run_stream


def stream_publish_features(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Enrich incoming features with their type, document count and titles, and append them to ``<target>/features``.

    Types and documents are static, so they are aggregated once and added with stateless stream-static joins. Spark's
    file sink commits each batch exactly once, so a restarted stream neither loses nor duplicates features.
    """
    tables = open_tables(spark, source)
    root = target or new_staging_path(spark, "stream")
    type_documents_df = stage(catalogue.select_linked_documents(tables).distinct())
    counts_df = type_documents_df.groupBy("typ", "layer").agg(
        F.expr("count(*) AS n_of_type")
    )
    types_df = catalogue.select_types(
        tables, "typ_kt", "bezeichnung AS typ_bezeichnung"
    ).join(counts_df, ["typ", "layer"], "left")
    title_fields = select_fields(DOCUMENT_FIELDS, "dok_titel")
    types_df = stage(with_document_texts(types_df, tables, title_fields))

    features_df = read_stream(spark, source, PLAN_FEATURE, pace)
    features_df = lookup(
        features_df,
        type_documents_df.selectExpr("*", "true AS own_is_linked"),
        "dokument",
        "typ",
        "layer",
    )
    n_documents_expr = "coalesce(n_of_type, 0) + int(own_texts IS NOT NULL AND own_is_linked IS NULL) AS n_documents"
    columns = ["t_id", "layer", "geometrie", "typ_kt", "typ_bezeichnung"]
    output_df = with_aggregated_documents(
        features_df, types_df, tables, title_fields, [*columns, n_documents_expr]
    )
    output_df = output_df.select(
        *columns[:2], "bfs_nr", *columns[2:], "n_documents", "dok_titel"
    )

    run_stream(
        output_df.writeStream.format("parquet").option("path", f"{root}/features"),
        root,
        "features",
        pace,
    )
    return spark.read.schema(output_df.schema).parquet(f"{root}/features")
