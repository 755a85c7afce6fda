"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` Parquet tables. Every stage except the last preserves the input columns.

The first stage filters out null, empty and short texts. The second drops rows with a null id and deduplicates the
rest, breaking ties by smallest id. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.llm.batches import temp_column_name
from zonepress.llm.decontamination import decontaminate
from zonepress.llm.jobs import pack_documents, read_table
from zonepress.llm.near_duplicates import drop_near_duplicates
from zonepress.llm.quality import drop_low_quality, fit_quality_model
from zonepress.llm.secrets import redact_secrets
from zonepress.session import new_staging_path, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristics or by a quality model trained on the labelled data in ``sf_dir``."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that are mostly contaminated."""
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials without dropping any documents."""
    return _apply_text_transform(
        docs, lambda df: redact_secrets(df, new_staging_path(spark, "ledger"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their token chunks into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared staging directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and update ``n_chars``, if present, for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = temp_column_name()
    length = F.length("text")
    n_chars = F.when(
        length != F.col(old_length_col), length.cast(docs.schema["n_chars"].dataType)
    ).otherwise(F.col("n_chars"))
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )
