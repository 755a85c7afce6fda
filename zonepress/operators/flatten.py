"""Denormalize features with their type, plan document and legal documents aggregated into text columns.

Geometries account for most of the data volume, so lookups and aggregations run without them, once per distinct
combination of foreign keys (the *type key*). Features are then joined to the enriched keys in a single join, which
avoids shuffling features if the keys are small enough to broadcast or the features are bucketed by type key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.functions.datasets import BFS_NR_EXPR
from zonepress.functions.documents import get_link_prefix
from zonepress.model.capture import LAYERS, OVERLAY_POINTS
from zonepress.model.publication import (
    DOCUMENT_FIELDS,
    FEATURE_FIELDS,
    PLAN_FIELDS,
    type_fields,
)
from zonepress.model.tables import Field, Tables
from zonepress.operators import catalogue
from zonepress.operators.bloom import bloom_filter, split_by_filter
from zonepress.operators.catalogue import (
    publication_projections,
    filter_by_layers,
    direct_reference_columns,
)
from zonepress.operators.joins import (
    enrich_if_referenced,
    fits_broadcast,
    lookup,
    splittable_join,
)
from zonepress.session import TEXT_CODEC, checkpoint, run_concurrently, stage

TYPE_KEY = "type_key"
FEATURES_PER_TYPE_KEY = 100_000

_REFERENCE_COLUMNS = ("layer", "typ", "dokument", "plandokument")
_UNSALTED_KEY = f"array_join(array({', '.join(f'string({name})' for name in _REFERENCE_COLUMNS)}), '/', '')"


def descriptive_columns(layers: Sequence[str] = LAYERS) -> list[str]:
    """Return the published columns that describe a feature. They form the deduplication key within a dataset."""
    plan_fields = (
        PLAN_FIELDS if "plandokument" in direct_reference_columns(layers) else ()
    )
    return [
        "t_ili_tid",
        "layer",
        *(
            field.name
            for field in (*FEATURE_FIELDS, *type_fields(*layers), *plan_fields)
        ),
    ]


def enrich_features(tables: Tables) -> DataFrame:
    """Return all features with the ``typ_*`` columns of their type and ``plan_*`` columns of their plan document."""
    features = enrich_if_referenced(
        tables["plan_feature"],
        ["plandokument"],
        lambda df: _with_plan_document(df, tables),
    )
    return lookup(features, _published_types(tables, LAYERS), "typ", "layer")


def with_salted_type_key(
    features: DataFrame, per_key: int = FEATURES_PER_TYPE_KEY
) -> DataFrame:
    """Add a ``type_key`` column for bucketing. Hot keys are salted because a bucket cannot be split across tasks."""
    keyed = features.withColumn(TYPE_KEY, F.expr(_UNSALTED_KEY))
    hot_keys = (
        keyed.groupBy(TYPE_KEY)
        .agg(F.expr(f"ceil(count(*) / {per_key}) AS n_parts"))
        .filter("n_parts > 1")
    )
    salted_key = F.expr(f"concat_ws('#', {TYPE_KEY}, pmod(hash(t_id), n_parts))")
    return (
        splittable_join(keyed, stage(hot_keys), [TYPE_KEY], "left")
        .withColumn(TYPE_KEY, salted_key)
        .drop("n_parts")
    )


def unmerged_features(tables: Tables) -> DataFrame:
    """Like :func:`flat_features`, but return one row per feature without merging duplicates."""
    features = _ensure_type_key(tables["plan_feature"])
    enriched = features.join(
        _enrich_type_keys(features, tables, LAYERS), TYPE_KEY, "left"
    )
    return _concat_text_sets(enriched, ["t_id", *descriptive_columns()])


def flat_features(tables: Tables, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Build the rows of the flat feature tables.

    Duplicate features are merged into one row with their minimum ``t_id`` and the union of their documents. Duplicates
    are rare, so repeated digests go into a Bloom filter, and only the features that match it are grouped and compared.
    """
    features, columns = _ensure_type_key(
        filter_by_layers(tables["plan_feature"], layers)
    ), descriptive_columns(layers)
    digest_columns = ", ".join(
        [
            "t_datasetname",
            "layer",
            "t_ili_tid",
            *(field.name for field in FEATURE_FIELDS),
        ]
    )
    features = features.selectExpr("*", f"xxhash64({digest_columns}) AS digest")
    duplicate_filter, enriched_keys = run_concurrently(
        features.sparkSession,
        lambda: checkpoint(
            bloom_filter(features.groupBy("digest").count().filter("count > 1"))
        ),
        lambda: _enrich_type_keys(features, tables, layers),
    )
    candidates, unique = split_by_filter(features, duplicate_filter)
    candidates, unique = (
        df.join(enriched_keys, TYPE_KEY, "left")
        for df in (candidates, _repartition_if_small(unique, tables))
    )
    merged = (
        candidates.groupBy(*columns, "t_datasetname")
        .agg(F.expr("min(t_id) AS t_id"), F.expr("collect_set(sets) AS of_twins"))
        .selectExpr(
            "*",
            f"{_merge_text_sets_sql('flatten(transform(of_twins, sets -> sets[i]))', DOCUMENT_FIELDS)} AS sets",
        )
    )
    return _concat_text_sets(unique, ["t_id", *columns]).union(
        _concat_text_sets(merged, ["t_id", *columns])
    )


def with_document_texts(
    types: DataFrame,
    tables: Tables,
    fields: Sequence[Field],
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Add ``type_texts``: the sorted, distinct values of each field across the type's documents.

    Only values that are published are collected.
    """
    collect_exprs = ", ".join(
        f"collect_set(string({field.origin}))" for field in fields
    )
    type_texts = (
        catalogue.select_linked_documents(
            tables, *(field.origin for field in fields), layers=layers
        )
        .groupBy("typ", "layer")
        .agg(
            F.expr(
                f"transform(array({collect_exprs}), texts -> sort_array(texts)) AS type_texts"
            )
        )
    )
    return types.join(type_texts, ["typ", "layer"], "left")


def with_aggregated_documents(
    features: DataFrame,
    types: DataFrame,
    tables: Tables,
    fields: Sequence[Field],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return one unmerged row per feature with ``bfs_nr``, ``keep_columns`` and the ``dok_*`` columns in ``fields``.

    ``types`` is the output of :func:`with_document_texts`, and ``features`` may be a streaming DataFrame.
    ``keep_columns`` may reference columns of either, as well as ``own_texts``, which is null unless the feature
    references a document directly.
    """
    features = lookup(
        _with_direct_document_texts(features, tables, fields), types, "typ", "layer"
    )
    return _concat_text_sets(_with_text_sets(features, fields), keep_columns, fields)


def _ensure_type_key(features: DataFrame) -> DataFrame:
    """Add the ``type_key`` column if it is missing. Bucketed tables already store it."""
    return (
        features
        if TYPE_KEY in features.columns
        else features.selectExpr("*", f"{_UNSALTED_KEY} AS {TYPE_KEY}")
    )


def _repartition_if_small(features: DataFrame, tables: Tables) -> DataFrame:
    """Repartition an unbucketed table small enough to broadcast, so one task does not enrich and write all its rows.

    Larger tables rely on the join's own shuffle, which can split hot keys.
    """
    source_df = tables["plan_feature"]
    spark = features.sparkSession
    n_bytes = int(
        str(source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if TYPE_KEY in source_df.columns or not fits_broadcast(spark, n_bytes):
        return features
    return features.repartition(spark.sparkContext.defaultParallelism, TYPE_KEY)


def _enrich_type_keys(
    features: DataFrame, tables: Tables, layers: Sequence[str]
) -> DataFrame:
    """Return each ``type_key`` with its type columns, plan document columns and document text ``sets``."""
    keys = features.groupBy(TYPE_KEY, *_REFERENCE_COLUMNS).agg(
        F.expr("min(t_id) AS t_id")
    )
    reference_columns = direct_reference_columns(layers)
    if "plandokument" in reference_columns:
        keys = _with_plan_document(keys, tables)
    if reference_columns:
        keys = _with_direct_document_texts(keys, tables, DOCUMENT_FIELDS)
    types = with_document_texts(
        _published_types(tables, layers), tables, DOCUMENT_FIELDS, layers
    )
    keys = lookup(keys, types, "typ", "layer")
    keys = (
        _with_text_sets(keys, DOCUMENT_FIELDS)
        if reference_columns
        else keys.withColumnRenamed("type_texts", "sets")
    )
    return stage(
        keys.drop("t_id", "type_texts", "own_texts", *_REFERENCE_COLUMNS), TEXT_CODEC
    )


def _with_plan_document(features: DataFrame, tables: Tables) -> DataFrame:
    return lookup(
        features,
        catalogue.select_plan_documents(tables, *publication_projections(PLAN_FIELDS)),
        "plandokument",
    )


def _published_types(tables: Tables, layers: Sequence[str]) -> DataFrame:
    return catalogue.select_types(
        tables, *publication_projections(type_fields(*layers)), layers=layers
    )


def _with_direct_document_texts(
    features: DataFrame, tables: Tables, fields: Sequence[Field]
) -> DataFrame:
    """Add ``own_texts``: the field values of the feature's directly referenced document, or null if there is none."""
    documents = catalogue.select_titled_documents(
        tables, "true AS has_own", *(f"{f.origin} AS own_{f.origin}" for f in fields)
    )
    text_exprs = ", ".join(f"string(own_{field.origin})" for field in fields)
    joined = lookup(features, documents, "dokument")
    return joined.selectExpr(
        *features.columns, f"IF(has_own, array({text_exprs}), NULL) AS own_texts"
    )


def _with_text_sets(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``sets``: the per-field union of ``type_texts`` and ``own_texts``."""
    merged_expr = _merge_text_sets_sql(
        "coalesce(type_texts[i], array()) || array_compact(array(own_texts[i]))", fields
    )
    return df.selectExpr(
        "*", f"IF(own_texts IS NULL, type_texts, {merged_expr}) AS sets"
    )


def _merge_text_sets_sql(field_texts_expr: str, fields: Sequence[Field]) -> str:
    """Build SQL that deduplicates and sorts ``field_texts_expr`` for each field index ``i``.

    A single ``transform`` iterates over the fields. One expression per field would generate a method too large for
    the JVM to compile, which slows down the whole stage.
    """
    return f"transform(sequence(0, {len(fields) - 1}), i -> sort_array(array_distinct({field_texts_expr})))"


def _concat_text_sets(
    df: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[Field] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Concatenate each field's values in ``sets`` into a comma-separated string, or null if there are none."""
    # A common prefix does not affect sorting or deduplication, so it is added during concatenation.
    # Overlay points are the only layer published with relative links.
    prefixes = {
        "dok_textimweb": f"IF(layer = '{OVERLAY_POINTS}', '', {get_link_prefix()})"
    }

    def build_concat_expr(index: int, name: str) -> str:
        texts = f"sets[{index}]"
        prefix = prefixes.get(name)
        concat_expr = (
            f"{prefix} || array_join({texts}, ', ' || {prefix})"
            if prefix
            else f"array_join({texts}, ', ')"
        )
        return f"IF(size({texts}) > 0, {concat_expr}, NULL) AS {name}"

    return df.selectExpr(
        BFS_NR_EXPR,
        *keep_columns,
        *(build_concat_expr(index, field.name) for index, field in enumerate(fields)),
    )
