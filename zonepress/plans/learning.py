"""Spark MLlib models for imputing missing values in the municipalities' type catalogues and comparing them.

Municipalities whose number ends in 0 or 5 form the holdout set for the supervised models, so the results show how
well each model generalizes to unseen catalogues.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.sql import literal_list
from zonepress.model.capture import BASE_ZONES, VALUE_RANGES
from zonepress.operators import catalogue
from zonepress.operators.catalogue import filter_by_layers
from zonepress.operators.codes import collect_code_lists, is_known_code
from zonepress.operators.columns import with_column_once
from zonepress.operators.joins import splittable_join
from zonepress.session import checkpoint
from zonepress.sources.tables import Source, open_tables

HOLDOUT_FLAG = "right(t_datasetname, 1) IN ('0', '5') AS held_out"

NUM_HASH_BUCKETS = 2**16

_NAME_TOKENS = (
    r"regexp_extract_all(lower(coalesce(bezeichnung, '')), r'[\p{L}\p{M}]+|[0-9]+', 0)"
)


def learn_cantonal_type(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each type's cantonal code from its names and numeric fields, to impute missing codes and flag anomalies.

    A naive Bayes classifier is trained in one pass on the types that have a known code. Candidates are restricted to
    the codes of the type's layer, and ``confidence`` is the top prediction's probability normalized over them.
    """
    tables = open_tables(spark, source)
    token_exprs = "'short ' || lower(trim(abkuerzung)), 'floors ' || geschosszahl, 'ratio ' || round(nutzungsziffer, 1)"
    types = tables["plan_type"].selectExpr(
        "t_id",
        "layer",
        "typ_kt",
        f"({is_known_code(collect_code_lists(tables['enum_code']), 'typ_kt', 'typ_kt', 'layer')}) IS TRUE AS labelled",
        HOLDOUT_FLAG,
        f"transform({_NAME_TOKENS} || array_compact(array({token_exprs})), clue -> layer || ' ' || clue) AS clues",
    )
    output_columns = types.columns[:-1]
    types = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=2**15, binary=True
    ).transform(types)
    train_df = types.filter("labelled AND NOT held_out")
    classes = sorted(train_df.select("layer", "typ_kt").distinct().collect())
    if not classes:
        return types.selectExpr(
            *output_columns,
            "string(NULL) AS suggested_typ_kt",
            "double(NULL) AS confidence",
        )

    layers, codes = (f"array({literal_list(column)})" for column in zip(*classes))
    label_expr = f"array_position(array({literal_list(map(':'.join, classes))}), layer || ':' || typ_kt) - 1 AS label"
    model = NaiveBayes(smoothing=0.02, predictionCol="", probabilityCol="").fit(
        train_df.selectExpr("features", label_expr)
    )
    scored = with_column_once(
        model.transform(types), "scores", vector_to_array("rawPrediction")
    )
    class_scores_expr = f"transform(scores, (score, i) -> struct(score AS score, {codes}[i] AS code, {layers}[i] AS layer))"
    return scored.selectExpr(
        *output_columns,
        f"sort_array(filter({class_scores_expr}, c -> c.layer = layer), false) AS ranking",
    ).selectExpr(
        *output_columns,
        "get(ranking, 0).code AS suggested_typ_kt",
        "try_divide(1D, aggregate(ranking, 0D, (odds, c) -> odds + exp(c.score - ranking[0].score))) AS confidence",
    )


def learn_usage_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the usage ratio of base zone types, to impute missing values and detect outliers.

    Ratio types use different scales, so each token is crossed with the ratio type. All tokens are encoded with
    feature hashing, and a ridge regression is fitted with an iterative solver (L-BFGS).
    """
    tokens_expr = (
        f"array('', 'type ' || typ_kt, 'floors ' || geschosszahl) || {_NAME_TOKENS}"
    )
    types = filter_by_layers(
        open_tables(spark, source)["plan_type"], [BASE_ZONES]
    ).filter("nutzungsziffer_art IS NOT NULL")
    types = types.selectExpr(
        "t_id",
        "nutzungsziffer",
        HOLDOUT_FLAG,
        f"transform(array_compact({tokens_expr}), clue -> lower(trim(nutzungsziffer_art)) || ' ' || clue) AS clues",
    )
    train_df = types.filter("nutzungsziffer IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        return types.selectExpr(
            "t_id", "nutzungsziffer", "held_out", "double(NULL) AS estimate"
        )

    encoder = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    regression = LinearRegression(
        labelCol="nutzungsziffer",
        regParam=0.001,
        standardization=False,
        solver="l-bfgs",
    )
    min_ratio, max_ratio = VALUE_RANGES["nutzungsziffer"]
    return (
        regression.fit(encoder.transform(train_df))
        .transform(encoder.transform(types))
        .selectExpr(
            "t_id",
            "nutzungsziffer",
            "held_out",
            f"least(greatest(prediction, {min_ratio}), {max_ratio}) AS estimate",
        )
    )


def learn_municipality_clusters(
    spark: SparkSession, source: Source, n_clusters: int = 4
) -> DataFrame:
    """Cluster municipalities by their base zone distribution with k-means, for peer comparison.

    The feature vector is the share of zones per cantonal type; ``distance`` is its Euclidean distance to the centroid.
    """
    tables = open_tables(spark, source)
    codes = collect_code_lists(tables["enum_code"]).get(BASE_ZONES, [None])
    types = catalogue.select_types(tables, "typ_kt AS code", layers=[BASE_ZONES])
    zones = splittable_join(
        tables["plan_feature"],
        types.filter(f"code IN ({literal_list(codes)})"),
        ["typ", "layer"],
    )
    shares_expr = f"transform(array({literal_list(codes)}), code -> coalesce(counts[code], 0) / n_features) AS mix"
    distributions = checkpoint(
        zones.groupBy("t_datasetname", "code")
        .count()
        .groupBy("t_datasetname")
        .agg(
            F.expr("sum(count) AS n_features"),
            F.expr("map_from_entries(collect_list(struct(code, count))) AS counts"),
        )
        .selectExpr("t_datasetname", "n_features", shares_expr)
        .withColumn("features", array_to_vector("mix"))
    )
    distinct_vectors = sorted(
        row.mix for row in distributions.select("mix").distinct().take(n_clusters + 1)
    )
    centroids = (
        distinct_vectors
        if len(distinct_vectors) <= n_clusters
        else _fit_kmeans_centroids(distributions, n_clusters)
    )
    distances_expr = f"""transform(
        from_json('{json.dumps(centroids)}', 'array<array<double>>'),
        mean -> sqrt(aggregate(zip_with(mix, mean, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap))
    ) AS distances"""
    return distributions.selectExpr("*", distances_expr).selectExpr(
        "t_datasetname",
        "n_features",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        "array_min(distances) AS distance",
    )


def _fit_kmeans_centroids(
    distributions: DataFrame, n_clusters: int, max_attempts: int = 20
) -> list[list[float]]:
    """Fit k-means to convergence and return the centroids, retrying with a new seed if any cluster is empty."""
    for seed in range(max_attempts):
        model = KMeans(k=n_clusters, seed=seed, tol=1e-12, maxIter=500).fit(
            distributions
        )
        sizes = model.summary.clusterSizes
        if len(sizes) == n_clusters and all(sizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means left a cluster empty in {max_attempts} attempts")
