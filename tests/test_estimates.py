"""Tests that compare sketch estimates with exact counts and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from tests.support.builders import read_table
from tests.support.compare import assert_rows, run_sql
from zonepress.plans import learning, reports, reports_sql


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def read_enum_codes(folder):
    return {
        (row["code_list"], row["ilicode"]) for row in read_table(folder, "enum_code")
    }


def test_approx_documents_per_type_is_within_five_percent(spark, large):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(large, reports_sql.EXACT_DOCUMENTS_PER_TYPE)[1]
    }
    approx = {
        row[:2]: row[2:]
        for row in reports.approx_documents_per_type(spark, large).collect()
    }
    assert approx == {
        key: (n, pytest.approx(n_documents, rel=0.05, abs=2))
        for key, (n, n_documents) in exact.items()
    }


def test_cantonal_type_accuracy_on_held_out_municipalities(spark, large):
    rows = learning.learn_cantonal_type(spark, large).collect()
    codes = read_enum_codes(large)
    types_by_id = {row["t_id"]: row for row in read_table(large, "plan_type")}
    assert len(rows) == len(types_by_id)
    for row in rows:
        assert row.labelled == ((row.layer, row.typ_kt) in codes)
        assert row.held_out == types_by_id[row.t_id]["t_datasetname"].endswith(
            ("0", "5")
        )
        assert (row.layer, row.suggested_typ_kt) in codes
        assert 0 < row.confidence <= 1
    assert (
        fmean(
            row.suggested_typ_kt == row.typ_kt
            for row in rows
            if row.labelled and row.held_out
        )
        >= 0.85
    )


def test_held_out_labels_do_not_leak_and_untrained_layers_get_no_prediction(
    spark, source
):
    types = [
        dict(typ_kt="Wohnen", bezeichnung="Wohnzone"),
        dict(typ_kt="Gewerbe", bezeichnung="Gewerbezone", t_datasetname="2405"),
        dict(),
        dict(typ_kt="Baum", layer="ueberlagernd_punkt", t_datasetname="2410"),
    ]
    predictions_df = learning.learn_cantonal_type(
        spark, source(plan_type=types)
    ).select("t_id", "suggested_typ_kt", "confidence")
    assert_rows(
        predictions_df,
        [(1, "Wohnen", 1.0), (2, "Wohnen", 1.0), (3, "Wohnen", 1.0), (4, None, None)],
    )


def test_usage_ratio_model_beats_mean_baseline_on_held_out_municipalities(spark, large):
    rows = learning.learn_usage_ratio(spark, large).collect()
    assert all(0 <= row.estimate <= 9.99 for row in rows)
    labelled = [
        (float(row.nutzungsziffer), row.estimate, row.held_out)
        for row in rows
        if row.nutzungsziffer is not None
    ]
    train_mean = fmean(ratio for ratio, _, held_out in labelled if not held_out)
    errors = [
        (abs(ratio - estimate), abs(ratio - train_mean))
        for ratio, estimate, held_out in labelled
        if held_out
    ]
    model_mae, baseline_mae = map(fmean, zip(*errors))
    assert model_mae <= 0.6 * baseline_mae


@pytest.mark.parametrize("ratio", ["0.00", "0.50"])
def test_usage_ratio_model_trains_on_single_row(spark, source, ratio):
    types = [
        dict(nutzungsziffer_art="Grundanteil", nutzungsziffer=Decimal(ratio)),
        dict(nutzungsziffer_art="unseen"),
        dict(),
    ]
    estimates_df = learning.learn_usage_ratio(spark, source(plan_type=types)).select(
        "t_id", "estimate"
    )
    assert_rows(estimates_df, [(1, float(ratio)), (2, float(ratio))])


def test_usage_ratio_model_handles_high_cardinality_features(spark, source):
    types = [
        dict(
            nutzungsziffer_art="floor area",
            bezeichnung=str(n),
            nutzungsziffer=Decimal(n % 3),
        )
        for n in range(600)
    ]
    estimates = learning.learn_usage_ratio(spark, source(plan_type=types * 3)).collect()
    assert sum(
        round(row.estimate) == row.nutzungsziffer for row in estimates
    ) > 0.97 * len(estimates)


def test_each_municipality_is_assigned_to_nearest_centroid(spark, sample):
    codes = sorted(
        code for name, code in read_enum_codes(sample) if name == "grundnutzung"
    )
    code_by_id = {
        row["t_id"]: row["typ_kt"]
        for row in read_table(sample, "plan_type")
        if row["layer"] == "grundnutzung"
    }
    counts = defaultdict(Counter)
    for row in read_table(sample, "plan_feature"):
        if row["layer"] == "grundnutzung" and code_by_id.get(row["typ"]) in codes:
            counts[row["t_datasetname"]][code_by_id[row["typ"]]] += 1
    vectors = {
        dataset: [zones[code] / zones.total() for code in codes]
        for dataset, zones in counts.items()
    }

    rows = learning.learn_municipality_clusters(spark, sample).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (name, zones.total()) for name, zones in counts.items()
    )
    assert {row.cluster_no for row in rows} == {0, 1, 2, 3}
    centroids = [
        list(
            map(
                fmean,
                zip(
                    *(vectors[row.t_datasetname] for row in rows if row.cluster_no == n)
                ),
            )
        )
        for n in range(4)
    ]
    for row in rows:
        distances = [
            math.dist(vectors[row.t_datasetname], centroid) for centroid in centroids
        ]
        assert (
            row.distance == pytest.approx(distances[row.cluster_no]) == min(distances)
        )


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, source):
    folder = source(
        plan_type=[dict(typ_kt="Gewerbe"), dict(typ_kt="Wohnen")],
        plan_feature=[
            dict(t_datasetname=str(2401 + n), typ=1 + n % 2) for n in range(6)
        ],
    )
    clusters_df = (
        learning.learn_municipality_clusters(spark, folder)
        .groupBy("cluster_no", "distance")
        .count()
    )
    assert_rows(clusters_df, [(0, 0.0, 3), (1, 0.0, 3)])
