"""Tests for the layer and document jobs on a small synthetic plan, with hand-computed expected results."""

import json

import pytest

from tests.support.builders import make_edges, write_tables
from tests.support.compare import assert_rows
from zonepress.model.capture import (
    ACCESS_LAYERS,
    OVERLAY_AREAS,
    OVERLAY_LINES,
    OVERLAY_POINTS,
)
from zonepress.plans import (
    cascades,
    checks,
    documents,
    json_publication,
    publication,
    reports,
)

OVERLAY_LAYERS = (OVERLAY_AREAS, OVERLAY_LINES, OVERLAY_POINTS)
LINK_PREFIX = "https://plans.example/pdf/"


@pytest.fixture(scope="module")
def plan(tmp_path_factory):
    """Write a plan with one feature in each of six layers, and return its directory.

    Every feature's type cites documents 1 and 3, and overlay features also cite document 4.
    Documents 1 and 4 reference document 2.
    """
    layers = list(enumerate((*OVERLAY_LAYERS, *ACCESS_LAYERS), 1))
    features = [
        dict(layer=layer, typ=n, dokument=4 if layer in OVERLAY_LAYERS else None)
        for n, layer in layers
    ]
    features[0]["plandokument"] = 1
    return write_tables(
        tmp_path_factory.mktemp("plan"),
        plan_feature=features,
        plan_type=[dict(layer=layer, typ_kt=f"kind {n}") for n, layer in layers],
        type_document=[
            dict(layer=layer, typ=n, dokument=doc_id)
            for n, layer in layers
            for doc_id in (1, 3, 3)
        ],
        legal_document=[
            dict(titel="b", textimweb="b.pdf"),
            dict(titel="deep"),
            dict(kanton="SO"),
            dict(titel="a"),
        ],
        document_edge=make_edges((1, 2), (4, 2), (4, 2), (9, None)),
        plan_document=[dict(titel="plan", planimweb="p.pdf")],
        plan_perimeter=[dict(name_nummer="north", t_datasetname="2402")],
        label_pos=[
            *(
                dict(layer=ACCESS_LAYERS[0], objekt=n, ori=7, t_datasetname="2500")
                for n in (4, 4, 5, 99)
            ),
            *(dict(layer="perimeter", perimeter=n) for n in (1, 1, 99)),
        ],
    )


def test_flat_overlay_areas(spark, plan):
    df = publication.publish_overlay_areas(spark, plan).select(
        "dok_titel", "dok_textimweb", "plan_planimweb"
    )
    assert_rows(df, [("a, b", f"{LINK_PREFIX}b.pdf", f"{LINK_PREFIX}p.pdf")])


@pytest.mark.parametrize(("kind", "name"), [(4, "areas"), (5, "lines"), (6, "points")])
def test_flat_access_layers(spark, plan, kind, name):
    df = getattr(publication, f"publish_access_{name}")(spark, plan)
    assert_rows(
        df.select("bfs_nr", "typ_kt", "dok_titel", "dok_kanton"),
        [(2401, f"kind {kind}", "b", "SO")],
    )


def test_labels(spark, plan):
    access_labels_df = publication.publish_access_labels(spark, plan).select(
        "bfs_nr", "typ_kt", "pos_ori"
    )
    assert_rows(access_labels_df, [(2401, "kind 4", 7), (None, None, 7)])
    perimeter_labels_df = publication.publish_perimeter_labels(spark, plan).select(
        "t_id", "bfs_nr", "name_nummer"
    )
    assert_rows(
        perimeter_labels_df, [(5, 2401, "north"), (6, 2401, "north"), (7, 2401, None)]
    )


@pytest.mark.parametrize("shape", ["areas", "lines", "points"])
@pytest.mark.parametrize(
    ("family", "listed"), [("overlay", [1, 2, 3, 2, 4]), ("access", [1, 2])]
)
def test_json_layers(spark, plan, family, shape, listed):
    (row,) = getattr(json_publication, f"json_{family}_{shape}")(spark, plan).collect()
    assert [
        json.loads(document)["t_id"] for document in row.dok_id.split(";")
    ] == listed
    if (family, shape) == ("overlay", "areas"):
        assert json.loads(row.dok_titel)["planimweb_absolut"] == f"{LINK_PREFIX}p.pdf"


def test_document_graph(spark, plan):
    assert_rows(
        documents.document_roots(spark, plan),
        [(1, "2401", "b", 1), (4, "2401", "a", 1), (9, None, None, 0)],
    )
    expected_groups = [
        (1, 1, 3, 1),
        (2, 1, 3, 1),
        (4, 1, 3, 1),
        (3, 3, 1, 1),
        (9, 9, 1, 0),
    ]
    assert_rows(documents.document_groups(spark, plan), expected_groups)
    nodes = documents.document_graph_json(spark, plan).collect()
    titles = {
        doc_id: doc_json and json.loads(doc_json)["titel"] for doc_id, doc_json in nodes
    }
    assert titles == {1: "b", 2: "deep", 4: "a", 9: None, None: None}


def test_document_links_and_transitive_closure(spark, plan):
    links_df = (
        documents.feature_document_links(spark, plan)
        .filter("feature_id IN (1, 4)")
        .drop("layer")
    )
    assert_rows(
        links_df,
        [
            (1, 4, True, False),
            *((n, doc_id, False, True) for n in (1, 4) for doc_id in (1, 3)),
        ],
    )
    closure_df = (
        cascades.type_document_closure(spark, plan)
        .filter("typ = 5")
        .drop("layer", "typ")
    )
    assert_rows(closure_df, [(1, 1, True), (1, 2, True), (3, 3, False)])


def test_load_audit_and_citation_counts(spark, plan):
    audit_df = checks.capture_load_audit(spark, plan).filter(
        "class_name IN ('document_edge', 'label_pos.perimeter')"
    )
    assert_rows(
        audit_df,
        [
            ("document_edge", "2401", 1, 4, 1, 4),
            ("label_pos.perimeter", "2401", 1, 3, 5, 7),
        ],
    )
    assert_rows(
        reports.approx_most_cited_documents(spark, plan),
        [(1, 6, 24), (2, 3, 24), (3, 12, 24), (4, 3, 24)],
    )
