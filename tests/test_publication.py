"""Tests for publication rules and partial updates, using small hand-computed cases."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import make_edges, point
from tests.support.compare import assert_matches_sql, assert_rows
from zonepress.functions.documents import LINK_PREFIX_CONF_KEY
from zonepress.model.publication import (
    FEATURE_TABLES,
    PUBLICATION_TABLES,
    QUARANTINE,
    ZONING_LABELS,
)
from zonepress.plans import (
    documents,
    json_publication,
    publication,
    publication_sql,
    reports,
)
from zonepress.sources.store import TableStore


def test_aggregates_documents_into_sorted_distinct_strings(spark, source):
    source_dir = source(
        legal_document=[
            dict(
                titel="b",
                gemeinde=10,
                textimweb="x.pdf",
                rechtsvorschrift=True,
                publiziertab=date(2017, 10, 2),
            ),
            dict(titel="a", gemeinde=9, abkuerzung="", rechtsvorschrift=False),
            dict(titel="b", textimweb=""),
            dict(offiziellenr="untitled, of the type"),
            dict(offiziellenr="untitled, the feature's own"),
        ],
        plan_type=[dict()],
        type_document=[dict(typ=1, dokument=doc_id) for doc_id in (1, 2, 3, 3, 4, 99)],
        plan_feature=[
            dict(t_ili_tid="a", typ=1, dokument=1),
            dict(t_ili_tid="b", typ=1, dokument=5),
            dict(typ=99),
        ],
    )
    columns = (
        "titel",
        "gemeinde",
        "abkuerzung",
        "kanton",
        "offiziellenr",
        "rechtsvorschrift",
        "publiziertab",
        "textimweb",
    )
    links = "https://plans.example/pdf/, https://plans.example/pdf/x.pdf"
    expected_values = (
        "a, b",
        "10, 9",
        "",
        None,
        "untitled, of the type",
        "false, true",
        "2017-10-02",
        links,
    )
    published_df = publication.publish_base_zoning(spark, source_dir).select(
        "t_ili_tid", *(f"dok_{name}" for name in columns)
    )
    assert_rows(
        published_df, [("a", *expected_values), ("b", *expected_values), (None,) * 9]
    )


def test_merges_duplicate_features_with_identical_types_and_combines_documents(
    spark, source
):
    source_dir = source(
        legal_document=[dict(titel=title) for title in "abcd"],
        plan_type=[dict(typ_kt="Wohnen"), dict(typ_kt="Wohnen")],
        type_document=[dict(typ=1, dokument=1), dict(typ=2, dokument=2)],
        plan_feature=[
            dict(typ=1, dokument=3),
            dict(typ=2, dokument=4),
            dict(typ=2, geometrie=point(0, 0)),
        ],
    )
    assert_rows(
        publication.publish_base_zoning(spark, source_dir).select("dok_titel"),
        [("a, b, c, d",), ("b",)],
    )


def test_links_use_configured_prefix_except_for_overlay_points(
    spark, source, configure
):
    configure({LINK_PREFIX_CONF_KEY: "https://register.example/it's/${x}/"})
    source_dir = source(
        legal_document=[dict(titel="", textimweb="x.pdf")],
        plan_feature=[
            dict(layer=layer, dokument=1)
            for layer in ("ueberlagernd_linie", "ueberlagernd_punkt")
        ],
    )
    line_row = publication.publish_overlay_lines(spark, source_dir).first()
    assert line_row.dok_textimweb == "https://register.example/it's/${x}/x.pdf"
    assert (
        publication.publish_overlay_points(spark, source_dir).first().dok_textimweb
        == "x.pdf"
    )


def test_labels_are_deduplicated_per_feature_and_orphans_have_null_municipality(
    spark, source
):
    source_dir = source(
        plan_feature=[
            dict(t_datasetname="2402"),
            dict(t_datasetname="2402"),
            dict(layer="ueberlagernd_linie"),
        ],
        label_pos=[
            dict(objekt=feature_id, ori=5) for feature_id in (1, 1, 2, 3, 99, None)
        ],
    )
    assert_rows(
        publication.publish_zoning_labels(spark, source_dir).select(
            "bfs_nr", "pos_ori"
        ),
        [(2402, 5), (2402, 5), (None, 5)],
    )


def test_office_name_is_published_only_when_requested(spark, source):
    source_dir = source(plan_office=[dict(aname="Planwerk")], data_stock=[dict(amt=1)])
    assert (
        publication.publish_transfer_metadata(spark, source_dir).first().amt_name
        is None
    )
    assert (
        publication.publish_transfer_metadata(spark, source_dir, with_office_name=True)
        .first()
        .amt_name
        == "Planwerk"
    )


def test_json_versions_include_different_documents(spark, source):
    features = {
        "lone link": (1, None),
        "cascade": (2, None),
        "own lone": (None, 4),
        "both": (2, 1),
        "own cascade": (None, 1),
    }
    source_dir = source(
        legal_document=[dict() for _ in range(4)],
        document_edge=make_edges((1, 2), (1, 3), (1, 99)),
        plan_type=[dict(), dict()],
        type_document=[dict(typ=1, dokument=4), dict(typ=2, dokument=1)],
        plan_feature=[
            dict(t_ili_tid=name, typ=type_id, dokument=doc_id)
            for name, (type_id, doc_id) in features.items()
        ],
    )

    def collect_document_ids(job):
        json_by_tid = {
            row.t_ili_tid: row.dok_id for row in job(spark, source_dir).collect()
        }
        return [
            json_by_tid[name]
            and [json.loads(text)["t_id"] for text in json_by_tid[name].split(";")]
            for name in features
        ]

    assert collect_document_ids(json_publication.json_base_zoning) == [
        [4],
        [1, 2, 3],
        None,
        [1, 2, 3, 1, 1, 1, 2, 3],
        [1, 1, 1, 2, 3],
    ]
    assert collect_document_ids(json_publication.json_base_zoning_first_version) == [
        None,
        [1, 2, 3],
        None,
        [1, 2, 3, 1],
        None,
    ]


def test_document_json_is_compact_and_round_trips(spark, source):
    title = 'a "b" \\ /; \t\n\r\b\f\x01\x1f \\u001F ä 🌳'
    source_dir = source(
        legal_document=[
            dict(titel=title, publiziertab=date(1900, 1, 1), rechtsvorschrift=False)
        ]
    )
    doc_json = documents.document_json(spark, source_dir).first().json_dokument
    parsed = json.loads(doc_json)
    assert doc_json == json.dumps(parsed, ensure_ascii=False, separators=(",", ":"))
    expected = dict(
        titel=title,
        publiziertab="1900-01-01",
        rechtsvorschrift=False,
        textimweb_absolut=None,
    )
    assert expected.items() <= parsed.items()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_non_integer_dataset_name_fails_and_preserves_existing_table(
    spark, source, target, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    existing_rows = publication.publish_perimeters(
        spark, source(plan_perimeter=[dict()]), target
    ).collect()
    invalid_source_dir = source(
        plan_perimeter=[dict(t_datasetname="25x2")],
        plan_feature=[dict(t_datasetname="25.2")],
    )
    with pytest.raises(PySparkException, match="no integer: 25x2"):
        publication.publish_perimeters(spark, invalid_source_dir, target)
    with pytest.raises(PySparkException, match="no integer: 25.2"):
        reports.zoning_area_statistics(spark, invalid_source_dir).collect()
    assert_rows(
        TableStore(spark, target)
        .read(PUBLICATION_TABLES["vs_perimeter_verfahrensstand"])
        .drop("t_ili_tid"),
        existing_rows,
    )


def test_overlong_values_fail_in_strict_mode_or_are_quarantined_untruncated(
    spark, source, target
):
    source_dir = source(
        plan_feature=[dict(rechtsstatus="🌳" * 20), dict(rechtsstatus="x" * 21, typ=1)],
        plan_type=[dict(typ_kt="y" * 61)],
    )
    with pytest.raises(
        PySparkException, match="row 2 is too long in rechtsstatus,typ_kt"
    ):
        publication.publish_all_tables(spark, source_dir, target, strict=True)
    publication.publish_conform_target(spark, source_dir, target)
    store = TableStore(spark, target)
    assert_rows(
        store.read(FEATURE_TABLES["grundnutzung"]).select("t_id", "dok_titel"),
        [(1, None)],
    )
    assert_rows(
        store.read(QUARANTINE).select("t_id", "too_long", "typ_kt"),
        [(2, "rechtsstatus,typ_kt", "y" * 61)],
    )


def test_conforming_existing_publication_preserves_documents(spark, source, target):
    source_dir = source(
        legal_document=[dict(titel="Reglement"), dict(titel="Beschluss")],
        plan_type=[dict()],
        type_document=[dict(typ=1, dokument=1)],
        plan_feature=[dict(t_ili_tid="a", typ=1, dokument=2)],
    )
    published_rows = publication.publish_base_zoning(
        spark, source_dir, target
    ).collect()
    publication.publish_conform_target(spark, source_dir, target)
    assert [row.dok_titel for row in published_rows] == ["Beschluss, Reglement"]
    assert_rows(
        TableStore(spark, target).read(FEATURE_TABLES["grundnutzung"]).drop("t_id"),
        published_rows,
    )


def test_publish_all_tables_matches_per_table_queries(spark, source, target):
    source_dir = source(**generate_edge_case_tables(seed=1))
    publication.publish_all_tables(spark, source_dir, target)
    store = TableStore(spark, target)
    for table, sql in [
        (FEATURE_TABLES["grundnutzung"], publication_sql.BASE_ZONING),
        (FEATURE_TABLES["ueberlagernd_flaeche"], publication_sql.OVERLAY_AREAS),
        (FEATURE_TABLES["ueberlagernd_punkt"], publication_sql.OVERLAY_POINTS),
        (FEATURE_TABLES["erschliessung_linienobjekt"], publication_sql.ACCESS_LINES),
        (ZONING_LABELS, publication_sql.ZONING_LABELS),
    ]:
        assert_matches_sql(store.read(table).drop("t_id"), source_dir, sql)
    for table in PUBLICATION_TABLES.values():
        keys = [row.t_id for row in store.read(table).collect()]
        assert len(set(keys) - {None}) == len(keys) > 0
