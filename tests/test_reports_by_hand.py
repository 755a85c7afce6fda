"""Tests for reports and data quality checks on a small synthetic canton, with hand-computed expected rows."""

from datetime import date

import pytest

from tests.support.builders import make_edges, point, polygon, square, write_tables
from tests.support.compare import assert_rows
from zonepress.jobs import JOBS

ZONES = "grundnutzung"
TREES = "ueberlagernd_punkt"
ROADS = "erschliessung_linienobjekt"
PLOT = polygon(square(0, 0, 10))
LINK = "https://plans.example/pdf/"

# The document graph has two branches: 1 -> 2 -> 4 and the shorter 1 -> 3. Primary keys start at 1 in each table.
CANTON_TABLES = dict(
    legal_document=[
        dict(titel="Reglement", textimweb="r.pdf", t_ili_tid="x"),
        dict(titel="Beschluss", textimweb="HTTP://elsewhere.example", dokumentid=" "),
        dict(titel="Bericht", rechtsstatus="Gueltig"),
        dict(),
        dict(titel="Entwurf", t_datasetname="2402", t_ili_tid="x"),
    ],
    document_edge=make_edges((1, 2), (2, 4), (1, 3)),
    plan_type=[
        dict(
            typ_kt="Wohnen",
            code_kommunal="1100",
            bezeichnung="W2",
            verbindlichkeit="bindend",
        ),
        dict(layer=ROADS, typ_kt="Wohnen", code_kommunal="110"),
        dict(verbindlichkeit="🌳" * 31),
    ],
    type_document=[
        dict(typ=1, dokument=1),
        dict(typ=1, dokument=1),
        dict(layer=ROADS, typ=2, dokument=2),
        dict(typ=None, dokument=1),
    ],
    plan_feature=[
        dict(
            t_ili_tid="a",
            typ=1,
            rechtsstatus="gueltig",
            publiziertab=date(2020, 1, 1),
            geometrie=PLOT,
        ),
        dict(
            t_ili_tid="a",
            typ=1,
            rechtsstatus="gueltig",
            publiziertab=date(2020, 1, 1),
            geometrie=PLOT,
            dokument=4,
        ),
        dict(typ=1, rechtsstatus="vorlaeufig", t_datasetname="2402"),
        dict(layer=ROADS, typ=2),
        dict(
            layer=TREES,
            typ=1,
            dokument=9,
            rechtsstatus="gueltig",
            geometrie=point(1, 1),
        ),
    ],
    label_pos=[dict(objekt=1, ori=399), dict(objekt=1, ori=400)],
    plan_office=[dict(t_datasetname="2400"), dict(t_datasetname="24x1")],
)

LEGAL_BASIS_ROWS = [
    (1, "Reglement", f"{LINK}r.pdf"),
    (2, "Beschluss", f"{LINK}HTTP://elsewhere.example"),
    (3, "Bericht", None),
]
LEGAL_BASIS_ROWS += [(4, None, None)]


def make_legal_basis_rows(*hops_by_document):
    return [(*LEGAL_BASIS_ROWS[doc_id - 1], hops) for doc_id, hops in hops_by_document]


EXPECTED_ROWS = {
    "cascade_lost_documents": [(1, 3, ZONES, 1), (2, 2, ROADS, 0), (2, 4, ROADS, 1)],
    "type_document_ids": [(ZONES, 1, [1, 2, 4]), (ZONES, None, [1, 2, 4])],
    "document_impact": [
        (1, 3, 3, 2),
        (2, 1, 4, 2),
        (3, 0, 3, 2),
        (4, 1, 4, 2),
        (5, 0, 0, 0),
    ],
    "nested_feature_documents": [
        (1, ZONES, make_legal_basis_rows((1, 0), (2, 1), (3, 1), (4, 2))),
        (2, ZONES, make_legal_basis_rows((1, 0), (4, 0), (2, 1), (3, 1))),
        (3, ZONES, make_legal_basis_rows((1, 0), (2, 1), (3, 1), (4, 2))),
        (4, ROADS, make_legal_basis_rows((2, 0), (4, 1))),
        (5, TREES, []),
    ],
    "cascade_chains_by_source": [
        (1, True, 1, 2, ["1", "2"], 1),
        (1, True, 3, 3, ["1", "3"], 1),
        (2, False, 2, 4, ["2", "4"], 1),
        (2, False, 2, 4, ["1", "2", "4"], 2),
    ],
    "quality_scorecard": [("2401", 4, 1, 1, 1, 1, 0.5), ("2402", 1, 0, 0, 1, 0, 0.0)],
    "municipality_legend": [
        (2401, ZONES, "Wohnen", "1100", "W2", 2, 2, date(2020, 1, 1)),
        (2402, ZONES, "Wohnen", "1100", "W2", 1, 0, None),
        (2401, ROADS, "Wohnen", "110", None, 1, 0, None),
    ],
    "decode_feature_codes": [
        (1, ZONES, "GUELTIG", "WOHNEN", "BINDEND", None),
        (2, ZONES, "GUELTIG", "WOHNEN", "BINDEND", None),
        (3, ZONES, "VORLAEUFIG", "WOHNEN", "BINDEND", None),
        (4, ROADS, None, None, None, None),
        (5, TREES, "GUELTIG", None, None, None),
    ],
    "check_dataset_numbers": [
        ("2401", 2401, "ok", 20, 6),
        ("2402", 2402, "ok", 2, 2),
        ("2400", 2400, "out_of_range", 1, 1),
        ("24x1", None, "not_a_number", 1, 1),
    ],
    "check_code_domains": [
        ("legal_document", 3, "rechtsstatus", "2401", "Gueltig", "unknown"),
        ("plan_type", 2, "typ_kt", "2401", "Wohnen", "unknown"),
        ("plan_type", 3, "verbindlichkeit", "2401", "🌳" * 31, "unknown"),
        ("plan_feature", 3, "rechtsstatus", "2402", "vorlaeufig", "inactive"),
    ],
    "check_orphan_references": [
        ("plan_feature", 3, "typ", "2402", 1, "other_dataset"),
        ("plan_feature", 5, "typ", "2401", 1, "wrong_layer"),
        ("plan_feature", 5, "dokument", "2401", 9, "missing"),
    ],
    "check_publication_widths": [("plan_type", 3, "verbindlichkeit", "2401", 31, 30)],
    "check_capture_rules": [
        ("legal_document", 2, "dokumentid", "2401", "leave_empty"),
        ("legal_document", 2, "textimweb", "2401", "relative_path"),
        ("plan_type", 2, "code_kommunal", "2401", "four_digits"),
        ("label_pos", 2, "ori", "2401", "gon_range"),
    ],
    "check_duplicate_object_ids": [
        ("x", 2, 2, "legal_document"),
        ("a", 2, 1, "plan_feature"),
    ],
    "check_merged_features": [(1, ZONES, "2401", 1, 2), (2, ZONES, "2401", 1, 2)],
    "check_unused_objects": [
        ("plan_type", 3, "2401"),
        ("legal_document", 5, "2402"),
        ("plan_office", 1, "2400"),
        ("plan_office", 2, "24x1"),
    ],
    "check_zoning_overlap_shapes": [(1, 1, "2401", 2, 2, 100.0)],
    "json_all_layers": [
        (ZONES, 2401, 2, 2),
        (ZONES, 2402, 1, 1),
        (ROADS, 2401, 1, 0),
        (TREES, 2401, 1, 0),
    ],
    "json_base_zoning_all_reachable": [
        (2401, list("1234")),
        (2401, list("12344")),
        (2402, list("1234")),
    ],
    "document_json_positional": [
        (1, "Reglement"),
        (2, "Beschluss"),
        (3, "Bericht"),
        (4, None),
        (5, "Entwurf"),
    ],
}

# For jobs that return long JSON strings, compare only these projections.
PROJECTIONS_BY_JOB = {
    "json_base_zoning_all_reachable": [
        "bfs_nr",
        r"""regexp_extract_all(dok_id, r'"t_id":(\d+)')""",
    ],
    "document_json_positional": ["t_id", "get_json_object(json_dokument, '$.f3')"],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, run_ahead):
    source_dir = write_tables(tmp_path_factory.mktemp("canton"), **CANTON_TABLES)

    def assert_job_output(name):
        assert_rows(
            JOBS[name](spark, source_dir).selectExpr(PROJECTIONS_BY_JOB.get(name, "*")),
            EXPECTED_ROWS[name],
        )

    return run_ahead(assert_job_output)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(comparisons, name):
    comparisons(name=name)
