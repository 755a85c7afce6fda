"""Tests for reading and validating transfer files. All XML here, including the malformed input, is synthetic."""

import math
import os
from collections import Counter
from datetime import date
from itertools import groupby, pairwise

import pytest

from tests.support.awkward import generate_edge_case_deliveries
from tests.support.builders import (
    make_delivery,
    square,
    write_tables,
    xml_line,
    xml_object,
    xml_surface,
    xml_transfer,
    xml_vertex,
)
from tests.support.compare import assert_rows
from tests.support.slow_deliveries import (
    group_accepted_by_dataset,
    parts_of,
    read_deliveries,
    text_of,
    parse_child_value,
)
from tests.support.slow_geometry import Shape, fit_arc, measure_with_arcs
from zonepress.model.capture import (
    CAPTURE_TABLES,
    MANDATORY_COLUMNS,
    DELIVERY_UNIQUE_KEYS,
)
from zonepress.model.logs import FINDINGS, LOST_CONTENT, UNREADABLE_FILES
from zonepress.plans import deliveries, history
from zonepress.plans.imports import import_replace_datasets
from zonepress.sources.store import TableStore

FAULT_TYPES = ("tid", "reference", "code", "value", "width")
ATTRIBUTES = (
    "name_nummer",
    "rechtsstatus",
    "publiziertab",
    "bemerkungen",
    "erfasser",
    "datum",
)
REFERENCES = ("typ", "dokument", "plandokument")
GEOMETRY_KINDS = {
    "COORD": (1, "point"),
    "POLYLINE": (2, "line"),
    "SURFACE": (3, "polygon"),
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        transfer_file=generate_edge_case_deliveries(seed=1),
    )


@pytest.fixture(scope="module")
def files(folder):
    return read_deliveries(folder)


def make_feature_xml(tid, layer="grundnutzung", **children):
    return xml_object("plan_feature", tid, layer, **children)


def expected_validation_results(files):
    for f in files:
        details = (
            (f.model_ok, len(f.objects), *(f.faults[fault] for fault in FAULT_TYPES))
            if f.readable
            else (None,) * 7
        )
        yield f.file_id, f.readable, *details, f.valid


def test_validation_results_match_brute_force(spark, folder, files, target):
    assert_rows(
        deliveries.import_validate_files(spark, folder, target),
        expected_validation_results(files),
    )
    fault_counts_df = (
        TableStore(spark, target)
        .read(FINDINGS)
        .filter("table_name IS NOT NULL")
        .groupBy("file_id", "fault")
        .count()
    )
    assert_rows(
        fault_counts_df,
        [(f.file_id, fault, n) for f in files for fault, n in f.faults.items()],
    )


def test_only_well_formed_transfer_xml_is_readable(spark, source):
    valid_xml = xml_transfer(make_feature_xml("f"))
    readable = [
        valid_xml,
        "<TRANSFER/>",
        "<TRANSFER></TRANSFER >",
        f'\ufeff<?xml version="1.0"?>\n<!-- <html> --><?note x?><!DOCTYPE TRANSFER>{valid_xml}\n<!-- end -->\n',
        xml_transfer(
            "<!-- </TRANSFER> junk -->",
            make_feature_xml("f", bemerkungen="<![CDATA[</TRANSFER> <]]>"),
        ),
        xml_transfer(*(make_feature_xml(f"f{n}") for n in range(20_000))),
    ]
    unreadable = [
        None,
        "",
        "plain words",
        "<html><TRANSFER/></html>",
        "<TRANSFERS/>",
        valid_xml[:-1],
        valid_xml[:-30],
        valid_xml + "junk",
        valid_xml + valid_xml,
        xml_transfer(make_feature_xml("f", bemerkungen="fish & chips")),
        xml_transfer(
            "<plan_feature><geometrie><ARC></COORD></geometrie></plan_feature>"
        ),
    ]
    folder = source(
        transfer_file=[
            make_delivery(n, text) for n, text in enumerate(readable + unreadable)
        ]
    )
    expected = read_deliveries(folder)
    assert [f.readable for f in expected] == [True] * len(readable) + [False] * len(
        unreadable
    )
    assert_rows(
        deliveries.import_validate_files(spark, folder),
        expected_validation_results(expected),
    )


def test_findings_report_object_column_and_fault_type(spark, source, target):
    text = xml_transfer(
        xml_object(
            "plan_type",
            "t",
            "grundnutzung",
            typ_kt="Baum",
            nutzungsziffer="10.00",
            geschosszahl="2.5",
        ),
        xml_object(
            "plan_type",
            "u",
            "ueberlagernd_punkt",
            typ_kt=" Baum ",
            nutzungsziffer="0.500",
            abkuerzung="x" * 12,
        ),
        xml_object(
            "legal_document",
            "d",
            abkuerzung="x" * 11,
            rechtsvorschrift="TRUE",
            gemeinde="2147483648",
        ),
        make_feature_xml(
            "twin",
            typ="u",
            dokument="t",
            rechtsstatus="Gueltig",
            datum="2023-02-29",
            name_nummer="🌳" * 20,
        ),
        make_feature_xml(
            "twin",
            typ="t",
            dokument="d",
            rechtsstatus="vorlaeufig",
            datum="2024-02-29",
            publiziertab="2024-2-1",
        ),
        make_feature_xml(None, rechtsstatus=" ", datum="", typ=""),
        model="Landplan_V1",
    )
    result = deliveries.import_validate_files(
        spark, source(transfer_file=[make_delivery(1, text)] * 2), target
    )
    assert_rows(result, [(1, True, False, 6, 3, 2, 2, 6, 1, False)])
    assert_rows(
        TableStore(spark, target).read(FINDINGS).select("tid", "column_name", "fault"),
        [
            (None, None, "model"),
            (None, None, "tid"),
            *[("twin", None, "tid")] * 2,
            *(("twin", column, "reference") for column in ("typ", "dokument")),
            ("t", "typ_kt", "code"),
            ("twin", "rechtsstatus", "code"),
            *(("t", column, "value") for column in ("nutzungsziffer", "geschosszahl")),
            *(("d", column, "value") for column in ("rechtsvorschrift", "gemeinde")),
            *(("twin", column, "value") for column in ("datum", "publiziertab")),
            ("d", "abkuerzung", "width"),
        ],
    )


def test_features_match_brute_force(spark, folder, files):
    assert_rows(
        deliveries.import_read_features(spark, folder),
        (
            (f.file_id, f.dataset, obj.get("TID"), obj.get("LAYER"))
            + tuple(parse_child_value(obj, name) for name in ATTRIBUTES)
            + tuple(text_of(obj, name) for name in REFERENCES)
            for f in files
            for obj in f.of("plan_feature")
        ),
    )


def test_reads_features_from_directory_with_mixed_encodings(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    text = xml_transfer(
        *[
            make_feature_xml(
                "f",
                bemerkungen="\n Gr&#252;n<!-- x --> &amp; schön ",
                datum="2024-05-06",
            )
        ]
        * 2
    )
    (input_dir / "2401 first plan (2).xtf").write_text(text, encoding="utf-8")
    (input_dir / "abcd.xml").write_text(
        f'<?xml version="1.0" encoding="ISO-8859-1"?>{text}', encoding="latin-1"
    )
    (input_dir / "2403_cut.xtf").write_text(text[:-20], encoding="utf-8")
    (input_dir / "2405_empty.xtf").touch()
    (input_dir / "2404_notes.txt").write_text(text, encoding="utf-8")
    (input_dir / "2406").write_text(
        f'<?xml version="1.0" encoding="UTF-16"?>{text}', encoding="utf-16"
    )
    (input_dir / "2407.Xtf").write_text(
        f'<?xml version="1.0"{" " * 200}encoding="windows-1252"?>{text}',
        encoding="cp1252",
    )
    (input_dir / "2408.xtf").write_text(text, encoding="utf-16-be")
    (input_dir / "2409_half.xtf").write_bytes(text.encode("utf-16")[:-1])
    (input_dir / "_2410.xtf").write_text(text, encoding="utf-8")
    features_df = deliveries.import_read_features(spark, os.fspath(input_dir), target)
    datasets = ("2401", "abcd", "2404", "2406", "2407", "2408")
    expected = [(dataset, "Grün & schön", date(2024, 5, 6)) for dataset in datasets]
    assert_rows(
        features_df.select("t_datasetname", "bemerkungen", "datum"), expected * 2
    )
    unreadable = [
        ("2403_cut.xtf", text[:-20]),
        ("2405_empty.xtf", ""),
        ("2409_half.xtf", None),
        ("_2410.xtf", ""),
    ]
    assert_rows(
        TableStore(spark, target)
        .read(UNREADABLE_FILES)
        .select("file_name", "xml_text"),
        unreadable,
    )


def test_names_and_ids_match_exactly_and_unknown_classes_are_counted(
    spark, source, target
):
    texts = [
        xml_transfer(make_feature_xml("f"), '<tree TID="f"><height>3</height></tree>'),
        xml_transfer('<PLAN_FEATURE TID="f" LAYER="grundnutzung"/>'),
        xml_transfer(model=" Landplan_V2 "),
        xml_transfer(make_feature_xml("f"), make_feature_xml("f ")),
        xml_transfer(
            xml_object("plan_type", "t", "grundnutzung"),
            make_feature_xml("g", typ=" t "),
        ),
        xml_transfer(make_feature_xml("f", bemerkungen="\ufffe")),
    ]
    folder = source(
        transfer_file=[make_delivery(n, text) for n, text in enumerate(texts)]
    )
    assert_rows(
        deliveries.import_validate_files(spark, folder, target),
        [
            (0, True, True, 2, 2, 0, 0, 0, 0, False),
            (1, True, True, 1, 0, 0, 0, 0, 0, True),
            (2, True, False, 0, 0, 0, 0, 0, 0, False),
            (3, True, True, 2, 0, 0, 0, 0, 0, True),
            (4, True, True, 2, 0, 1, 0, 0, 0, False),
            (5, False, *[None] * 7, False),
        ],
    )
    unknown_class_df = (
        TableStore(spark, target).read(FINDINGS).filter("fault = 'unknown_class'")
    )
    assert_rows(
        unknown_class_df.select("file_id", "table_name", "tid"),
        [(0, "tree", "f"), (1, "PLAN_FEATURE", "f")],
    )
    features_df = deliveries.import_read_features(spark, folder).select(
        "file_id", "t_ili_tid"
    )
    assert_rows(features_df, [(0, "f"), (3, "f"), (3, "f "), (4, "g")])


def test_attribute_names_are_case_sensitive(spark, source):
    type_xml = xml_object("plan_type", "t", "grundnutzung")
    feature_xml = make_feature_xml("f", typ="x")
    texts = [
        xml_transfer().replace("MODEL=", "model="),
        xml_transfer(make_feature_xml("f")).replace("TID=", "tid="),
        xml_transfer(type_xml, "<tree layer=\"a\" Tid = 't2'/>"),
        xml_transfer(type_xml, feature_xml.replace("REF=", "ref=")),
        xml_transfer(
            make_feature_xml("a tid='b'", bemerkungen='tid="c" <![CDATA[<x tid="d">]]>')
        ),
    ]
    folder = source(
        transfer_file=[make_delivery(n, text) for n, text in enumerate(texts)]
    )
    validation_df = deliveries.import_validate_files(spark, folder).select(
        "file_id", "valid"
    )
    assert_rows(validation_df, enumerate([False, False, False, True, True]))
    features_df = (
        deliveries.import_read_features(spark, folder)
        .filter("file_id = 4")
        .select("t_ili_tid", "bemerkungen")
    )
    assert_rows(features_df, [("a tid='b'", 'tid="c" <x tid="d">')])


def test_references_resolve_to_one_surrogate_key_per_object(spark, folder, files):
    result = deliveries.import_resolve_references(spark, folder)
    expected = []
    for f in filter(lambda f: f.accepted, files):
        table_by_tid = {obj.get("TID"): obj.tag for obj in f.objects}
        references = (
            (obj, child) for obj in f.objects for child in obj.findall("*[@REF]")
        )
        expected += [
            (
                f.file_id,
                obj.tag,
                obj.get("TID"),
                ref.tag,
                table_by_tid[ref.get("REF")],
                ref.get("REF"),
            )
            for obj, ref in references
        ]
    assert_rows(result.drop("t_id", "target_t_id"), expected)
    rows = result.collect()
    key_pairs = {((r.file_id, r.tid), r.t_id) for r in rows} | {
        ((r.file_id, r.target_tid), r.target_t_id) for r in rows
    }
    natural_keys, surrogate_keys = map(set, zip(*key_pairs))
    assert len(natural_keys) == len(surrogate_keys) == len(key_pairs)
    assert min(surrogate_keys) > 0


def assert_built_geometries(spark, folder, files):
    rows_by_key = {
        (r.file_id, r.tid): r
        for r in deliveries.import_build_geometry(spark, folder).collect()
    }
    elements_by_key = {
        (f.file_id, obj.get("TID")): obj
        for f in files
        if f.accepted
        for obj in f.objects
        if parts_of(obj)
    }
    assert rows_by_key.keys() == elements_by_key.keys()
    for key, element in elements_by_key.items():
        row = rows_by_key[key]
        parts = parts_of(element)
        shape = Shape(rows_by_key[key].geometrie)
        assert (shape.kind, row.kind) == GEOMETRY_KINDS[
            element.find("geometrie")[0].tag
        ]
        assert (row.n_rings, row.n_arcs) == (
            len(element.findall(".//BOUNDARY")),
            len(element.findall(".//ARC")),
        )
        lengths, (outer_area, *hole_areas) = zip(*map(measure_with_arcs, parts))
        assert row.length_m == pytest.approx(sum(lengths), rel=1e-6)
        assert row.area_m2 == pytest.approx(
            outer_area - sum(hole_areas) if shape.kind == 3 else 0, rel=1e-6
        )
        for part, linearized in zip(parts, shape.parts, strict=True):
            linearized = [(float(x), float(y)) for x, y in linearized]
            assert linearized[0] == part[0][:2]
            for a, b in pairwise(part):
                end = linearized.index(b[:2], 1)
                segment, linearized = linearized[: end + 1], linearized[end:]
                if arc := len(b) == 4 and fit_arc(a[:2], b[2:], b[:2]):
                    centre, radius, sweep = arc
                    midpoints = [
                        ((p[0] + q[0]) / 2, (p[1] + q[1]) / 2)
                        for p, q in pairwise(segment)
                    ]
                    assert all(
                        abs(math.dist(p, centre) - radius) < 1e-5 for p in segment
                    )
                    assert all(
                        radius - math.dist(p, centre) <= 0.001 for p in midpoints
                    )
                    length = sum(math.dist(*pair) for pair in pairwise(segment))
                    assert length == pytest.approx(radius * abs(sweep), rel=1e-3)
                else:
                    assert len(segment) == 2
            assert len(linearized) == 1


def test_geometries_match_brute_force(spark, folder, files):
    assert_built_geometries(spark, folder, files)


def test_arc_edge_cases(spark, source):
    shapes = [
        xml_surface(
            [(-1, 0), (1, 0, 0, 1), (-1, 0, 0, -1)],
            [(-0.1, 0), (0.1, 0, 0, -0.1), (-0.1, 0, 0, 0.1)],
        ),
        xml_line((0, 0), (0.3, 0.6, 0.1, 0.2)),
        xml_line((0, 0), (0.1, 0.2, 0.3, 0.6)),
        xml_line((0, 0), (0, 0, 5, 5), (4, 0, 4, 0)),
        xml_line((0, 0), (1000, 0, 500, 0.002)),
        xml_line((0, 0), (1, 0, 0.5, 300)),
        xml_vertex(3, 4),
        "",
    ]
    text = xml_transfer(
        *(make_feature_xml(f"f{n}", geometrie=shape) for n, shape in enumerate(shapes))
    )
    folder = source(transfer_file=[make_delivery(1, text)])
    assert_built_geometries(spark, folder, read_deliveries(folder))


def test_malformed_coordinates_preserve_geometry_kind_and_are_logged(
    spark, source, target
):
    shapes = [
        "<COORD><C1>1,5</C1><C2>1</C2></COORD>",
        "<COORD><C1>NaN</C1><C2>1</C2></COORD>",
        "<SURFACE/>",
        "words",
    ]
    text = xml_transfer(
        *(make_feature_xml(f"f{n}", geometrie=shape) for n, shape in enumerate(shapes)),
        '<tree TID="t"/>',
    )
    folder = source(transfer_file=[make_delivery(1, text)])
    geometries_df = deliveries.import_build_geometry(spark, folder, target).select(
        "kind", "geometrie", "area_m2"
    )
    assert_rows(
        geometries_df,
        [(kind, None, None) for kind in ("point", "point", "polygon", None)],
    )
    expected_lost = [
        (1, "2401", "plan_feature", f"f{n}", shape.replace("/>", "></SURFACE>"))
        for n, shape in enumerate(shapes)
    ]
    assert_rows(TableStore(spark, target).read(LOST_CONTENT), expected_lost)

    assert_rows(
        import_replace_datasets(spark, folder, f"{target}-imported"),
        [("plan_feature", "2401", 4, 1)],
    )
    assert_rows(
        TableStore(spark, f"{target}-imported").read(LOST_CONTENT),
        [*expected_lost, (1, "2401", "tree", "t", None)],
    )


def test_audit_log_is_idempotent(spark, folder, files, target):
    expected = []
    for f in filter(lambda f: f.accepted, files):
        class_counts = Counter(
            (basket.get("TOPIC"), ".".join(filter(None, [obj.tag, obj.get("LAYER")])))
            for basket in f.baskets
            for obj in basket
        )
        topic_counts = Counter(
            basket.get("TOPIC") for basket in f.baskets for _ in basket
        )
        expected += [
            (f.file_id, *key, f.dataset, f.sent_at, f.sender, n, topic_counts[key[0]])
            for key, n in class_counts.items()
        ]
    for _ in range(2):
        assert_rows(deliveries.import_audit_log(spark, folder, target), expected)


def test_mandatory_unique_and_cardinality_rules_match_brute_force(spark, folder, files):
    def unique_key(obj):
        return (
            obj.tag,
            obj.get("LAYER"),
            [text_of(obj, column) for column in DELIVERY_UNIQUE_KEYS[obj.tag]],
        )

    def find_violations(file, obj):
        for column in MANDATORY_COLUMNS[obj.tag]:
            field = CAPTURE_TABLES[obj.tag][column]
            if field.used_by(obj.get("LAYER")) and not (
                parts_of if field.type == "binary" else text_of
            )(obj, column):
                yield "mandatory"
        if obj.tag in DELIVERY_UNIQUE_KEYS and all(unique_key(obj)[2]):
            if any(
                other is not obj and unique_key(other) == unique_key(obj)
                for other in file.of(obj.tag)
            ):
                yield "unique"
        if obj.tag == "plan_type" and all(
            text_of(link, "typ") != obj.get("TID") for link in file.of("type_document")
        ):
            yield "cardinality"

    findings_df = deliveries.import_validate_full_model(spark, folder).filter(
        "fault IN ('mandatory', 'unique', 'cardinality')"
    )
    expected = [
        (f.file_id, obj.get("TID"), rule)
        for f in files
        for obj in f.objects
        for rule in find_violations(f, obj)
    ]
    assert_rows(findings_df.select("file_id", "tid", "fault"), expected)


def test_full_model_validation_reports_rule_violations(spark, source):
    def zone(tid, ring, **overrides):
        defaults = dict(
            rechtsstatus="gueltig",
            publiziertab="2020-01-01",
            typ="t",
            geometrie=xml_surface(ring),
        )
        return make_feature_xml(tid, **defaults | overrides)

    def close_ring(ring):
        return [*ring, ring[0]]

    type_attributes = dict(
        typ_kt="Wohnen",
        code_kommunal="5111",
        bezeichnung="Wohnzone",
        verbindlichkeit="bindend",
    )
    valid_objects = [
        xml_object("plan_type", "t", "grundnutzung", **type_attributes),
        xml_object(
            "legal_document",
            "d",
            titel="Reglement",
            publiziertab="2020-01-01",
            rechtsstatus="gueltig",
        ),
        xml_object(
            "plan_document",
            "p",
            titel="Plan",
            publiziertab="2020-01-01",
            rechtsstatus="gueltig",
        ),
        xml_object("type_document", "l", "grundnutzung", typ="t", dokument="d"),
        zone("a", close_ring(square(0, 0, 10))),
        zone("b", close_ring(square(10, 0, 10))),
    ]
    invalid_objects = [
        xml_object(
            "plan_type", "t2", "grundnutzung", geschosszahl="51", **type_attributes
        ),
        xml_object("label_pos", "label", "grundnutzung", objekt="a", ori="400"),
        zone("c", close_ring(square(15, 0, 10)), plandokument="p"),
        zone("open", square(100, 0, 10), rechtsstatus="unheard-of"),
        zone("bow", close_ring([(200, 0), (210, 10), (210, 0), (200, 10)])),
        zone("dot", [], geometrie=xml_vertex(0, 0)),
    ]
    folder = source(
        transfer_file=[
            make_delivery(1, xml_transfer(*valid_objects)),
            make_delivery(2, xml_transfer(*valid_objects, *invalid_objects)),
            make_delivery(3, ""),
        ]
    )
    assert_rows(
        deliveries.import_validate_full_model(spark, folder).select(
            "file_id", "tid", "column_name", "fault", "value", "blocking"
        ),
        [
            (2, "open", "rechtsstatus", "code", "unheard-of", True),
            (3, None, None, "unreadable", None, True),
            *(
                (2, tid, "code_kommunal", "unique", "5111", False)
                for tid in ("t", "t2")
            ),
            *((2, tid, "geometrie", "overlap", "50.00 m2", False) for tid in "bc"),
            (2, "t2", "dokument", "cardinality", "0", False),
            (2, "t2", "geschosszahl", "range", "51", False),
            (2, "label", "ori", "range", "400", False),
            (2, "label", "pos", "mandatory", None, False),
            (2, "c", "plandokument", "layer", "p", False),
            (2, "open", "geometrie", "geometry", "open_ring", False),
            (2, "bow", "geometrie", "geometry", "self_crossing", False),
            (2, "dot", "geometrie", "geometry", "unreadable", False),
        ],
    )


def expected_changes(files):
    def get_feature_snapshot(file):
        return {
            obj.get("TID"): {
                "geometrie": parts_of(obj),
                **{name: text_of(obj, name) for name in ATTRIBUTES + REFERENCES},
            }
            for obj in file.of("plan_feature")
        }

    for dataset, dataset_files in group_accepted_by_dataset(files).items():
        for previous, current in pairwise(dataset_files):
            old, new = get_feature_snapshot(previous), get_feature_snapshot(current)
            for tid in old | new:
                if tid not in old or tid not in new:
                    yield current.file_id, tid, dataset, previous.file_id, (
                        "added" if tid in new else "removed"
                    ), None
                elif changed_columns := sorted(
                    name for name in old[tid] if old[tid][name] != new[tid][name]
                ):
                    yield current.file_id, tid, dataset, previous.file_id, "changed", ",".join(
                        changed_columns
                    )


def expected_history(files):
    for dataset, dataset_files in group_accepted_by_dataset(files).items():
        statuses = [
            {
                obj.get("TID"): (
                    text_of(obj, "rechtsstatus"),
                    parse_child_value(obj, "publiziertab"),
                )
                for obj in file.of("plan_feature")
            }
            for file in dataset_files
        ]
        timestamps = [file.sent_at for file in dataset_files] + [None]
        for tid in set().union(*statuses):
            for status, run in groupby(
                range(len(dataset_files)), lambda n, tid=tid: statuses[n].get(tid)
            ):
                if status:
                    run = list(run)
                    yield dataset, tid, dataset_files[
                        run[0]
                    ].file_id, *status, timestamps[run[0]], timestamps[
                        run[-1] + 1
                    ], len(
                        run
                    )


def test_changes_and_history_match_brute_force(spark, folder, files):
    assert_rows(history.delivery_changes(spark, folder), expected_changes(files))
    assert_rows(history.feature_status_history(spark, folder), expected_history(files))


def test_tracks_removed_and_readded_feature_and_ignores_formatting(spark, source):
    point_xml = xml_vertex(1, 2)
    reformatted_xml = "\n <COORD> <C2>1200002.000</C2>\n<C1>2600001.0</C1></COORD>"
    texts = [
        xml_transfer(make_feature_xml("f", geometrie=point_xml, erfasser="A &amp; B")),
        xml_transfer(
            make_feature_xml(
                "f", geometrie=reformatted_xml, erfasser=" A &#38; B", bemerkungen=""
            )
        ),
        xml_transfer(make_feature_xml("f", rechtsstatus="no such code")),
        xml_transfer(),
        xml_transfer(make_feature_xml("f", geometrie=point_xml)),
        xml_transfer(
            make_feature_xml("f", geometrie=xml_vertex(1, 3), rechtsstatus="gueltig")
        ),
    ]
    rows = [make_delivery(n, text) for n, text in enumerate(texts)] + [
        make_delivery(9, texts[0], "2402.xtf")
    ]
    folder = source(transfer_file=rows[::-1] + rows[:2])
    changes_df = history.delivery_changes(spark, folder).select(
        "file_id", "previous_file_id", "change_kind", "changed_columns"
    )
    assert_rows(
        changes_df,
        [
            (3, 1, "removed", None),
            (4, 3, "added", None),
            (5, 4, "changed", "geometrie,rechtsstatus"),
        ],
    )
    assert_rows(
        history.feature_status_history(spark, folder),
        expected_history(read_deliveries(folder)),
    )
