"""Tests that reading a file in chunks gives the same validation result and rows as reading it whole."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from tests.support.builders import make_delivery, xml_object, xml_transfer, xml_vertex
from tests.support.compare import assert_rows
from tests.support.slow_deliveries import read_deliveries
from zonepress.model.capture import CAPTURE_TABLES
from zonepress.model.logs import IMPORT_LOG, LOST_CONTENT
from zonepress.operators.large_files import LargeFile
from zonepress.plans.imports import import_deliveries, import_large_file
from zonepress.sources.deliveries import read_transfer_files
from zonepress.sources.store import TableStore
from zonepress.sources.tables import open_tables

POINT_LAYER = "ueberlagernd_punkt"


def tree(n, **children):
    defaults = dict(
        typ=f"t{n % 7}",
        bemerkungen=f"é &lt;{n}&#13;<![CDATA[<x>]]>",
        geometrie=xml_vertex(n, 0),
    )
    return xml_object("plan_feature", f"f{n}", POINT_LAYER, **defaults | children)


PLAN_TYPE_OBJECTS = [
    xml_object(
        "plan_type", f"t{n}", POINT_LAYER, typ_kt="Baum", bezeichnung=f"kind {n}"
    )
    for n in range(7)
]


def test_detects_validation_errors_across_chunks(spark, source, tmp_path):
    invalid_objects = [
        tree(1),
        tree(50, typ="nowhere"),
        tree(51, datum="soon", rechtsstatus="odd", name_nummer="x" * 21),
    ]
    known_objects = [
        *map(tree, range(40)),
        *PLAN_TYPE_OBJECTS,
        *invalid_objects,
        xml_object("plan_feature", None, "grundnutzung", typ="t1"),
    ]
    (path := tmp_path / "2401.xtf").write_text(
        xml_transfer(*known_objects, '<shrub TID="s"/>')
    )
    source_dir = source(transfer_file=[make_delivery(1, xml_transfer(*known_objects))])
    (reference,) = read_deliveries(source_dir)
    large_file = LargeFile(
        spark, str(path), open_tables(spark, source_dir)["enum_code"], part_chars=500
    )
    assert Counter(row.fault for row in large_file.findings().collect()) == Counter(
        reference.faults, unknown_class=1
    )
    assert (large_file.n_objects, large_file.refusal()) == (
        len(known_objects) + 1,
        "code,reference,tid,unknown_class,value,width",
    )


def test_multi_split_import_matches_whole_file_import_and_rejects_invalid_files(
    spark, source, tmp_path, configure
):
    def read_features_with_types(store):
        features_df, types_df = (
            store.read(CAPTURE_TABLES[name]) for name in ("plan_feature", "plan_type")
        )
        types_df = types_df.selectExpr(
            "t_id AS typ", "bezeichnung", "t_basket AS basket_of_type"
        )
        return features_df.join(types_df, "typ").drop("t_id", "typ")

    codes_df = open_tables(spark, source())["enum_code"]
    xml_text = xml_transfer(
        *map(tree, range(2000)),
        '</BASKET><BASKET BID="b2">',
        *PLAN_TYPE_OBJECTS,
        '<shrub TID="s"/>',
    )
    invalid_files = {
        "2401_cut": xml_text[:-40],
        "2401_other": xml_transfer(model="Other"),
        "9999": xml_text,
    }
    for name, content in {"2401": xml_text, **invalid_files}.items():
        (tmp_path / name).write_text(content)
    whole_file_df = read_transfer_files(spark, f"{tmp_path}/2401")
    expected = read_features_with_types(
        import_deliveries(whole_file_df, codes_df, TableStore(spark))
    ).collect()

    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    store = TableStore(spark)
    for name in ["2401", "2401", *invalid_files]:
        import_large_file(f"{tmp_path}/{name}", codes_df, store, part_chars=20_000)
    assert_rows(read_features_with_types(store), expected)
    assert (len(expected), store.commit_no, store.read(LOST_CONTENT).count()) == (
        2000,
        4,
        1,
    )
    expected_log = [
        ("current", None),
        ("invalid", "unreadable"),
        ("invalid", "model"),
        ("bad_name", "out_of_range"),
    ]
    assert_rows(store.read(IMPORT_LOG).select("status", "reason"), expected_log)


@pytest.mark.parametrize(
    ("before", "after"), [("", "<"), ("\ufeff", "<"), ("\ufeff", "")]
)
def test_tag_opened_in_last_byte_makes_file_unreadable(
    spark, source, tmp_path, before, after
):
    (path := tmp_path / "2401.xtf").write_text(
        before + xml_transfer(*PLAN_TYPE_OBJECTS) + after
    )
    assert LargeFile(
        spark, str(path), open_tables(spark, source())["enum_code"]
    ).readable == (not after)


def test_imports_file_larger_than_jvm_heap(spark, source, tmp_path, target):
    heap_mb, n_features, (header, footer) = (
        512,
        18_000,
        xml_transfer(*PLAN_TYPE_OBJECTS, "|").split("|"),
    )
    with (path := tmp_path / "2401.xtf").open("w") as file:
        file.write(header)
        file.writelines(
            tree(n, name_nummer=n).replace("><", f">{' ' * 30_000}<", 1)
            for n in range(n_features)
        )
        file.write(footer)
    assert path.stat().st_size > heap_mb * 2**20
    submit_args = f"--master local[3] --driver-memory {heap_mb}m --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    subprocess.run(
        [
            sys.executable,
            "-m",
            "zonepress",
            "import",
            path,
            "--large",
            "--source",
            source(),
            "--target",
            target,
        ],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        timeout=900,
    )
    features_df = (
        TableStore(spark, target)
        .read(CAPTURE_TABLES["plan_feature"])
        .filter("typ IS NOT NULL")
    )
    assert_rows(
        features_df.select("t_ili_tid", "name_nummer"),
        [(f"f{n}", str(n)) for n in range(n_features)],
    )
