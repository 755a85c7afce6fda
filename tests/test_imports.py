"""Tests for importing deliveries into the capture tables."""

from collections import Counter, defaultdict

import pytest

from tests.support.builders import (
    make_delivery,
    read_table,
    write_tables,
    xml_object,
    xml_transfer,
)
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.slow_deliveries import (
    group_accepted_by_dataset,
    parts_of,
    read_deliveries,
    text_of,
    parse_child_value,
)
from tests.support.slow_geometry import Shape
from zonepress.model.capture import CAPTURE_TABLES, PLAN_FEATURE, PLAN_OFFICE, PLAN_TYPE
from zonepress.model.logs import IMPORT_LOG, REFUSED_FILES
from zonepress.plans import imports, publication_sql
from zonepress.sources.files import Folder
from zonepress.sources.store import TableStore
from zonepress.sources.tables import open_tables


def make_office_delivery(file_id, office_name, **kwargs):
    return make_delivery(
        file_id,
        xml_transfer(xml_object("plan_office", "o", aname=office_name)),
        **kwargs,
    )


@pytest.fixture(scope="module")
def files(sample):
    return read_deliveries(sample)


@pytest.fixture(scope="module")
def latest(files):
    return {
        dataset: accepted_files[-1]
        for dataset, accepted_files in group_accepted_by_dataset(files).items()
    }


@pytest.fixture(scope="module")
def imported(spark, sample, tmp_path_factory):
    """Run the full import and publish job on the sample data, and return the store and the job's result."""
    root = str(tmp_path_factory.mktemp("imported"))
    summary_df = imports.import_and_publish(spark, sample, root)
    return TableStore(spark, root), summary_df


@pytest.fixture(scope="module")
def stored(imported):
    return {
        name: imported[0].read(table).toArrow().to_pylist()
        for name, table in CAPTURE_TABLES.items()
    }


def test_import_replaces_delivered_municipalities_and_is_idempotent(
    spark, sample, latest, imported
):
    store, _ = imported
    counts = Counter(
        (element.tag, dataset)
        for dataset, file in latest.items()
        for element in file.objects
    )
    for name in CAPTURE_TABLES:
        counts.update(
            (name, row["t_datasetname"])
            for row in read_table(sample, name)
            if row["t_datasetname"] not in latest
        )
    expected = [
        (*key, n, latest[key[1]].file_id if key[1] in latest else None)
        for key, n in counts.items()
    ]
    assert_rows(imports.import_replace_datasets(spark, sample, store.root), expected)
    assert TableStore(spark, store.root).commit_no == store.commit_no


def test_loaded_rows_match_delivered_values_references_and_geometries(latest, stored):
    tid_by_key = {
        row["t_id"]: row.get("t_ili_tid", name)
        for name, rows in stored.items()
        for row in rows
    }

    def get_stored_value(row, field):
        value = row[field.name]
        if value is not None and field.type == "binary":
            return tuple(map(float, Shape(value).points[-1]))
        return tid_by_key[value] if value and field.target else value

    def get_delivered_value(element, field):
        if field.type == "binary":
            return (
                parts[-1][-1][:2] if (parts := parts_of(element, field.name)) else None
            )
        if field.target and (tid := text_of(element, field.name)):
            return (
                tid
                if "t_ili_tid" in CAPTURE_TABLES[field.target].columns
                else field.target
            )
        return parse_child_value(element, field.name)

    for name, table in CAPTURE_TABLES.items():
        fields = [*table.attributes, *table.references]
        rows = [row for row in stored[name] if row["t_datasetname"] in latest]
        actual = Counter(
            (
                row["t_datasetname"],
                row.get("layer"),
                *(get_stored_value(row, f) for f in fields),
            )
            for row in rows
        )
        delivered = (
            (dataset, element)
            for dataset, file in latest.items()
            for element in file.of(name)
        )
        assert actual == Counter(
            (dataset, e.get("LAYER"), *(get_delivered_value(e, f) for f in fields))
            for dataset, e in delivered
        )


def test_loaded_rows_get_new_surrogate_keys_and_one_key_per_basket(
    sample, latest, stored
):
    loaded_rows = [
        row
        for rows in stored.values()
        for row in rows
        if row["t_datasetname"] in latest
    ]
    keys = [row["t_id"] for row in loaded_rows]
    assert len(set(keys)) == len(keys)
    assert min(keys) > max(
        row["t_id"] for name in CAPTURE_TABLES for row in read_table(sample, name)
    )
    basket_sizes = defaultdict(list)
    for (dataset, _), size in sorted(
        Counter((row["t_datasetname"], row["t_basket"]) for row in loaded_rows).items()
    ):
        basket_sizes[dataset].append(size)
    assert basket_sizes == {
        dataset: [len(basket) for basket in file.baskets if len(basket)]
        for dataset, file in latest.items()
    }


def test_rejected_files_are_stored_in_full_with_a_reason(files, imported):
    rejected_df = (
        imported[0]
        .read(REFUSED_FILES)
        .selectExpr("file_id", "xml_text", "reason IS NOT NULL")
    )
    assert_rows(
        rejected_df,
        [(file.file_id, file.xml_text, True) for file in files if not file.accepted],
    )


def test_publication_matches_stored_capture_tables(imported, stored, tmp_path):
    columns = "layer, bfs_nr, t_ili_tid, rechtsstatus, publiziertab, typ_kt, plan_titel, dok_titel"
    sql = f"SELECT {columns} FROM ({publication_sql.FLAT_FEATURES})"
    assert_matches_sql(imported[1], write_tables(tmp_path, **stored), sql)


def test_large_file_is_written_in_parallel_to_its_own_partition(spark, source, target):
    large_xml = xml_transfer(
        *(xml_object("plan_office", f"o{n}") for n in range(20_000))
    )
    small_xml = xml_transfer(xml_object("plan_office", "o"))
    source_dir = source(
        transfer_file=[make_delivery(1, large_xml), make_delivery(2, small_xml, "2402")]
    )
    imports.import_replace_datasets(spark, source_dir, target)
    offices_df = TableStore(spark, target).read(CAPTURE_TABLES["plan_office"])
    partition_files = [
        path for path in offices_df.inputFiles() if "/t_datasetname=2401/" in path
    ]
    assert len(partition_files) >= 10
    assert (
        spark.read.parquet(*partition_files).count()
        == offices_df.filter("t_datasetname = '2401'").count()
        == 20_000
    )


def test_late_arriving_file_does_not_overwrite_newer_file(spark, source, target):
    batches = [
        [
            make_office_delivery(5, "March"),
            make_office_delivery(6, "bad name", name="2400.xtf"),
        ],
        [
            make_office_delivery(7, "February", sent="2024-02-01"),
            make_office_delivery(4, "March too"),
            make_office_delivery(8, "x" * 81, sent="2024-09-01"),
        ],
        [
            make_office_delivery(5, "March"),
            make_office_delivery(1, "April", sent="2024-04-01"),
        ],
    ]
    for batch, expected_name in zip(batches, ["March", "March", "April"]):
        tables = open_tables(spark, source(transfer_file=batch * 2))
        store = imports.import_deliveries(
            tables["transfer_file"], tables["enum_code"], TableStore(spark, target)
        )
        assert_rows(store.read(PLAN_OFFICE).select("aname"), [(expected_name,)])
    assert_rows(
        store.read(IMPORT_LOG).select("file_id", "run_no", "status", "reason"),
        [
            (5, 1, "superseded", None),
            (6, 1, "bad_name", "out_of_range"),
            (4, 2, "superseded", None),
            (7, 2, "superseded", None),
            (8, 2, "invalid", "width"),
            (1, 3, "current", None),
        ],
    )


def test_failure_before_commit_changes_nothing_and_new_keys_skip_dangling_references(
    spark, source, target, monkeypatch
):
    source_dir = source(
        transfer_file=[
            make_delivery(
                1, xml_transfer(xml_object("plan_type", "new", "grundnutzung"))
            )
        ],
        plan_feature=[
            dict(t_ili_tid="replaced"),
            dict(t_ili_tid="kept", t_datasetname="2402", typ=3),
        ],
    )
    imports.open_capture_store(spark, source_dir, target)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create", raise_interrupted)
        imports.import_replace_datasets(spark, source_dir, target)
    store_after_failure = TableStore(spark, target)
    assert [
        store_after_failure.read(table).count()
        for table in (PLAN_FEATURE, PLAN_TYPE, IMPORT_LOG)
    ] == [2, 0, 0]

    counts_df = imports.import_replace_datasets(spark, source_dir, target)
    assert_rows(
        counts_df, [("plan_feature", "2402", 1, None), ("plan_type", "2401", 1, 1)]
    )
    assert TableStore(spark, target).read(PLAN_TYPE).first().t_id > 3
