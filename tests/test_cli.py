"""End-to-end CLI tests, from a folder of transfer files to an exported publication table."""

import pytest

from tests.support.builders import xml_object, xml_transfer
from tests.support.compare import assert_rows
from zonepress.cli import main


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    zone_xml = xml_object("plan_feature", "delivered", "grundnutzung", typ="t")
    (folder / "2401_good.xtf").write_text(
        xml_transfer(
            zone_xml, xml_object("plan_type", "t", "grundnutzung", typ_kt="Wohnen")
        )
    )
    (folder / "2402_dangling.xtf").write_text(xml_transfer(zone_xml))
    return folder


def test_validate_import_publish_and_export(
    spark, source, inbox, target, tmp_path, capsys
):
    folder = source(
        plan_feature=[
            dict(t_ili_tid="old"),
            dict(t_ili_tid="kept", t_datasetname="2402"),
        ]
    )
    assert main(["validate", str(inbox / "2401_good.xtf"), "--source", folder]) == 0
    assert main(["validate", str(inbox), "--source", folder]) == 1
    assert main(["import", str(inbox), "--source", folder, "--target", target]) == 1
    assert "2402_dangling.xtf|invalid|reference" in capsys.readouterr().out

    publish_path = str(tmp_path / "published")
    export_path = str(tmp_path / "exported")
    assert main(["publish", "--source", target, "--target", publish_path]) == 0
    assert main(["read", publish_path, "grundnutzung", "--output", export_path]) == 0
    zones_df = spark.read.parquet(export_path).select("bfs_nr", "t_ili_tid", "typ_kt")
    assert_rows(zones_df, [(2401, "delivered", "Wohnen"), (2402, "kept", None)])

    municipality_args = ["--municipality", "2401", "--schema", "maps"]
    assert (
        main(
            [
                "publish",
                "--source",
                folder,
                "--target",
                publish_path,
                *municipality_args,
            ]
        )
        == 0
    )
    assert main(["compact", publish_path]) == 0
    assert_rows(
        spark.table("maps.nutzungsplanung_grundnutzung").select("t_ili_tid"),
        [("old",), ("kept",)],
    )


def test_run_and_list(spark, source, capsys):
    assert main(["list"]) == 0
    assert "check_dataset_numbers" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "check_dataset_numbers",
                "--source",
                source(plan_office=[dict(t_datasetname="25x2")]),
            ]
        )
        == 0
    )
    assert "not_a_number" in capsys.readouterr().out


def test_invalid_requests_exit_with_error_message(
    spark, source, tmp_path, target, capsys
):
    assert (
        main(["run", "check_geometry", "--source", source(), "--target", target]) == 2
    )
    assert (
        main(["import", str(tmp_path), "--source", source(), "--target", target]) == 2
    )
    assert main(["read", target, "grundnutzung"]) == 2
    assert capsys.readouterr().err.count("zonepress: ") == 3
