"""Test validation of trial files against model rules, using synthetic rules and files."""

from decimal import Decimal

from tests.support.builders import (
    make_delivery,
    square,
    xml_line,
    xml_object,
    xml_surface,
    xml_transfer,
)
from tests.support.compare import assert_rows
from zonepress.plans.trials import check_trial_files

RULES = [
    dict(
        kind="mandatory",
        table_name="plan_type",
        layer="grundnutzung",
        column_name="code_kommunal",
    ),
    dict(kind="mandatory", table_name="plan_feature", column_name="geometrie"),
    dict(
        kind="range",
        table_name="plan_type",
        column_name="geschosszahl",
        min_value=Decimal(1),
    ),
    dict(kind="unique", table_name="plan_type", column_name="code_kommunal"),
    dict(
        kind="unique",
        table_name="document_edge",
        column_name="ursprung",
        with_column="hinweis",
    ),
    dict(
        kind="cardinality",
        table_name="plan_office",
        column_name="amt",
        from_table="data_stock",
    )
    | dict(min_value=Decimal(1), max_value=Decimal(1)),
    dict(kind="simple", table_name="plan_feature", column_name="geometrie"),
    dict(
        kind="no_overlap",
        table_name="plan_feature",
        layer="grundnutzung",
        column_name="geometrie",
    ),
]


def make_zone_xml(tid, ring, layer="grundnutzung"):
    return xml_object(
        "plan_feature", tid, layer, geometrie=xml_surface([*ring, ring[0]])
    )


def test_reports_violations_for_each_rule_kind(spark, source):
    invalid_xml = xml_transfer(
        xml_object(
            "plan_type", "blank", "grundnutzung", code_kommunal=" ", geschosszahl="0"
        ),
        xml_object("plan_type", "other layer", "ueberlagernd_punkt"),
        *(
            xml_object(
                "plan_type", tid, "grundnutzung", code_kommunal="1100", geschosszahl="1"
            )
            for tid in ("t1", "t2")
        ),
        *(
            xml_object("document_edge", f"e{n}", ursprung="a", hinweis=target_id)
            for n, target_id in enumerate("bbc")
        ),
        *(xml_object("plan_office", tid) for tid in ("idle", "fine", "busy")),
        *(
            xml_object("data_stock", f"s{n}", amt=office)
            for n, office in enumerate(["fine", "busy", "busy"])
        ),
        xml_object("plan_feature", "bare", "grundnutzung"),
        xml_object(
            "plan_feature",
            "open",
            "grundnutzung",
            geometrie=xml_surface(square(0, 0, 10)),
        ),
        xml_object(
            "plan_feature",
            "line",
            "ueberlagernd_linie",
            geometrie=xml_line((0, 0), (5, 5), (5, 0), (0, 5)),
        ),
        make_zone_xml(
            "crossed by its arc", [(100, 0), (110, 0, 105, 4), (110, 2), (100, 2)]
        ),
        *(make_zone_xml(tid, square(0, 0, 10)) for tid in ("a", "a again")),
        make_zone_xml("b", square(9, 0, 10)),
        make_zone_xml("neighbour", square(19, 0, 10)),
        make_zone_xml("overlay", square(0, 0, 30), "ueberlagernd_flaeche"),
    )
    valid_xml = xml_transfer(make_zone_xml("a", square(0, 0, 10)))
    trial_files = [
        make_delivery(1, invalid_xml),
        make_delivery(1, invalid_xml),
        make_delivery(2, valid_xml),
        make_delivery(3, "<"),
    ]
    rules = [dict(rule_id=n, layer=None) | rule for n, rule in enumerate(RULES)]
    assert_rows(
        check_trial_files(
            spark, source(trial_file=trial_files, model_rule=rules)
        ).select("rule_id", "tid", "value"),
        [
            (0, "blank", None),
            (1, "bare", None),
            (2, "blank", "0"),
            *((3, tid, "1100") for tid in ("t1", "t2")),
            *((4, tid, "a,b") for tid in ("e0", "e1")),
            (5, "idle", "0"),
            (5, "busy", "2"),
            (6, "open", "open_ring"),
            (6, "crossed by its arc", "self_crossing"),
            *((7, tid, "110.00") for tid in ("a", "a again")),
            (7, "b", "20.00"),
        ],
    )
