"""Tests for zone overlay coverage: hand-computed cases, and random cases checked with exact rational arithmetic."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

from tests.support.builders import line, polygon, square
from tests.support.compare import assert_rows
from zonepress.operators import coverage
from zonepress.plans.spatial import zone_overlay_coverage

OVERLAY_LAYER = "ueberlagernd_flaeche"


def make_overlay(*rings, **values):
    return dict(layer=OVERLAY_LAYER, geometrie=polygon(*rings), **values)


def reference_area(zone, overlays):
    """Return the zone area covered by at least one overlay, or the whole zone area if there are no overlays.

    Tests every cell of the line arrangement for containment.
    """

    def to_segments(ring):
        edges = (
            sorted(edge)
            for edge in pairwise([*ring, ring[0]])
            if edge[0][0] != edge[1][0]
        )
        return [
            (x1, x2, (slope := Fraction(y2 - y1, x2 - x1)), y1 - slope * x1)
            for (x1, y1), (x2, y2) in edges
        ]

    def find_crossings(segments, x):
        return [
            slope * x + intercept
            for x_min, x_max, slope, intercept in segments
            if x_min < x < x_max
        ]

    shapes = [to_segments(ring) for ring in (zone, *overlays)]
    area = 0
    segments = sum(shapes, [])
    x_breaks = {Fraction(x) for segment in segments for x in segment[:2]}
    x_breaks |= {
        (b[3] - a[3]) / (a[2] - b[2])
        for a, b in combinations(segments, 2)
        if a[2] != b[2]
    }
    for x_min, x_max in pairwise(sorted(x_breaks)):
        crossings = [find_crossings(shape, (x_min + x_max) / 2) for shape in shapes]
        for y_min, y_max in pairwise(sorted(sum(crossings, []))):
            in_zone, *in_overlays = (
                sum(y <= y_min for y in shape_crossings) % 2
                for shape_crossings in crossings
            )
            area += (
                (x_max - x_min)
                * (y_max - y_min)
                * (in_zone and (any(in_overlays) or not overlays))
            )
    return float(area)


def test_coverage_matches_hand_computed_cases(spark, source):
    bow_tie = [(100, 0), (110, 10), (110, 0), (100, 10)]
    folder = source(
        plan_type=[
            dict(layer=OVERLAY_LAYER, typ_kt=code)
            for code in ("Schutz", "Schutz", None)
        ]
        + [dict(typ_kt="Wohnen")],
        plan_feature=[
            *[dict(geometrie=polygon(square(0, 0, 10), square(0, 0, 2)))] * 2,
            dict(geometrie=polygon(bow_tie)),
            dict(geometrie=None),
            dict(geometrie=b"no geometry"),
            dict(geometrie=polygon([(1, 1), (1, 5), (1, 3)])),
            *[make_overlay(square(0, 0, 4), typ=1)] * 2,
            make_overlay(square(3, 3, 2)[::-1], typ=2),
            make_overlay(square(9, 0, 5, 1), typ=3),
            make_overlay(square(9, 5, 5, 2), typ=4),
            make_overlay(square(0, 0, 10), typ=1, t_datasetname="2402"),
            make_overlay(square(90, -5, 15, 20), typ=1),
            make_overlay(square(109.9995, 0, 5, 10)),
            dict(layer=OVERLAY_LAYER, geometrie=line((0, 0), (10, 10), (10, 0))),
        ],
    )
    square_rows = [
        (n, code, "2401", 96.0, m2, m2 / 96)
        for n in (1, 2)
        for code, m2 in (("Schutz", 15.0), (None, 3.0))
    ]
    assert_rows(
        zone_overlay_coverage(spark, folder),
        [*square_rows, (3, "Schutz", "2401", 50.0, 25.0, 0.5)],
    )


def test_random_self_intersecting_polygons_across_strips_and_batches(
    spark, source, monkeypatch
):
    monkeypatch.setattr(coverage, "COVERS_PER_STRIP", 40)
    rng = random.Random(3)

    def random_ring(n_vertices):
        return [(rng.randrange(12), rng.randrange(12)) for _ in range(n_vertices)]

    cases = [
        (random_ring(6), [random_ring(4) for _ in range(1 + n % 3)]) for n in range(25)
    ]
    cases.append(
        (
            square(0, 0, 60),
            [square(rng.randrange(-3, 60), rng.randrange(60), 7) for _ in range(120)],
        )
    )
    features = [
        dict(t_datasetname=str(n), geometrie=polygon(zone))
        for n, (zone, _) in enumerate(cases, 1)
    ]
    features += [
        make_overlay(ring, t_datasetname=str(n))
        for n, (_, overlays) in enumerate(cases, 1)
        for ring in overlays
    ]
    result_df = zone_overlay_coverage(spark, source(plan_feature=features)).select(
        "zone_id", "zone_m2", "covered_m2"
    )
    expected = [
        (n, reference_area(zone, []), reference_area(zone, overlays))
        for n, (zone, overlays) in enumerate(cases, 1)
    ]
    assert_rows(result_df, [row for row in expected if row[2] > 0.01])
