"""Test geometry checks and spatial joins against exact brute-force results and synthetic edge cases."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest

from tests.support.builders import (
    line,
    point,
    polygon,
    read_table,
    square,
    write_tables,
)
from tests.support.compare import assert_rows
from tests.support.slow_geometry import Shape
from zonepress.operators.spatial_join import (
    CELL_SIZE,
    LEVEL_FACTOR,
    join_on_boxes,
    build_grid_index,
)
from zonepress.plans import reports, spatial

BOW_TIE = [(0, 0), (10, 10), (10, 0), (0, 10)]


@pytest.fixture(scope="module")
def lattice(tmp_path_factory):
    """Generate random shapes on a coarse lattice, so touching, collinear and repeated vertices are common."""
    rng = random.Random(5)

    def random_vertices(count):
        x, y = rng.randrange(8), rng.randrange(8)
        return [
            (100 * (x + rng.randrange(4)), 100 * (y + rng.randrange(4)))
            for _ in range(count)
        ]

    zones = [polygon(random_vertices(rng.randint(3, 5))) for _ in range(50)]
    zones += [
        polygon(square(0, 0, 700), square(100, 100, 400)),
        polygon(square(100, 100, 400)),
        None,
        *zones[:5],
    ]
    features = [dict(geometrie=zone, typ=rng.randint(1, 3)) for zone in zones]
    features += [
        dict(
            layer="ueberlagernd_linie",
            geometrie=line(*random_vertices(rng.randint(2, 4))),
        )
        for _ in range(30)
    ]
    features += [
        dict(layer="ueberlagernd_punkt", geometrie=point(*random_vertices(1)[0]))
        for _ in range(40)
    ]
    features += [
        dict(layer="ueberlagernd_punkt"),
        *({**row, "t_datasetname": "2402"} for row in features[::9]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("lattice"),
        plan_feature=features,
        plan_type=[
            dict(typ_kt="Wohnen"),
            dict(typ_kt="Baum", layer="ueberlagernd_punkt"),
        ],
        plan_perimeter=[
            dict(geometrie=zone, verfahrensstufe="Auflage") for zone in zones[40:]
        ],
        label_pos=[
            dict(
                objekt=key,
                layer=row.get("layer", "grundnutzung"),
                pos=point(*random_vertices(1)[0]) if key % 20 else None,
            )
            for key, row in enumerate(features, 1)
        ],
    )


@pytest.fixture(scope="module", params=["sample", "lattice"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_table_with_shapes(folder, table, column="geometrie"):
    return [
        {**row, "shape": row[column] and Shape(row[column])}
        for row in read_table(folder, table)
    ]


@pytest.fixture(scope="module")
def features(folder):
    codes = {
        (row["t_id"], row["layer"]): row["typ_kt"]
        for row in read_table(folder, "plan_type")
    }
    return [
        {**row, "typ_kt": codes.get((row["typ"], row["layer"]))}
        for row in read_table_with_shapes(folder, "plan_feature")
    ]


def group_by_dataset(rows, layer=None):
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["t_id"]):
        if row["shape"] and layer in (None, row["layer"]):
            grouped[row["t_datasetname"]].append(row)
    return grouped


def test_geometry_problems_match_brute_force(spark, folder, features):
    def classify_problem(shape):
        if shape is None:
            return "missing"
        if not all(2e6 <= x <= 3e6 and 1e6 <= y <= 2e6 for x, y in shape.points):
            return "outside_frame"
        if any(len(set(part)) < shape.kind for part in shape.parts):
            return "collapsed"
        if any(a == b for part in shape.parts for a, b in pairwise(part)):
            return "repeated_point"
        return "self_crossing" if shape.crosses_itself() else None

    expected = (
        (
            row["t_id"],
            row["layer"],
            row["t_datasetname"],
            classify_problem(row["shape"]),
        )
        for row in features
    )
    assert_rows(
        spatial.check_geometry(spark, folder), [row for row in expected if row[3]]
    )


def test_corrupt_geometries_are_reported_and_match_nothing(spark, source):
    valid_wkb = polygon(square(0, 0, 10))
    # Synthetic WKB, deliberately corrupted for this test.
    corrupt_wkbs = [
        b"",
        b"\x01",
        valid_wkb[:-1],
        valid_wkb + b"\0",
        b"\0" + valid_wkb[1:],
        valid_wkb[:5] + b"\xff" * 40,
        point(math.nan, 0),
    ]
    folder = source(
        plan_feature=[
            dict(geometrie=wkb)
            for wkb in [valid_wkb, *corrupt_wkbs, line((0, 0), (5, 5))]
        ]
    )
    assert_rows(
        spatial.check_geometry(spark, folder).select("t_id", "problem"),
        [(n, "unreadable") for n in range(2, 10)],
    )
    assert_rows(spatial.map_tile_index(spark, folder).select("t_id"), [(1,), (9,)])
    assert_rows(spatial.check_zoning_overlaps(spark, folder), [])
    assert_rows(
        reports.zoning_area_statistics(spark, folder), [(2401, None, 9, 100.0, 1.0)]
    )


def test_overlaps_match_brute_force(spark, folder, features):
    expected = {}
    for dataset, zones in group_by_dataset(features, "grundnutzung").items():
        for a, b in combinations(
            [zone for zone in zones if not zone["shape"].crosses_itself()], 2
        ):
            if (
                a["shape"].near(b["shape"])
                and (area := a["shape"].shared_area(b["shape"])) > 0.01
            ):
                expected[a["t_id"], b["t_id"], dataset] = area
    actual = spatial.check_zoning_overlaps(spark, folder).collect()
    assert len(actual) == len(expected) > 0
    assert {row[:3]: row.overlap_m2 for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_overlap_check_groups_duplicate_geometries(spark, source):
    zones = [dict(geometrie=polygon(square(0, 0, 10)))] * 30_000 + [
        dict(geometrie=polygon(square(8, 0, 10)))
    ]
    overlaps_df = spatial.check_zoning_overlap_shapes(spark, source(plan_feature=zones))
    assert_rows(
        overlaps_df,
        [(1, 1, "2401", 30_000, 30_000, 100), (1, 30_001, "2401", 30_000, 1, 20)],
    )


def test_label_distances_match_brute_force(spark, folder, features):
    shapes = {(row["t_id"], row["layer"]): row["shape"] for row in features}
    expected = {}
    for label in read_table_with_shapes(folder, "label_pos", "pos"):
        if (key := (label["objekt"], label["layer"])) in shapes:
            distance = (
                shapes[key]
                and label["shape"]
                and shapes[key].distance(label["shape"].points[0])
            )
            expected[label["t_id"], label["layer"], label["objekt"]] = distance
    actual = {
        row[:3]: row.distance_m
        for row in spatial.check_label_placement(spark, folder).collect()
    }
    assert actual == {
        key: distance_m and pytest.approx(distance_m, rel=1e-9)
        for key, distance_m in expected.items()
    }


def test_point_in_polygon_join_matches_brute_force(spark, folder, features):
    zones = group_by_dataset(features, "grundnutzung")
    expected = []
    for row in filter(lambda row: row["layer"] == "ueberlagernd_punkt", features):
        candidates = [
            zone
            for zone in zones[row["t_datasetname"]]
            if row["shape"] and zone["shape"].near(row["shape"])
        ]
        matches = [
            (zone["t_id"], zone["typ_kt"])
            for zone in candidates
            if zone["shape"].covers(row["shape"].points[0])
        ]
        expected.append(
            (
                row["t_id"],
                row["t_datasetname"],
                len(matches),
                *(matches[0] if matches else (None, None)),
            )
        )
    assert_rows(spatial.overlay_point_zones(spark, folder), expected)


def test_perimeter_intersections_match_brute_force(spark, folder, features):
    candidates = group_by_dataset(features)
    assert_rows(
        spatial.perimeter_affected_features(spark, folder),
        (
            (perimeter["t_id"], row["t_id"], row["layer"], perimeter["verfahrensstufe"])
            for perimeter in read_table_with_shapes(folder, "plan_perimeter")
            for row in candidates[perimeter["t_datasetname"]]
            if perimeter["shape"] and perimeter["shape"].near(row["shape"])
            if perimeter["shape"].intersects(row["shape"])
        ),
    )


def test_tile_index_and_map_window(spark, folder, features, target, capsys):
    boxes = [
        (row["t_id"], row["layer"], *row["shape"].box)
        for row in features
        if row["shape"]
    ]
    assert_rows(
        spatial.map_tile_index(spark, folder, target),
        (
            (*tile, *box)
            for box in boxes
            for tile in product(
                *(
                    range(int(box[i] // 1000), int(box[i + 2] // 1000) + 1)
                    for i in (2, 3)
                )
            )
        ),
    )
    west = boxes[0][2] - 1200
    south = boxes[0][3] - 50
    east = boxes[0][2] + 150
    north = boxes[0][3] + 1300
    visible = [
        box
        for box in boxes
        if box[2] <= east and box[4] >= west and box[3] <= north and box[5] >= south
    ]
    window_df = spatial.map_window(spark, target, west, south, east, north)
    assert_rows(window_df, visible)
    window_df.explain("formatted")
    assert "GreaterThanOrEqual(tile_x" in capsys.readouterr().out


def test_area_statistics_and_quantiles(spark, folder, features):
    areas_by_group = defaultdict(list)
    areas_by_type = defaultdict(list)
    totals = defaultdict(float)
    for row in filter(lambda row: row["layer"] == "grundnutzung", features):
        area = row["shape"].area() if row["shape"] else 0.0
        areas_by_group[int(row["t_datasetname"]), row["typ_kt"]].append(area)
        totals[int(row["t_datasetname"])] += area
        if row["shape"]:
            areas_by_type[row["typ_kt"]].append(area)

    actual = {
        row[:2]: row[2:]
        for row in reports.zoning_area_statistics(spark, folder).collect()
    }
    assert actual.keys() == areas_by_group.keys()
    for (bfs_nr, code), areas in areas_by_group.items():
        share = sum(areas) / totals[bfs_nr] if totals[bfs_nr] else None
        assert actual[bfs_nr, code] == pytest.approx((len(areas), sum(areas), share))

    quantiles = {
        row.typ_kt: row[1:]
        for row in reports.approx_zone_area_quantiles(spark, folder).collect()
    }
    assert quantiles.keys() == areas_by_type.keys()
    for code, (n, *estimates) in quantiles.items():
        assert n == len(areas_by_type[code])
        for q, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                rank
                for rank, area in enumerate(sorted(areas_by_type[code]), 1)
                if abs(area - estimate) < 0.01
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_box_join_returns_each_pair_once_for_any_box_size(spark):
    rng = random.Random(1)

    def random_boxes(max_size):
        corners = [
            (rng.uniform(-extent, extent), rng.uniform(-extent, extent))
            for extent in [0.2, 5, 9000] * 120
        ]
        sizes = [rng.choice([0, 0.1, 3, 30, 900, 7000, max_size]) for _ in corners]
        return [
            (n % 2, n, x, y, x + size, y + size / 2)
            for n, ((x, y), size) in enumerate(zip(corners, sizes))
        ]

    left, right = random_boxes(3e5), random_boxes(2e7)
    columns = ["town", "id", "min_x", "min_y", "max_x", "max_y"]
    indexes = [
        build_grid_index(
            spark.createDataFrame(rows, columns), "struct(min_x, min_y, max_x, max_y)"
        )
        for rows in (left, right)
    ]
    expected_pairs = [
        (a[1], b[1])
        for a, b in product(left, right)
        if a[0] == b[0] and all(a[i] <= b[i + 2] and b[i] <= a[i + 2] for i in (2, 3))
    ]
    assert_rows(
        join_on_boxes(*indexes, ["town"]).select("a_id", "b_id"), expected_pairs
    )
    assert_rows(
        join_on_boxes(*reversed(indexes), ["town"]).select("b_id", "a_id"),
        expected_pairs,
    )


def test_dense_small_zones_use_finer_grid_cells(spark):
    tiles_df = spark.range(250_000).selectExpr(
        "id", "(id div 500) * 0.25D AS x", "(id % 500) * 0.25D AS y"
    )
    index = build_grid_index(
        tiles_df,
        "struct(x AS min_x, y AS min_y, x + 0.125 AS max_x, y + 0.125 AS max_y)",
    )
    assert index.levels == [-5]
    assert join_on_boxes(index, index, []).count() == 250_000


def test_no_box_covers_more_than_four_cells(spark):
    sizes_df = spark.range(2000).selectExpr(
        "id * 7.3D AS x", "pow(1.01D, id) / 100 AS size"
    )
    index = build_grid_index(
        sizes_df, "struct(x AS min_x, x AS min_y, x + size AS max_x, x + size AS max_y)"
    )
    cell_size = f"({CELL_SIZE} * pow({LEVEL_FACTOR}, level))"
    assert index.rows.selectExpr(
        f"max(floor(box.max_x / {cell_size}) - floor(box.min_x / {cell_size}))"
    ).first() == (1,)


def test_gaps_between_random_rectangles_match_flood_fill(spark, source):
    rng = random.Random(3)
    rectangles = [
        (*rng.choices(range(40), k=2), *rng.choices(range(1, 7), k=2))
        for _ in range(220)
    ]
    uncovered = set(product(range(-1, 48), repeat=2))
    for x, y, width, height in rectangles:
        uncovered -= set(product(range(x, x + width), range(y, y + height)))
    areas = []
    while uncovered:
        region = [min(uncovered)]
        uncovered.remove(region[0])
        for x, y in region:
            neighbours = uncovered & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
            uncovered -= neighbours
            region += neighbours
        areas.append((100 * len(region),))
    exterior, *enclosed = areas
    zones = [
        dict(geometrie=polygon(square(*(10 * value for value in rectangle))))
        for rectangle in rectangles
    ]
    assert exterior > max(enclosed)
    assert_rows(
        spatial.check_zoning_gaps(spark, source(plan_feature=zones)).select("area_m2"),
        enclosed,
    )


def test_gaps_are_uncovered_and_enclosed(spark, folder, features):
    zones = group_by_dataset(features, "grundnutzung")
    gaps = spatial.check_zoning_gaps(spark, folder).collect()
    assert gaps
    for row in gaps:
        gap = Shape(row.geometrie)
        nearby_zones = [
            zone["shape"]
            for zone in zones[row.t_datasetname]
            if zone["shape"].near(gap)
        ]
        assert (row.area_m2, row.length_m) == pytest.approx((gap.area(), gap.length()))
        assert sum(gap.shared_area(zone) for zone in nearby_zones) < 1e-3
        midpoints = [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in gap.segments]
        assert all(
            any(zone.distance(midpoint) < 1e-5 for zone in nearby_zones)
            for midpoint in midpoints
        )


def test_gap_is_detected_despite_sliver_thinner_than_probe_offset(spark, source):
    frame = [
        square(-10, 0, 10, 30),
        square(0, 20, 300, 10),
        square(200, 5, 100, 15),
        square(0, 10, 0.3, 10),
    ]
    heights = [9.9, 9.999, 10, 10.001]
    zones = [
        dict(t_datasetname=str(y), geometrie=polygon(ring))
        for y in heights
        for ring in (*frame, [(0, 0), (300, 0), (300, y), (0, 10)])
    ]
    gaps_df = spatial.check_zoning_gaps(spark, source(plan_feature=zones)).selectExpr(
        "t_datasetname", "round(area_m2, 2)"
    )
    assert_rows(gaps_df, zip(map(str, heights), [2003.67, 1997.07, 1997.0, 1996.93]))


def test_detects_unzoned_territory(spark, source):
    zones = {
        "covered": [square(0, 0, 50, 100), square(50, -10, 70, 120)],
        "strip at the edge": [square(0, 0, 99, 100)],
        "island": [square(10, 10, 20)],
        "no zones": [],
    }
    borders = [
        dict(t_datasetname=dataset, geometrie=polygon(square(0, 0, 100)))
        for dataset in zones
    ]
    enclave = polygon(square(0, 0, 100)[::-1], square(40, 40, 10))
    borders += [
        dict(t_datasetname="enclave", geometrie=shape)
        for shape in (enclave, enclave, None)
    ]
    features = [
        dict(t_datasetname=dataset, geometrie=polygon(ring))
        for dataset in zones
        for ring in zones[dataset]
    ]
    features += [
        dict(t_datasetname=dataset, geometrie=enclave)
        for dataset in ("enclave", "no border")
    ]
    unzoned_df = spatial.check_unzoned_territory(
        spark, source(plan_feature=features, municipal_border=borders)
    )
    expected = [
        ("strip at the edge", 100, 0),
        ("island", 9_600, 1),
        ("no zones", 10_000, 0),
    ]
    assert_rows(unzoned_df.select("t_datasetname", "area_m2", "n_islands"), expected)


def test_detects_gaps_of_known_shape(spark, source):
    tiles = {
        (x, y): polygon(square(100 * x, 100 * y, 100))
        for x in range(5)
        for y in range(5)
    }

    def tiles_except(*excluded):
        return [tile for position, tile in tiles.items() if position not in excluded]

    inner_ring = [(x, y) for x in (1, 2, 3) for y in (1, 2, 3) if (x, y) != (2, 2)]
    bars = [
        square(0, 10, 100, 10),
        square(0, 80, 100, 10),
        square(10, 0, 10, 100),
        square(80, 0, 10, 100)[::-1],
    ]
    zones = {
        "complete": tiles_except() * 2,
        "open to the outside": tiles_except((0, 2), (1, 2)),
        "one missing": tiles_except((2, 2)),
        "touching at corners": tiles_except((0, 0), (1, 1), (2, 2)),
        "island": tiles_except(*inner_ring),
        "overlapping bars": list(map(polygon, bars)),
        "nested": [
            polygon(square(0, 0, 90), square(10, 10, 70)),
            polygon(square(20, 20, 50), square(30, 30, 30)),
        ],
        "bow tie": [polygon(square(-10, -10, 30), square(0, 0, 10)), polygon(BOW_TIE)],
    }
    folder = source(
        plan_feature=[
            dict(t_datasetname=dataset, geometrie=zone)
            for dataset in zones
            for zone in zones[dataset]
        ]
    )
    assert_rows(
        spatial.check_zoning_gaps(spark, folder).select(
            "t_datasetname", "area_m2", "n_islands"
        ),
        [
            ("one missing", 10_000, 0),
            *[("touching at corners", 10_000, 0)] * 2,
            ("island", 80_000, 1),
            ("overlapping bars", 3_600, 0),
            ("nested", 2_400, 1),
            ("nested", 900, 0),
            *[("bow tie", 25, 0)] * 2,
        ],
    )
