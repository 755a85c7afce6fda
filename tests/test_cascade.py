"""Tests for paths, cascades, reachability and connected components against known or brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from tests.support.builders import make_edges
from tests.support.compare import assert_rows
from zonepress.functions.kernels import walks
from zonepress.functions.kernels.walks import find_longest_walks
from zonepress.operators import cascade, cycles
from zonepress.operators.components import connected_components
from zonepress.operators.heights import heights_of_steps
from zonepress.operators.legs import find_first_legs
from zonepress.operators.loops import LoopCheckpointer
from zonepress.operators.reachability import find_reachable, find_reachable_from
from zonepress.plans import cascades, documents
from zonepress.sources.tables import open_tables

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture
def graph(spark, source):
    return lambda edges: open_tables(spark, source(document_edge=make_edges(*edges)))[
        "document_edge"
    ]


def reference_paths(edges):
    paths = list({(src,) for src, _ in edges if src is not None})
    for path in paths:
        paths += {
            (*path, dst)
            for src, dst in edges
            if src == path[-1] and dst not in (*path, None)
        }
    return paths


def reference_longest_paths(edges):
    paths = reference_paths(edges)
    max_lengths = defaultdict(int)
    for path in paths:
        max_lengths[path[0]] = max(max_lengths[path[0]], len(path))
    return [path for path in paths if len(path) == max_lengths[path[0]]]


def reference_cascades(edges):
    longest = reference_longest_paths(edges)
    return [
        path
        for path in longest
        if not any(other != path and set(path) <= set(other) for other in longest)
    ]


@pytest.fixture(scope="module")
def tangles():
    """Return many small, disjoint random graphs with cycles, self-loops, duplicate edges and null endpoints."""
    rng, graphs = random.Random(11), []
    for offset in range(-2000, 2000, 10):
        nodes = [*range(offset, offset + rng.randint(2, 9))]
        graphs.append(
            [
                (rng.choice(nodes), rng.choice([*nodes, None]))
                for _ in range(rng.randint(1, 14))
            ]
        )
        graphs[-1].append((None, nodes[0]))
    return graphs


def test_cascades_of_known_graphs(graph):
    cases = {
        "a chain holds its own tail": (
            [(975, 11001), (11001, 11002)],
            [[975, 11001, 11002]],
        ),
        "a shorter branch is lost": ([(1, 2), (2, 4), (1, 3)], [[1, 2, 4]]),
        "equal branches stay": ([(11, 13), (11, 15), (11, 15)], [[11, 13], [11, 15]]),
        "paths on a bare cycle remove each other": ([(21, 22), (22, 21)], []),
        "null and self lead nowhere": (
            [(37, None), (None, 38), (39, 39)],
            [[37], [39]],
        ),
    }
    result_df = cascade.find_cascades(
        graph(edge for edges, _ in cases.values() for edge in edges)
    )
    assert_rows(
        result_df, [(ids[0], ids) for _, expected in cases.values() for ids in expected]
    )


def test_paths_of_random_graphs(graph, tangles):
    result_df = cascade.find_all_paths(graph(sum(tangles, [])))
    assert_rows(
        result_df.select("ids"),
        [(path,) for edges in tangles for path in reference_paths(edges)],
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["with broadcasts", "with shuffles only"]
)
def test_cascades_of_random_graphs(graph, tangles, broadcast_limit, configure):
    configure(
        {
            **MULTI_PARTITION_CONF,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    result_df = cascade.find_cascades(graph(sum(tangles, [])))
    assert_rows(
        result_df.select("ids"),
        [(path,) for edges in tangles for path in reference_cascades(edges)],
    )


def test_longest_paths_with_small_arrow_batches(graph, tangles, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    result_df = cascade.find_longest_paths(graph(sum(tangles, [])))
    assert_rows(
        result_df.select("ids"),
        [(path,) for edges in tangles for path in reference_longest_paths(edges)],
    )


def test_transitive_edges_do_not_cause_exponential_search(graph):
    complete_dag = combinations(range(32), 2)
    assert_rows(cascade.find_cascades(graph(complete_dag)), [(0, list(range(32)))])


@pytest.mark.parametrize("length", [110, 600])
def test_transitive_edges_are_skipped_at_any_depth(graph, length):
    ladder_edges = [(n, n + step) for step in (1, 2) for n in range(length - step)]
    assert_rows(cascade.find_cascades(graph(ladder_edges)), [(0, list(range(length)))])


def test_heights_of_long_chain_with_random_ids_converge_in_logarithmic_passes(
    graph, configure
):
    configure(MULTI_PARTITION_CONF)
    ids = random.Random(5).sample(range(-(2**60), 2**60), 1001)
    heights = heights_of_steps(
        graph(pairwise(ids)).select("ursprung", "hinweis").repartition(4)
    )
    assert_rows(heights.rows, [(node, 1000 - index) for index, node in enumerate(ids)])
    assert (heights.n_endless, heights.n_passes) == (0, 10)


@pytest.mark.parametrize(("length", "n_passes"), [(6, 3), (7, 4), (8, 4)])
def test_heights_stop_early_when_only_cycles_remain(graph, length, n_passes):
    edges_df = graph(
        [*pairwise(range(length + 1)), (-1, -2), (-2, -3), (-3, -1)]
    ).select("ursprung", "hinweis")
    heights = heights_of_steps(edges_df)
    assert_rows(
        heights.rows,
        [(n, length - n if n >= 0 else None) for n in range(-3, length + 1)],
    )
    assert (heights.n_endless, heights.n_passes) == (3, n_passes)


def test_hub_between_two_cycles_avoids_quadratic_join(spark):
    hub_edges_df = spark.range(1, 20_001).selectExpr(
        "stack(4, -1L, id, id, 0L, 0L, id + 20000, id + 20000, -3L)"
    )
    cycle_edges_df = spark.sql("VALUES (-1L, -2L), (-2L, -1L), (-3L, -4L), (-4L, -3L)")
    legs_df = find_first_legs(
        hub_edges_df.union(cycle_edges_df).toDF("ursprung", "hinweis")
    )
    assert_rows(legs_df.groupBy("on_cycle").count(), [(False, 60_000), (True, 40_002)])


def test_cycle_with_ascending_ids_is_found_in_few_passes(graph, monkeypatch):
    calls = []
    checkpoint = LoopCheckpointer.checkpoint
    monkeypatch.setattr(
        LoopCheckpointer,
        "checkpoint",
        lambda *args, **kwargs: calls.append(1) or checkpoint(*args, **kwargs),
    )
    result_df = cycles.find_cycle_edges(graph([*pairwise(range(300)), (299, 0)]))
    assert_rows(result_df.groupBy("group_key").count().select("count"), [(300,)])
    assert len(calls) < 40


def test_hub_is_not_contracted_before_its_branches_are_resolved(spark):
    hub_edges_df = spark.range(1, 100_001).selectExpr(
        "stack(3, -id, 0L, 0L, id, id, id + 100000) AS (one, other)"
    )
    deep_branch_df = spark.range(200_000, 200_005).selectExpr("id", "id + 1")
    heights_df = heights_of_steps(hub_edges_df.union(deep_branch_df)).rows
    assert_rows(heights_df.filter("node < 0").groupBy("height").count(), [(8, 100_000)])


def test_longest_paths_with_long_chains_and_cycles_between_cycles(graph):
    ids = random.Random(6).sample(range(10**12), 90)
    edges = [
        *pairwise(ids),
        (ids[2], ids[0]),
        (ids[60], ids[30]),
        (ids[88], ids[87]),
        (ids[1], ids[45]),
    ]
    assert_rows(
        cascade.find_longest_paths(graph(edges)).select("ids"),
        [(path,) for path in reference_longest_paths(edges)],
    )


def make_cyclic_ladder_graph(length, first=0):
    forward_edges = [
        (n, n + step) for step in (1, 2) for n in range(first, first + length - step)
    ]
    return [*forward_edges, (first + length - 1, first)]


def test_cycle_with_many_chords_avoids_exhaustive_search(graph):
    small = make_cyclic_ladder_graph(14, first=-14)
    large = make_cyclic_ladder_graph(60)
    paths = [
        tuple(row.ids)
        for row in cascade.find_longest_paths(graph(small + large)).collect()
    ]
    assert sorted(path for path in paths if path[0] < 0) == sorted(
        reference_longest_paths(small)
    )
    large_paths = [path for path in paths if path[0] >= 0]
    assert {tuple((n + step) % 60 for step in range(60)) for n in range(60)} <= set(
        large_paths
    )
    assert all(
        sorted(path) == list(range(60)) and set(pairwise(path)) <= set(large)
        for path in large_paths
    )
    assert len(set(large_paths)) == len(large_paths)


def test_branch_and_bound_finds_all_longest_walks(tangles):
    rng = random.Random(7)
    for edges in tangles:
        edges = {edge for edge in edges if None not in edge}
        successors = {
            node: [dst for src, dst in edges if src == node]
            for edge in edges
            for node in edge
        }
        gains = {
            node: rng.choice([0, 0, 1, 5]) for node in successors if rng.random() < 0.7
        }
        for source in {src for src, _ in edges}:
            paths = [
                path
                for path in reference_paths(edges)
                if path[0] == source and path[-1] in gains
            ]
            depths = {path: len(path) + gains[path[-1]] for path in paths}
            expected = [
                list(path) for path in paths if depths[path] == max(depths.values())
            ]
            assert sorted(find_longest_walks(source, successors, gains)) == sorted(
                expected
            )


def test_mutually_exclusive_branches_avoid_combinatorial_explosion():
    size, successors = 4 * 40, {}
    for fork in range(0, size, 4):
        next_fork = [(fork + 4) % size]
        successors |= {
            fork: [fork + 1, fork + 3],
            fork + 1: [fork + 2],
            fork + 2: next_fork,
            fork + 3: next_fork,
        }
    long_branches_only = [node for node in range(size) if node % 4 != 3]
    assert list(find_longest_walks(0, successors, dict.fromkeys(successors, 0))) == [
        long_branches_only
    ]


@pytest.mark.parametrize("remembered", [3, walks.REMEMBERED_DOCUMENTS])
def test_memoized_bounds_preserve_all_longest_walks_in_dense_graphs(
    monkeypatch, remembered
):
    monkeypatch.setattr(walks, "REMEMBERED_DOCUMENTS", remembered)
    rng = random.Random(8)
    for _ in range(300):
        successors = {
            node: rng.sample(range(14), rng.randint(1, 4)) for node in range(14)
        }
        gains, paths = {
            node: rng.choice([0, 0, 3]) for node in rng.sample(range(14), 6)
        }, [[0]]
        for path in paths:
            paths += [
                [*path, node] for node in successors[path[-1]] if node not in path
            ]
        depths = [
            (len(path) + gains[path[-1]], path) for path in paths if path[-1] in gains
        ]
        max_depth, _ = max(depths, default=(0, []))
        assert sorted(find_longest_walks(0, successors, gains)) == sorted(
            path for depth, path in depths if depth == max_depth
        )


def test_empty_graph_has_no_cascades_or_reachable_nodes(graph):
    assert_rows(cascade.find_cascades(graph([])), [])
    assert_rows(
        find_reachable_from(graph([]), graph([]).selectExpr("ursprung AS dokument")), []
    )


def test_unreferenced_documents_are_not_traversed(spark, source):
    folder = source(
        document_edge=make_edges((1, 2), *permutations(range(100, 114), 2)),
        legal_document=[dict(titel="first"), dict(titel="second")],
        plan_feature=[dict(dokument=1)],
    )
    tables = open_tables(spark, folder)
    assert_rows(
        find_reachable_from(tables["document_edge"], tables["plan_feature"]),
        [(1, 2, 1)],
    )
    assert_rows(
        documents.document_tree_json(spark, folder).drop("tree_json"), [(1, 2, 1)]
    )
    assert_rows(
        documents.nested_feature_documents(spark, folder).select("dokumente.t_id"),
        [([1, 2],)],
    )
    assert_rows(documents.document_impact(spark, folder), [(1, 1, 1, 1), (2, 0, 1, 1)])


def test_traversal_has_no_depth_limit(graph):
    chain_df = graph(pairwise(range(150)))
    assert cascade.find_all_paths(chain_df).selectExpr(
        "count(*)", "max(depth)"
    ).first() == (150 * 151 // 2 - 1, 149)
    assert_rows(
        find_reachable(chain_df),
        [(src, dst, dst - src) for src, dst in combinations(range(150), 2)],
    )


def test_hub_on_cycle_avoids_quadratic_self_join(spark):
    n_leaves = 100_000
    star_df = spark.range(2, n_leaves + 2).selectExpr("0L AS ursprung", "id AS hinweis")
    result_df = cascade.find_cascades(
        star_df.union(spark.sql("VALUES (0L, 1L), (1L, 0L)"))
    )
    assert_rows(result_df.groupBy("ursprung").count(), [(1, n_leaves)])


def test_reachability_and_cycles_of_random_graphs(graph, tangles):
    hops, shortest_cycles = {}, {}
    for edges in tangles:
        for path in reference_paths(edges):
            hops.setdefault((path[0], path[-1]), len(path) - 1)
            if (path[-1], path[0]) in edges:
                shortest_cycles.setdefault(path[0], len(path))
    components = defaultdict(list)
    for src, dst in hops:
        if (dst, src) in hops:
            components[src].append(dst)
    edges_df = graph(sum(tangles, []))
    assert_rows(find_reachable(edges_df), [(*pair, n) for pair, n in hops.items() if n])
    even_sources_df = edges_df.selectExpr("ursprung AS dokument").filter(
        "dokument % 2 = 0"
    )
    assert_rows(
        find_reachable_from(edges_df, even_sources_df),
        [(*pair, n) for pair, n in hops.items() if n and pair[0] % 2 == 0],
    )
    expected = [
        (node, min(components[node]), len(components[node]), length)
        for node, length in shortest_cycles.items()
    ]
    assert_rows(cycles.find_cycle_groups(edges_df), expected)


def test_large_cycle_group_with_hub_avoids_quadratic_join(spark):
    triangles_df = spark.range(1, 30_001).selectExpr(
        "stack(3, 0L, id, id, -id, -id, 0L) AS (ursprung, hinweis)"
    )
    result_df = (
        cycles.find_cycle_groups(triangles_df)
        .groupBy("group_id", "group_size", "shortest_cycle")
        .count()
    )
    assert_rows(result_df, [(-30_000, 60_001, 3, 60_001)])


def test_connected_components_span_multiple_partitions(graph, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(2).sample(range(-5000, 5000), 900)
    chain = nodes[:300]
    ring = nodes[300:600]
    star = nodes[600:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:1]),
        *((leaf, star[0]) for leaf in star),
        (7777, None),
    ]
    result_df = connected_components(
        graph(edges).select("ursprung", "hinweis").repartition(8)
    )
    assert_rows(
        result_df,
        [
            (node, min(group))
            for group in (chain, ring, star)
            for node in group
            if node != min(group)
        ],
    )


def test_tree_json_and_edge_chains_of_known_graph(spark, source):
    folder = source(
        document_edge=make_edges(
            (1, 10), (1, 9), (9, 10), (10, 9), (5, None), (None, 7), (7, None)
        )
    )
    leaf_json = '{{"t_id":{},"hinweise":[]}}'.format
    branches = f'{{"t_id":9,"hinweise":[{leaf_json(10)}]}},{{"t_id":10,"hinweise":[{leaf_json(9)}]}}'
    expected_trees = [
        (1, f'{{"t_id":1,"hinweise":[{branches}]}}', 5, 2),
        (5, leaf_json(5), 1, 0),
    ]
    assert_rows(documents.document_tree_json(spark, folder), expected_trees)
    chains_df = cascades.cascade_edge_chains(spark, folder).filter("t_id = 7")
    assert_rows(chains_df, [(7, ["7", None], 1), (7, [None, "7", None], 2)])


def test_cycle_detection_does_not_broadcast_data_of_unknown_size(graph, kept_plans):
    result_df = cycles.find_cycle_groups(
        graph([(1, 2), (2, 1), (2, 3), (3, 1), (3, 4)])
    )
    assert_rows(result_df, [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 3)])
    broadcast_plans = [plan for plan in kept_plans if "BroadcastExchange" in plan]
    assert kept_plans and all("label#" in plan for plan in broadcast_plans)
