"""Test sweeps: exact per-region searches of large graphs that keep no search state in rows."""

import random
from collections import Counter

import pytest
from citelapse.operators import hop_plot as plots
from citelapse.operators import reach, regions, seating
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.hop_changes import distance_changes_by_year
from citelapse.operators.hub_reach import HubRoutes
from tests import brute_force
from tests.frames import collect_by_key, collect_rows
from tests.samples import (
    EMPTY,
    MESSY_YEARS,
    make_chain_graph,
    make_dated_graph,
    make_multi_hub_graph,
    messy,
)

MESSY = messy(3, n_papers=300, n_citations=500)


@pytest.fixture
def only_sweeps(no_broadcast, monkeypatch):
    """Fail if a search joins its state to the edge table."""

    def fail_on_join(*_):
        raise AssertionError("the search keeps its state in rows")

    monkeypatch.setattr(Adjacency, "explore", fail_on_join)
    monkeypatch.setattr(Adjacency, "explore_levels", fail_on_join)


@pytest.fixture
def swept_hubs(no_broadcast, monkeypatch):
    """Treat small hubs as hot keys, and fail if bitmasks are joined to hub routes."""
    for module in ("operators.adjacency", "plans.skew"):
        monkeypatch.setattr(f"citelapse.{module}.HOT_KEY_ROWS", 30)
    monkeypatch.setattr("citelapse.plans.skew.SALTS", 4)
    monkeypatch.setattr("citelapse.operators.hub_reach.DOMINANCE", 0)
    monkeypatch.delattr(HubRoutes, "with_routed")


def test_sweep_returns_zeros_for_empty_graph(spark, only_sweeps):
    plot_df = plots.hop_plot(EMPTY.graph(spark), MESSY_YEARS, 2)
    assert collect_by_key(plot_df) == dict.fromkeys(MESSY_YEARS, (0, 0))


def test_only_oversized_regions_fall_back_to_joins(spark, no_broadcast, monkeypatch):
    model = make_dated_graph(
        [*make_chain_graph(300).edges, *((-1, -leaf) for leaf in range(2, 302))]
    )
    seed_counts = []
    explore_levels = Adjacency.explore_levels

    def spy_explore_levels(adjacency, seeds, *args):
        seed_counts.append(seeds.count())
        return explore_levels(adjacency, seeds, *args)

    monkeypatch.setattr(Adjacency, "explore_levels", spy_explore_levels)
    monkeypatch.setattr("citelapse.operators.regions.MAX_ARCS_PER_REGION", 300)
    assert collect_by_key(plots.hop_plot(model.graph(spark), [1995], 1)) == {
        1995: len(model.edges)
    }
    assert collect_by_key(
        plots.hop_plot(model.graph(spark), [1995], 2)
    ) == model.hop_plot([1995], 2)
    assert 0 < seed_counts[0] <= 64 and seed_counts[1] > 300


def test_hub_routes_are_excluded_within_sweep_tasks(spark, swept_hubs, monkeypatch):
    model = make_multi_hub_graph(8, 40)
    monkeypatch.setattr("citelapse.operators.batching.STARTS_PER_BATCH", 400)
    [row] = collect_rows(plots.undated_hop_plot(model.edge_frame(spark)))
    assert row == (len(model.ids), *model.all_dated().hop_plot([0])[0])


def test_hub_routes_preserve_direction_and_year(spark, swept_hubs):
    model = make_multi_hub_graph(4, 50)
    years = [1991, 1992]
    assert collect_by_key(plots.directed_hop_plot(model.graph(spark), years, 3)) == {
        year: tuple(brute_force.count_pairs_within(model.cited(year), 3))
        for year in years
    }


def close_pairs(model, *hop_counts):
    all_distances = brute_force.distances(model.neighbours())
    rows = ((a, b, hops) for a in all_distances for b, hops in all_distances[a].items())
    return sorted(row for row in rows if row[0] < row[1] and row[2] in hop_counts)


def expected_distance_changes(model, years):
    changes = Counter()
    for year in years:
        before, after = (
            brute_force.distances(model.neighbours(y)) for y in (year - 1, year)
        )
        existing_pairs = ((a, b) for a in before for b in before if a < b)
        transitions = (
            (min(before[a].get(b, 5), 5), after[a].get(b, 5)) for a, b in existing_pairs
        )
        changes.update((year, old, new) for old, new in transitions if new < old)
    return changes


def test_distance_changes_use_sweeps(spark, only_sweeps, monkeypatch):
    monkeypatch.setattr("citelapse.operators.batching.MIN_REGIONS_PER_BATCH", 1)
    years = [1992, 1993, 1996]
    changes_df = distance_changes_by_year(MESSY.graph(spark), years)
    assert collect_by_key(changes_df, 3) == expected_distance_changes(MESSY, years)


def test_distance_changes_use_sweeps_on_hub_graph(spark, swept_hubs):
    model = make_multi_hub_graph(8, 40)
    changes_df = distance_changes_by_year(model.graph(spark), [1992])
    assert collect_by_key(changes_df, 3) == expected_distance_changes(model, [1992])


def test_paper_reach_uses_sweeps(spark, only_sweeps, monkeypatch):
    monkeypatch.setattr("citelapse.operators.batching.MIN_REGIONS_PER_BATCH", 1)
    assert collect_by_key(plots.paper_reach(MESSY.graph(spark), max_hops=3)) == {
        node: tuple(
            sum(0 < hops <= limit for hops in distances.values()) for limit in (1, 2, 3)
        )
        for node, distances in brute_force.distances(MESSY.neighbours()).items()
    }


def test_cluster_partitioning_reduces_edge_cut_and_preserves_counts(
    spark, only_sweeps, monkeypatch
):
    rng = random.Random(1)
    clusters = [range(start, start + 100) for start in range(0, 3000, 100)]
    model = make_dated_graph(
        [tuple(rng.sample(cluster, 2)) for cluster in clusters for _ in range(160)]
    )
    monkeypatch.setattr(seating, "MIN_NODES_TO_CLUSTER", 0)
    cut_sizes = []
    with Adjacency.undirected(model.graph(spark).links).listed() as graph:
        for partitioner in (reach.seat_by_neighbourhood, seating.seat_by_cluster):
            region_by_node = collect_by_key(
                partitioner(graph).selectExpr("node", "block DIV 4")
            )
            assert len(region_by_node) == graph.n_nodes
            cut_sizes.append(
                sum(region_by_node[a] != region_by_node[b] for a, b in model.edges)
            )
    assert cut_sizes[1] < cut_sizes[0] / 2
    assert collect_by_key(
        plots.hop_plot(model.graph(spark), [1995], 2)
    ) == model.hop_plot([1995], 2)
