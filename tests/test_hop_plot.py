"""Test exact hop counts against breadth-first search."""

from collections import Counter

import pytest

from citelapse.operators import hop_plot as plots
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.batching import Batching
from citelapse.operators.hub_reach import find_dominant_hubs
from tests import brute_force
from tests.frames import collect_by_key, collect_rows
from tests.samples import EMPTY, MESSY_YEARS, RING, messy, make_hub_graph


def test_hop_plot_uses_shortest_paths_as_of_each_year(spark):
    assert collect_by_key(plots.hop_plot(RING.graph(spark), range(1991, 1997))) == {
        1991: (0, 0, 0, 0),
        1992: (1, 1, 1, 1),
        1993: (3, 5, 6, 6),
        1994: (5, 9, 12, 14),
        1995: (5, 9, 12, 14),
        1996: (7, 14, 21, 21),
    }


@pytest.mark.parametrize(("seed", "first_hop"), [(1, "edges"), (2, "pairs")])
def test_hop_plot_matches_brute_force_on_messy_graph(spark, seed, first_hop):
    model = messy(seed, n_papers=300, n_citations=500)
    plot = plots.hop_plot(model.graph(spark), MESSY_YEARS, first_hop=first_hop)
    assert collect_by_key(plot) == model.hop_plot(MESSY_YEARS, first_hop=first_hop)


def test_hop_plot_matches_brute_force_without_broadcast(spark, no_broadcast):
    model = messy(3, n_papers=300, n_citations=500)
    plot = plots.hop_plot(model.graph(spark), MESSY_YEARS, max_hops=5)
    assert collect_by_key(plot) == model.hop_plot(MESSY_YEARS, max_hops=5)


def test_batching_preserves_counts_and_cleans_up_intermediate_tables(
    spark, no_broadcast, monkeypatch, tmp_path
):
    model = messy(7, n_papers=300, n_citations=500)
    table_counts = []
    monkeypatch.setattr(
        "citelapse.plans.workspace.shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr("citelapse.operators.batching.STARTS_PER_BATCH", 100)
    batching = Batching(
        on_batch=lambda *_: table_counts.append(len(list(tmp_path.glob("*/table-*"))))
    )
    plot = plots.hop_plot(model.graph(spark), MESSY_YEARS, 3, batching=batching)
    assert collect_by_key(plot) == model.hop_plot(MESSY_YEARS, 3)
    assert len(table_counts) == 3 and len(set(table_counts)) == 1


def test_handles_year_range_exceeding_per_search_limit(spark):
    years = range(1994 - plots.YEARS_PER_SEARCH, 1997)
    assert collect_by_key(plots.hop_plot(RING.graph(spark), years, 2)) == RING.hop_plot(
        years, 2
    )


def test_dominant_hubs_are_counted_exactly(spark):
    model = make_hub_graph(1)
    years = range(1991, 1996)
    graph = model.graph(spark)
    assert find_dominant_hubs(Adjacency.undirected(graph.links), 4) == [0, 1]
    assert collect_by_key(plots.hop_plot(graph, years)) == model.hop_plot(years)


def test_dominant_hubs_are_counted_exactly_without_broadcast(spark, no_broadcast):
    model = make_hub_graph(2)
    [row] = collect_rows(plots.undated_hop_plot(model.edge_frame(spark), max_hops=3))
    assert row == (len(model.ids), *model.all_dated().hop_plot([0], max_hops=3)[0])


def test_empty_graph_returns_zero_counts(spark):
    assert collect_by_key(plots.hop_plot(EMPTY.graph(spark), [1992])) == {
        1992: (0, 0, 0, 0)
    }
    assert collect_rows(plots.undated_hop_plot(EMPTY.edge_frame(spark))) == [
        (0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "arguments", [{"max_hops": 0}, {"first_hop": "rows"}, {"years": []}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        plots.hop_plot(RING.graph(spark), **arguments)


def test_directed_hop_plot(spark):
    model = messy(4)
    assert collect_by_key(plots.directed_hop_plot(model.graph(spark), MESSY_YEARS)) == {
        year: tuple(brute_force.count_pairs_within(model.cited(year), 4))
        for year in MESSY_YEARS
    }


def test_paper_reach(spark):
    model = messy(5)
    assert collect_by_key(plots.paper_reach(model.graph(spark), max_hops=3)) == {
        node: tuple(
            sum(0 < hops <= limit for hops in distances.values()) for limit in (1, 2, 3)
        )
        for node, distances in brute_force.distances(model.neighbours()).items()
    }


def test_effective_diameter_uses_pairs_within_four_hops(spark):
    model = messy(6)
    actual = collect_by_key(
        plots.effective_diameter_by_year(model.graph(spark), MESSY_YEARS)
    )
    assert actual[5] == actual[8] == (0, None, None)
    for year in MESSY_YEARS[2:]:
        distances = brute_force.distances(model.neighbours(year))
        hop_counts = Counter(
            d for row in distances.values() for d in row.values() if 0 < d <= 4
        )
        pair_fraction = hop_counts.total() / (len(distances) * (len(distances) - 1))
        expected = (
            hop_counts.total() / 2,
            pair_fraction,
            brute_force.effective_diameter(hop_counts),
        )
        assert actual[year] == pytest.approx(expected)
