"""Test critical papers (articulation points) against brute-force removal of each paper."""

from itertools import combinations, pairwise

import pytest

from citelapse.operators import cut_papers
from citelapse.operators.cut_papers import critical_papers
from tests.brute_force import Model, search
from tests.frames import collect_by_key
from tests.samples import EMPTY, make_dated_graph, messy


def brute_force_cut_papers(adjacency):
    expected = {}
    for paper, neighbours in adjacency.items():
        pruned, components = adjacency | {paper: ()}, []
        for start in neighbours:
            if not any(start in component for component in components):
                components.append(search(pruned, start)[0].keys() - {paper})
        sizes = list(map(len, components))
        n_disconnected_pairs = sum(a * b for a, b in combinations(sizes, 2))
        expected[paper] = (
            len(sizes),
            sum(sizes) - max(sizes, default=0),
            n_disconnected_pairs,
        )
    return expected


def cycles_and_bridges():
    """Build odd and even cycles joined at articulation points, with pendant paths and chords."""
    paths = [
        [*range(25), 0],
        [12, *range(100, 121), 12],
        [0, 200, 201, 0],
        [110, *range(300, 309)],
    ]
    return make_dated_graph(
        [edge for path in paths for edge in pairwise(path)] + [(305, 307), (0, 400)]
    )


@pytest.mark.parametrize("model", [messy(1, 120, 150), cycles_and_bridges(), EMPTY])
def test_matches_brute_force_on_small_graphs(spark, model):
    assert collect_by_key(
        critical_papers(model.graph(spark))
    ) == brute_force_cut_papers(model.neighbours())


def test_matches_brute_force_on_sample_data(spark, small_data):
    model = Model.stored(spark, small_data)
    actual = collect_by_key(critical_papers(model.graph(spark).as_of(2002)))
    assert actual == brute_force_cut_papers(model.neighbours(2002))


def test_main_component_links_are_not_contracted(spark, no_broadcast, monkeypatch):
    link_counts = []
    original_components_of = cut_papers.components_of

    def spy_components_of(links):
        link_counts.append(links.count())
        return original_components_of(links)

    monkeypatch.setattr(cut_papers, "components_of", spy_components_of)
    hypercube_edges = [
        (node, node ^ (1 << axis)) for node in range(32) for axis in range(5)
    ]
    model = make_dated_graph([*hypercube_edges, (100, 101), (101, 102)])
    assert collect_by_key(
        critical_papers(model.graph(spark))
    ) == brute_force_cut_papers(model.neighbours())
    assert link_counts == [2, 10]


def test_splitting_hub_rows_across_tasks_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(cut_papers, "MAX_DEGREE_PER_TASK", 0)
    model = messy(2, 40, 60)
    assert collect_by_key(
        critical_papers(model.graph(spark))
    ) == brute_force_cut_papers(model.neighbours())
