"""Check components, diameters, triangles, cores, cycles and PageRank against their definitions."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from citelapse.operators.components import components_by_year, connected_components
from citelapse.operators.rank import paper_rank
from citelapse.operators.structure import density_by_year, triangles_by_year
from tests.brute_force import Model, distances
from tests.frames import collect_by_key
from tests.samples import EMPTY, MESSY_YEARS, make_chain_graph, messy, make_hub_graph


@pytest.mark.parametrize(
    "model", [messy(1, n_citations=40), make_chain_graph(150), EMPTY]
)
def test_connected_components(spark, model):
    assert collect_by_key(connected_components(model.graph(spark))) == {
        node: (min(component), len(component))
        for component in model.components()
        for node in component
    }


def test_components_by_year(spark):
    model = messy(2)
    expected = {}
    for year in MESSY_YEARS:
        sizes = [len(component) for component in model.components(year)]
        n_pairs = sum(math.comb(size, 2) for size in sizes)
        expected[year] = (len(sizes), sizes.count(1), max(sizes, default=0), n_pairs)
    assert (
        collect_by_key(components_by_year(model.graph(spark), MESSY_YEARS)) == expected
    )


# A star and a path of four nodes each. The lowest id breaks the tie, so the star's diameter is used.
TIED = Model(
    [(1, 2), (1, 3), (1, 9), (4, 5), (5, 6), (6, 7)], [(n, 1992) for n in range(1, 10)]
)

# All nodes have the same eccentricity, so bounds cannot prune any node and each needs a search.
CUBE = Model(
    [(n, n ^ 1 << bit) for n in range(256) for bit in range(8)],
    [(n, 1996) for n in range(256)],
)


def decoy_graph(branch_length, tail_length):
    """Return the edges of a graph whose diameter runs between the ends of two branches.

    The 64 leaves farthest from the dense core are not endpoints of the diameter.
    """
    edges = [*combinations(range(70), 2), (101, 301), (201, 301)]
    for path in (
        [0, *range(101, 101 + branch_length)],
        [0, *range(201, 201 + branch_length)],
        range(301, 301 + tail_length),
    ):
        edges += pairwise(path)
    return edges + [(300 + tail_length, leaf) for leaf in range(400, 464)]


def test_density_is_null_when_undefined(spark):
    metrics = collect_by_key(density_by_year(messy(1).graph(spark), [5, 8]))
    assert metrics == {5: (0, 0, None, None), 8: (1, 0, 0.0, None)}


@pytest.mark.parametrize("model", [messy(4, n_citations=250), make_hub_graph(1)])
def test_triangles(spark, model):
    expected = {}
    for year in MESSY_YEARS:
        neighbours = model.neighbours(year)
        triangles = (
            sum(
                len(neighbours[a] & neighbours[b])
                for a in neighbours
                for b in neighbours[a]
            )
            // 6
        )
        wedges = sum(math.comb(len(adjacent), 2) for adjacent in neighbours.values())
        expected[year] = (triangles, wedges, 3 * triangles / wedges if wedges else None)
    assert (
        collect_by_key(triangles_by_year(model.graph(spark), MESSY_YEARS)) == expected
    )


# Two-node cycles joined by one-way edges. Trimming removes no nodes, and each pair is a separate
# strongly connected component.
LADDER = Model(
    [(n, n ^ 1) for n in range(12)] + list(combinations(range(0, 12, 2), 2)), []
)


def test_pagerank_matches_exact_solution_with_rank_sink(spark):
    base = messy(7)
    model = Model(
        [*base.edges, (1, 2), (2, 1), *((node, 1) for node in sorted(base.ids)[:30])],
        [],
    )
    node_index = {node: i for i, node in enumerate(model.ids)}
    n = len(node_index)
    out_degrees = Counter(src for src, _ in model.citations)
    transition_matrix = np.zeros((n, n))
    transition_matrix[
        :, [node_index[node] for node in node_index if node not in out_degrees]
    ] = (1 / n)
    for src, dst in model.citations:
        transition_matrix[node_index[dst], node_index[src]] = 1 / out_degrees[src]
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )
    scores = collect_by_key(paper_rank(model.edge_frame(spark)))
    assert scores == pytest.approx(dict(zip(node_index, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_without_citations(spark):
    assert collect_by_key(
        paper_rank(Model([(1, 1), (None, 2)], []).edge_frame(spark))
    ) == {1: 0.5, 2: 0.5}
    assert paper_rank(EMPTY.edge_frame(spark)).count() == 0
