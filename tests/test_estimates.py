"""Test that estimates are within their error bounds on large graphs and exact on small ones."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from citelapse.operators import citations
from citelapse.plans.years import DEFAULT_YEARS
from tests import brute_force
from tests.brute_force import Model
from tests.frames import collect_by_key
from tests.samples import MESSY_YEARS, messy


@pytest.fixture(scope="module")
def small(spark, small_data):
    return Model.stored(spark, small_data)


@pytest.fixture(scope="module")
def medium(spark, medium_data):
    return Model.stored(spark, medium_data)


def exact_hop_plot(model, years, max_hops):
    plot = model.hop_plot(years, max_hops, "pairs")
    return {
        (year, hops): n for year in years for hops, n in enumerate(plot[year], start=1)
    }


def exact_diameters(model, years, rel):
    expected = dict.fromkeys(years, (None, None))
    for year in years:
        distances = brute_force.distances(model.neighbours(year))
        if counts := Counter(
            hops for row in distances.values() for hops in row.values() if hops
        ):
            mean = sum(hops * n for hops, n in counts.items()) / counts.total()
            expected[year] = pytest.approx(
                (brute_force.effective_diameter(counts), mean), rel=rel
            )
    return expected


def exact_closeness(model, year):
    distances = brute_force.distances(model.neighbours(year))
    return {
        node: sum(1 / hops for hops in row.values() if hops)
        for node, row in distances.items()
    }


RING_OF_HUBS = [(100 * t, 100 * t + leaf) for t in range(40) for leaf in range(1, 50)]
RING_OF_HUBS += [(100 * t, 100 * ((t + 1) % 40)) for t in range(40)]
LONG_PATH = [(n, n + step) for n in range(400) for step in range(1, 6)]


def test_approx_distinct_growth_is_within_tolerance(spark, medium):
    for model, years in ((medium, DEFAULT_YEARS), (messy(5), MESSY_YEARS)):
        counts = collect_by_key(
            citations.approx_distinct_growth(model.graph(spark), years)
        )
        for year in years:
            papers = model.papers(year)
            out_edges = [edge for edge in model.citations if edge[0] in papers]
            exact = (
                len(out_edges),
                *(len({edge[endpoint] for edge in out_edges}) for endpoint in (0, 1)),
            )
            assert counts[year] == pytest.approx(exact, rel=0.04)


def test_approx_citation_quantiles_are_within_rank_error(spark, medium):
    for model in (medium, messy(6)):
        in_degrees = Counter(dst for _, dst in model.citations)
        cohorts = defaultdict(list)
        for node, year in model.first_year.items():
            cohorts[year].append(in_degrees[node])
        actual = collect_by_key(citations.approx_citation_quantiles(model.graph(spark)))
        assert {year: row[0] for year, row in actual.items()} == Counter(
            model.first_year.values()
        )
        for year, (n, *quantiles) in actual.items():
            for probability, value in zip((0.5, 0.9, 0.99), quantiles):
                low = math.floor((probability - 0.001) * n)
                high = math.ceil((probability + 0.001) * n)
                assert value in sorted(cohorts[year])[max(0, low - 1) : high]
