"""Test disruption, delayed recognition and assortativity on graphs with known results."""

from collections import Counter, defaultdict

import pytest

from citelapse.operators.impact import delayed_recognition, disruption_scores
from citelapse.operators.structure import assortativity_by_year
from tests.brute_force import Model
from tests.frames import collect_by_key
from tests.samples import messy


def test_disruption_with_mutual_citations(spark):
    model = messy(1, n_papers=20, n_citations=120)
    references, expected = model.cited(), {}
    for paper in references:
        if citers := [other for other in references if paper in references[other]]:
            n_consolidating = sum(
                bool(references[other] & references[paper]) for other in citers
            )
            expected[paper] = (
                len(citers),
                n_consolidating,
                1 - 2 * n_consolidating / len(citers),
            )
    assert collect_by_key(disruption_scores(model.graph(spark))) == expected


def test_beauty_coefficient_is_positive_only_for_delayed_peaks(spark):
    late_citers = [(citer, 1994) for citer in range(10, 18)]
    model = Model(
        [
            *((citer, 1) for citer, _ in late_citers),
            (1, 2),
            (1, 2),
            (10, 2),
            (10, 3),
            (2, 10),
        ],
        [(1, 1990), (2, 1990), (3, 7), *late_citers],
    )
    assert collect_by_key(delayed_recognition(model.graph(spark))) == {
        1: (4, 8, 2 + 4 + 6, False),
        2: (0, 1, 0, False),
        3: (1987, 1, 993, True),
        10: (0, 1, 0, True),
    }


def test_beauty_coefficient_covers_all_cited_papers_including_extreme_years(spark):
    base = messy(2, n_papers=30, n_citations=200)
    edges = [*base.edges, (99, 1), (99, 2), (99, 3), (1, 3)]
    model = Model(edges, [*base.dates, (1, 1900), (2, 2001), (3, -(2**31))])
    citation_ages = defaultdict(Counter)
    for src, references in model.cited(2002).items():
        for dst in references:
            citation_ages[dst][
                max(0, model.first_year[src] - model.first_year[dst])
            ] += 1
    actual = collect_by_key(delayed_recognition(model.graph(spark).as_of(2002)))
    assert actual.keys() == citation_ages.keys() >= {1, 2, 3}
    assert actual.pop(3) == (2**31 + 1900, 1, pytest.approx((2**31 + 1899) / 2), True)
    for paper, row in actual.items():
        counts = citation_ages[paper]
        peak_age = min(counts, key=lambda age: (-counts[age], age))
        baseline = [
            counts[0] + (counts[peak_age] - counts[0]) * age / max(peak_age, 1)
            for age in range(peak_age + 1)
        ]
        beauty_coefficient = sum(
            (value - counts[age]) / max(1, counts[age])
            for age, value in enumerate(baseline)
        )
        assert row[:3] == (
            peak_age,
            counts[peak_age],
            pytest.approx(beauty_coefficient),
        )


def test_star_graph_is_perfectly_disassortative(spark):
    star = Model(
        [(2, 1), (3, 1), (4, 1), (4, None)],
        [(1, 1992), (2, 1992), (3, 1993), (4, 1993)],
    )
    actual = collect_by_key(
        assortativity_by_year(star.graph(spark), [1991, 1992, 1993])
    )
    assert actual == {1991: None, 1992: None, 1993: pytest.approx(-1)}
