"""Test how data quality issues affect the growth series and row-level snapshot counts."""

import pytest

from citelapse.operators import growth, quality
from citelapse.operators.graph import CitationGraph
from citelapse.sources.text import parse_dates, parse_edges
from tests.brute_force import Model
from tests.frames import collect_by_key, collect_rows, lines
from tests.samples import DIRTY_CITATIONS, DIRTY_DATES, EMPTY, messy


@pytest.fixture
def dirty(spark):
    return parse_edges(lines(spark, DIRTY_CITATIONS)), parse_dates(
        lines(spark, DIRTY_DATES)
    )


def test_year_without_citations_has_null_count(dirty):
    assert collect_by_key(growth.yearly_counts(*dirty)) == {
        None: (1, None),
        1991: (1, None),
        1992: (2, 3),
        1993: (2, 6),
        1994: (2, 3),
    }
    assert collect_by_key(growth.edges_per_year(*dirty)) == {
        None: 1,
        1992: 3,
        1993: 6,
        1994: 3,
    }


def test_growth_series_is_sorted_with_null_row_first(dirty):
    assert collect_rows(growth.growth_series(*dirty)) == [
        (None, None, None),
        (1991, 1, None),
        (1992, 3, 3),
        (1993, 5, 9),
        (1994, 7, 12),
    ]


def test_growth_series_matches_brute_force_on_messy_graph(spark):
    model = messy(1)
    series = growth.growth_series(model.edge_frame(spark), model.date_frame(spark))
    assert collect_by_key(series) == model.growth() | {None: (None, None)}


@pytest.mark.parametrize(
    ("model", "fit"),
    [
        (EMPTY, (0, None, None, None)),
        (Model([(1, 2)], [(1, 1992), (None, 1993)]), (2, None, None, None)),
        (Model([(1, 2)], [(1, 1992), (2, 1993)]), (2, 0, 0, None)),
        (
            Model([(1, 2), *[(2, 1)] * 3], [(1, 1992), (2, 1995), (3, 2010)]),
            (2, 2, 0, 1),
        ),
    ],
)
def test_densification_is_null_when_regression_is_undefined(spark, model, fit):
    edges = model.edge_frame(spark)
    dates = model.date_frame(spark)
    [row] = collect_rows(growth.densification_exponent(edges, dates))
    assert row == pytest.approx(fit)


def test_validation_assigns_one_verdict_per_citation_row(dirty):
    assert collect_by_key(
        quality.count_verdicts(quality.validate_citations(CitationGraph.of(*dirty)))
    ) == {
        "null_id": (3, 0),
        "self": (1, 0),
        "undated_source": (1, 0),
        "undated_target": (2, 0),
        "cites_later": (2, 0),
        "ok": (4, 1),
    }
