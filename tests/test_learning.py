"""Test the ML models on held-out data and on tiny or empty inputs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from citelapse.learning.future_citations import predict_future_citations
from citelapse.learning.missing_citations import predict_missing_citations
from citelapse.learning.publication_years import impute_publication_years
from citelapse.sources.tables import Corpus
from tests.brute_force import Model
from tests.frames import collect_by_key, collect_rows
from tests.samples import EMPTY, make_chain_graph, messy

TINY_GRAPHS = [messy(1), make_chain_graph(2), EMPTY]


@pytest.fixture(scope="module")
def stored(spark, medium_data):
    return Model.stored(spark, medium_data)


@pytest.fixture(scope="module")
def feeds(spark, medium_data):
    corpus = Corpus(spark, medium_data)
    citations = collect_rows(corpus.citation_feed.select("src", "dst"))
    return Model(
        citations, collect_rows(corpus.date_feed.select("node_id", "pub_year"))
    )


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels].mean() - (n_positive + 1) / 2) / (len(labels) - n_positive)


def test_forecast_ignores_data_after_cutoff_year(spark):
    model = messy(2, n_citations=300)
    known_papers = model.papers(1995)
    truncated = Model(
        [edge for edge in model.edges if set(edge) <= known_papers], model.dates
    )
    actual, baseline = (
        collect_by_key(predict_future_citations(m.graph(spark), 1995))
        for m in (model, truncated)
    )
    in_degrees = Counter(dst for _, dst in truncated.citations)
    assert actual == {
        node: (in_degrees[node], pytest.approx(baseline[node][1]))
        for node in known_papers
    }


def test_forecast_is_zero_without_history(spark):
    model = make_chain_graph(2, year=1995)
    forecast = collect_by_key(predict_future_citations(model.graph(spark), 1995))
    assert sorted(forecast.values()) == [(0, 0), (1, 0)]


@pytest.mark.parametrize("model", TINY_GRAPHS)
def test_candidates_are_recent_two_hop_pairs_without_label_leakage(spark, model):
    neighbours = model.neighbours(1996)
    old_papers = model.papers(1993)
    expected = {
        (a, b): (len(neighbours[a] & neighbours[b]), 0)
        for a, b in combinations(sorted(neighbours), 2)
        if neighbours[a] & neighbours[b]
        and b not in neighbours[a]
        and not {a, b} <= old_papers
    }
    late_citations_df = Model(list(expected), []).edge_frame(spark)
    scored_df = predict_missing_citations(
        model.graph(spark).as_of(1996), late_citations_df, 1993
    )
    assert collect_by_key(scored_df, 2) == expected


@pytest.mark.parametrize(
    "model", [messy(1), Model([(1, 2), (2, 1)], [(2, 1995)]), EMPTY]
)
def test_imputes_plausible_years_for_undated_ids_with_dated_neighbours(spark, model):
    neighbours = model.all_dated().neighbours()
    dated_ids = model.papers()
    imputed = collect_by_key(impute_publication_years(model.graph(spark)))
    assert {node: row[0] for node, row in imputed.items()} == {
        node: len(neighbours[node] & dated_ids)
        for node in neighbours.keys() - dated_ids
        if neighbours[node] & dated_ids
    }
    assert all(1975 <= year <= 2010 for _, year in imputed.values())
