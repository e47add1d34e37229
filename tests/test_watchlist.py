"""Test watchlist operators against a reference breadth-first search."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from citelapse.operators import watchlist
from citelapse.operators.adjacency import Adjacency
from tests.brute_force import search
from tests.frames import collect_by_key, create_df
from tests.samples import (
    EMPTY,
    MESSY_YEARS,
    make_chain_graph,
    make_dated_graph,
    messy,
    make_hub_graph,
)

YEAR = 1995


def make_watchlist(spark, model, n_watched):
    """Build a watchlist with a duplicate, a null, an unknown ID and an isolated paper."""
    ids = sorted(model.ids)[:n_watched]
    ids += [*ids[:1], None, 424242, 99]
    return set(ids) - {None}, create_df(
        spark, [(node,) for node in ids], "node_id bigint"
    )


def searches(model, watched_ids, year=YEAR):
    neighbours = model.neighbours(year)
    return {node: search(neighbours, node) for node in watched_ids & neighbours.keys()}


@pytest.mark.parametrize(
    ("model", "n_watched"),
    [
        (messy(1, 200, 330), 150),
        (make_chain_graph(14), 2),
        (make_hub_graph(1), 3),
        (EMPTY, 0),
    ],
    ids=["several blocks", "long path", "hubs", "empty"],
)
def test_hop_plots_match_bfs(spark, model, n_watched):
    watched_ids, watchlist_df = make_watchlist(spark, model, n_watched)
    expected = {}
    for node, (distances, _) in searches(model, watched_ids).items():
        counts = Counter(distances.values())
        for hops, cumulative_count in zip(counts, accumulate(counts.values())):
            expected[node, hops] = (counts[hops], cumulative_count)
    assert (
        collect_by_key(
            watchlist.watchlist_hop_plots(model.graph(spark), watchlist_df, YEAR), 2
        )
        == expected
    )


@pytest.mark.parametrize(
    ("model", "n_watched"),
    [(messy(2), 25), (messy(6, 200, 330), 8), (EMPTY, 0)],
    ids=["close together", "far apart", "empty"],
)
def test_pairs_match_bfs(spark, model, n_watched):
    watched_ids, watchlist_df = make_watchlist(spark, model, n_watched)
    bfs_by_year = {
        year: searches(model, watched_ids, year) for year in range(1990, YEAR + 1)
    }
    expected = {}
    for a, b in combinations(sorted(bfs_by_year[YEAR]), 2):
        connected_years = [
            year
            for year in bfs_by_year
            if a in bfs_by_year[year] and b in bfs_by_year[year][a][0]
        ]
        expected[a, b] = (
            bfs_by_year[YEAR][a][0].get(b),
            min(connected_years, default=None),
        )
    assert (
        collect_by_key(
            watchlist.watchlist_pairs(model.graph(spark), watchlist_df, YEAR), 2
        )
        == expected
    )


def test_neighbourhoods_match_bfs(spark):
    model = messy(3, n_citations=120)
    watched_ids, watchlist_df = make_watchlist(spark, model, 8)
    assert collect_by_key(
        watchlist.watchlist_neighbourhoods(
            model.graph(spark).as_of(YEAR), watchlist_df
        ),
        2,
    ) == {
        (source, node): (hops, path_counts[node])
        for source, (distances, path_counts) in searches(model, watched_ids).items()
        for node, hops in distances.items()
        if hops <= 4
    }


@pytest.mark.parametrize(
    ("model", "n_watched"), [(messy(4), 6), (make_chain_graph(20), 1)]
)
def test_nearest_watched_paper_matches_bfs(spark, model, n_watched):
    watched_ids, watchlist_df = make_watchlist(spark, model, n_watched)
    bfs_results = searches(model, watched_ids)
    expected = {}
    for node in model.papers(YEAR):
        candidates = [
            (distances[node], source)
            for source, (distances, _) in bfs_results.items()
            if node in distances
        ]
        expected[node] = min(candidates, default=(None, None))[::-1]
    nearest_df = watchlist.nearest_watched_paper(
        model.graph(spark).as_of(YEAR), watchlist_df
    )
    assert collect_by_key(nearest_df) == expected


def test_influence_includes_undated_and_later_works(spark):
    model = messy(5)
    watched_ids, watchlist_df = make_watchlist(spark, model, 60)
    expected = {}
    for year in MESSY_YEARS:
        papers = model.papers(year)
        citers = defaultdict(set)
        for src, dst in model.citations:
            if src in papers:
                citers[dst].add(src)
        for work in watched_ids:
            expected[work, year] = (len(citers[work]), len(search(citers, work)[0]) - 1)
    influence_df = watchlist.watchlist_influence(
        model.graph(spark), watchlist_df, MESSY_YEARS
    )
    assert collect_by_key(influence_df, 2) == expected


def test_influence_partition_count_depends_on_frontier_size(spark, monkeypatch):
    original_partitions = Adjacency.partitions
    widths = []

    def record_width(adjacency, width=1):
        widths.append(width)
        return original_partitions(adjacency, width)

    monkeypatch.setattr(Adjacency, "partitions", record_width)
    graph = make_dated_graph([(-n, n) for n in range(1, 1000)]).graph(spark)
    influence_df = watchlist.watchlist_influence(
        graph, spark.range(1, 33).toDF("node_id"), [YEAR]
    )
    assert collect_by_key(influence_df) == dict.fromkeys(range(1, 33), (YEAR, 1, 1))
    assert widths == [2]
