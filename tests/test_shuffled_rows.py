"""Test how many rows are shuffled by the preprocessing steps of an all-pairs search."""

from collections import Counter

import pytest

from citelapse.operators import graph, seating
from citelapse.operators.adjacency import Adjacency
from tests.frames import collect_by_key, collect_rows
from tests.samples import make_dated_graph, messy

# A chain of twenty papers, each also cited by nine leaf papers.
STARS = make_dated_graph([(paper, (paper - 1) // 10 * 10) for paper in range(1, 200)])


@pytest.fixture
def messages(spark, no_broadcast, monkeypatch):
    """Cluster ``STARS`` and return each round's ``(sender, node)`` pairs, excluding self-messages."""
    messages_by_round, gather = [], seating.gather

    def spy_gather(heed=None, **state):
        def combine(messages_df):
            filtered_df = messages_df if heed is None else messages_df.filter(heed)
            messages_by_round.append(
                collect_rows(filtered_df.filter("NOT own").select("sender", "node"))
            )
            return gather(heed=heed, **state)(messages_df)

        return combine

    monkeypatch.setattr(seating, "gather", spy_gather)
    monkeypatch.setattr(seating, "MIN_NODES_TO_CLUSTER", 0)
    with Adjacency.of_distinct(STARS.graph(spark).links).listed() as adjacency:
        assignments = collect_by_key(seating.seat_by_cluster(adjacency))
    assert (
        sorted(assignments) == list(range(200))
        and len(set(assignments.values())) == 200
    )
    return messages_by_round


def test_snapshot_filters_citations_before_merging_links(spark, monkeypatch):
    model = messy(3)
    input_counts = []
    undirected_links = graph.undirected_links

    def spy_undirected_links(edges, *args):
        input_counts.append(edges.filter("src != dst").count())
        return undirected_links(edges, *args)

    monkeypatch.setattr(graph, "undirected_links", spy_undirected_links)
    years = {paper: year for paper, year in model.first_year.items() if year <= 1994}
    snapshot_edges = [
        (a, b) for a, b in model.edges if a in years and b in years and a != b
    ]
    links_df = model.graph(spark).as_of(1994).links
    columns = (
        "a",
        "b",
        "n_rows",
        "a_cites_b",
        "b_cites_a",
        "a_year",
        "b_year",
        "since_year",
    )
    assert collect_by_key(links_df.select(*columns), 2) == {
        (a, b): (
            n,
            (a, b) in snapshot_edges,
            (b, a) in snapshot_edges,
            years[a],
            years[b],
            max(years[a], years[b]),
        )
        for (a, b), n in Counter(tuple(sorted(edge)) for edge in snapshot_edges).items()
    }
    assert input_counts == [len(snapshot_edges)]


def test_cluster_weighting_sends_one_message_per_link(messages):
    assert sorted(map(sorted, messages[-1])) == sorted(map(sorted, STARS.edges))


def test_anchor_search_starts_only_from_high_degree_nodes(messages):
    assert {sender for sender, _ in messages[0]} == set(range(0, 200, 10))
