"""Check the walk search against brute-force walk counts and breadth-first search."""

import random
from collections import Counter

import pytest

from citelapse.operators import walks
from citelapse.sources.tables import SCHEMAS
from tests.brute_force import search
from tests.frames import collect_by_key, create_df, collect_rows
from tests.samples import RING, messy, make_hub_graph


def expected_rounds(model, source, target, year):
    papers = model.papers(year)
    adjacency = {paper: [] for paper in papers}
    for src, dst in model.edges:
        if src in papers:
            adjacency[src].append(dst)
            if dst in papers and dst != src:
                adjacency[dst].append(src)
    frontier = Counter([source])
    while not frontier[target]:
        previous_frontier, frontier = frontier, Counter()
        for node, n_walks in previous_frontier.items():
            for next_node in adjacency.get(node) or [None]:
                frontier[next_node] += n_walks
        yield frontier.total(), frontier[target], frontier[None]


def test_search_stops_when_target_is_reached_and_retains_dead_ends(spark):
    transitions = walks.Moves.of(RING.graph(spark))
    request_rows = [(1, 2, 1996), (1, 3, 1996), (1, 4, 1991), (8, 9, None)]
    walks_df = walks.start_walks(
        create_df(spark, request_rows, "a bigint, b bigint, year int")
    )
    for _ in range(2):
        walks_df = walks.extend_walks(walks.unresolved_walks(walks_df), transitions)
    assert sorted(collect_rows(walks_df.drop("year", "n_walks"))) == [
        (1, 3, [1, 2, 1], 0),
        (1, 3, [1, 2, 3], 1),
        (1, 3, [1, 7, 1], 0),
        (1, 3, [1, 7, 6], 0),
        (1, 4, [1, None, None], 0),
        (8, 9, [8, None, None], 0),
    ]


@pytest.mark.parametrize("model", [messy(1), make_hub_graph(1)], ids=["messy", "hubs"])
def test_walk_counts_match_brute_force_per_request_and_round(spark, model):
    rng = random.Random(0)
    ids = [None, 99, *sorted(model.ids)[:60]]
    request_rows = [
        (n, *rng.choices(ids, k=2), rng.choice([1994, 1996, 1996, None]))
        for n in range(150)
    ]
    requests_df = create_df(
        spark, [*request_rows, (150, *request_rows[0][1:])], SCHEMAS["pair_requests"]
    )
    actual = collect_by_key(walks.walk_search(model.graph(spark), requests_df), 2)
    expected = {}
    for request_id, a, b, year in collect_rows(requests_df):
        if year is None or a == b or not {a, b} <= model.papers(year):
            expected[request_id, 0] = (0, 0, 0)
            continue
        distance = search(model.neighbours(year), a)[0].get(b)
        for hops, counts in zip(
            range(1, 5), expected_rounds(model, min(a, b), max(a, b), year)
        ):
            expected[request_id, hops] = counts
            assert bool(actual[request_id, hops][1]) == (hops == distance)
    assert actual == expected
