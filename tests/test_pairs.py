"""Test pairs within a hop limit, related pairs, and distance and path requests."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from citelapse.operators import related, requests
from citelapse.sources.tables import SCHEMAS
from tests.brute_force import Model, distances, search
from tests.frames import collect_multiset, collect_by_key, create_df
from tests.samples import EMPTY, messy, make_hub_graph


def close_pairs(model, year):
    all_distances = distances(model.neighbours(year))
    return {
        (a, b): hops
        for a in all_distances
        for b, hops in all_distances[a].items()
        if a < b and hops <= 4
    }


def shortest_paths(neighbours, source, target):
    hops_to_target = search(neighbours, target)[0]
    paths = [[source]] if 0 < hops_to_target.get(source, 0) <= 4 else []
    for remaining in reversed(range(hops_to_target.get(source, 0))):
        paths = [
            [*path, n]
            for path in paths
            for n in neighbours[path[-1]]
            if hops_to_target[n] == remaining
        ]
    return paths


def generate_requests(model, n_requests, *target_ids):
    rng = random.Random(0)
    ids = [*sorted(model.ids), None, 424242]
    years = [1993, 1996, 2**31 - 1, 6, None]
    request_rows = [
        (rng.choice(ids), rng.choice(target_ids or ids), rng.choice(years))
        for _ in range(n_requests)
    ]
    request_rows += request_rows[:10] + [(node, node, 1994) for node in [*ids[:20], 99]]
    return [(request_id, *request) for request_id, request in enumerate(request_rows)]


@pytest.mark.parametrize(
    ("model", "favourites"),
    [(messy(3), ()), (make_hub_graph(1), (0, 1, *range(10, 16)))],
)
def test_requested_distances(spark, model, favourites):
    request_rows = generate_requests(model, 300, *favourites)
    get_snapshot = cache(model.neighbours)

    def get_expected_result(a, b, year):
        if None in (a, b, year):
            return "invalid", None
        if not {a, b} <= get_snapshot(year).keys():
            return "absent", None
        hops = search(get_snapshot(year), a)[0].get(b, math.inf)
        return ("reached", hops) if hops <= 4 else ("unreached", None)

    requests_df = create_df(spark, request_rows, SCHEMAS["pair_requests"])
    actual = collect_by_key(
        requests.requested_pair_distances(model.graph(spark), requests_df)
    )
    assert actual == {
        request_id: get_expected_result(*request)
        for request_id, *request in request_rows
    }
    assert {hops for _, hops in actual.values()} == {None, 0, 1, 2, 3, 4}


@pytest.mark.parametrize(
    ("model", "favourites"),
    [(messy(4, n_citations=110), ()), (make_hub_graph(1), (0, 1, 17, 18, 19))],
)
def test_requested_paths(spark, model, favourites):
    request_rows = generate_requests(model, 150, *favourites)
    get_snapshot = cache(model.neighbours)
    requests_df = create_df(spark, request_rows, SCHEMAS["pair_requests"])
    assert collect_multiset(
        requests.requested_pair_paths(model.graph(spark), requests_df)
    ) == Counter(
        (request_id, ">".join(map(str, path)), len(path) - 1)
        for request_id, a, b, year in request_rows
        if None not in (a, b, year)
        for path in shortest_paths(get_snapshot(year), a, b)
    )


@pytest.mark.parametrize("model", [messy(5, n_papers=25, n_citations=200), EMPTY])
def test_co_citation_pairs(spark, model):
    cited_by = defaultdict(set)
    for src, dst in model.citations:
        cited_by[dst].add(src)
    assert collect_by_key(related.co_citation_pairs(model.edge_frame(spark)), 2) == {
        (a, b): (
            n_shared,
            pytest.approx(n_shared / math.sqrt(len(cited_by[a]) * len(cited_by[b]))),
        )
        for a, b in combinations(sorted(cited_by), 2)
        if (n_shared := len(cited_by[a] & cited_by[b])) >= 2
    }


def test_co_citation_excludes_pairs_cited_only_by_one_hub(spark):
    hub_edges_df = spark.range(1, 300_000).selectExpr("0L AS src", "id AS dst")
    other_edges_df = Model(
        [(-1, 5), (-1, 6), (-2, 5), (-2, 6), (-2, 7)], []
    ).edge_frame(spark)
    pairs_df = related.co_citation_pairs(hub_edges_df.union(other_edges_df)).drop(
        "strength"
    )
    assert collect_by_key(pairs_df, 2) == {(5, 6): 3, (5, 7): 2, (6, 7): 2}


def test_two_large_groups_with_identical_items_are_salted(spark):
    memberships_df = spark.range(2 * 2100).selectExpr(
        "id % 2 AS holder", "id DIV 2 AS item"
    )
    overlap_counts_df = (
        related.overlapping_pairs(memberships_df).groupBy("n_shared").count()
    )
    assert collect_by_key(overlap_counts_df) == {2: 2100 * 2099 // 2}
