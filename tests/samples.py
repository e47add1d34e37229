"""Small test graphs. All data is synthetic, including the malformed lines."""

import random

from tests.brute_force import Model

# A path that closes into a cycle in 1996, so that some distances shrink. Paper 8 is isolated.
RING = Model(
    edges=[(2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 1), (7, 6)],
    dates=[
        (1, 1992),
        (2, 1992),
        (3, 1993),
        (4, 1993),
        (5, 1994),
        (6, 1994),
        (7, 1996),
        (8, 1996),
    ],
)

EMPTY = Model([], [])

# Deliberately corrupted lines.
DIRTY_CITATIONS = [
    "# from\tto",
    "2\t1",
    "1\t2",
    "2\t1",
    "3\t3",
    "3\t99",
    "4\t99",
    "98\t1",
    "3\t5",
    "4\t5",
    "5\t2",
    "4\t1 # note",
    "",
    "x\t1",
    "4",
]
DIRTY_DATES = [
    "# id\tdate",
    "6\t1991-12-31",
    "1\t1992-01-10",
    "2\t1992-03-05",
    "3\t1993-02-01",
    "4\t1993-13-45",
    "5\t1994-04-04",
    "2\t1994-06-01",
    "7\tunknown",
    "y\t1993-01-01",
]

# Snapshot years for ``messy``: one empty, one without edges, and five of increasing size.
MESSY_YEARS = [5, 8, 1992, 1993, 1994, 1995, 1996]
EXTREME_IDS = [-(2**63), -1, 0, 2**63 - 1]


def messy(seed: int, n_papers: int = 50, n_citations: int = 75) -> Model:
    """Build a random graph with nulls, duplicates, self-loops, undated ids and extreme values."""
    rng = random.Random(seed)
    ids = EXTREME_IDS + rng.sample(range(100, 10**11), n_papers - len(EXTREME_IDS))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_citations)]
    edges += edges[:5] + [(dst, src) for src, dst in edges[3:9]]
    edges += [
        (None, ids[5]),
        (ids[6], None),
        (None, None),
        (ids[7], ids[7]),
        (77, 77),
        (78, None),
    ]
    dates = [(node, rng.randint(1991, 1996)) for node in ids[:-5] + ids[:8]]
    dates += [(None, 1993), (ids[-1], None), (ids[-2], 2**31 - 1), (ids[9], 7)]
    dates += [(99, 1994), dates[0]]
    return Model(edges, dates)


def make_hub_graph(seed: int, n_papers: int = 7000) -> Model:
    """Build a sparse random graph in which papers 0 and 1 each have about a third of all edges."""
    rng = random.Random(seed)
    ids = range(n_papers)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_papers // 2)]
    edges += [(node, 0) for node in rng.sample(ids, 2600)]
    edges += [(1, node) for node in rng.sample(ids, 2300)]
    dates = [
        (0, 1992),
        (1, 1994),
        *((node, rng.randint(1991, 1995)) for node in ids[2:]),
    ]
    return Model(edges, dates)


def make_chain_graph(length: int, year: int = 1992, closed: bool = False) -> Model:
    """Build a path graph, or a cycle if ``closed``, with randomly ordered ids."""
    ids = random.Random(length).sample(range(10**6), length)
    edges = list(zip(ids, ids[1:] + ids[:closed]))
    return Model(edges, [(node, year) for node in ids])


def make_dated_graph(edges: list[tuple], year: int = 1995) -> Model:
    return Model(
        edges,
        [(node, year) for node in {endpoint for edge in edges for endpoint in edge}],
    )


def make_multi_hub_graph(n_hubs: int, degree: int, seed: int = 0) -> Model:
    """Build a sparse random graph with hubs that each cite and are cited by ``degree`` papers."""
    rng = random.Random(seed)
    ids = range(n_hubs, 2 * n_hubs * degree)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(len(ids) // 4)]
    for hub in range(n_hubs):
        edges += [(node, hub) for node in rng.sample(ids, degree)]
        edges += [(hub, node) for node in rng.sample(ids, degree)]
    dates = [(hub, 1991 + hub % 2) for hub in range(n_hubs)]
    return Model(edges, dates + [(node, rng.randint(1991, 1992)) for node in ids])
