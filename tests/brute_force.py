"""Brute-force reference implementations of the graph metrics in plain Python."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators.graph import CitationGraph
from citelapse.sources.tables import Corpus
from tests.frames import create_df, collect_rows


def search(adjacency: dict, source: int) -> tuple[dict, Counter]:
    """Return BFS distances and shortest-path counts from ``source`` to each reachable node."""
    hops = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
            if hops[neighbour] == hops[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return hops, path_counts


def distances(adjacency: dict) -> dict[int, dict]:
    return {node: search(adjacency, node)[0] for node in adjacency}


def count_pairs_within(adjacency: dict, max_hops: int) -> list[int]:
    """Count ordered pairs of distinct nodes within 1, 2, ... hops, using integers as bitsets."""
    reachable = {node: 1 << position for position, node in enumerate(adjacency)}
    counts = []
    for _ in range(max_hops):
        previous = dict(reachable)
        for node, neighbours in adjacency.items():
            for neighbour in neighbours:
                reachable[node] |= previous[neighbour]
        counts.append(sum(bitset.bit_count() - 1 for bitset in reachable.values()))
    return counts


def effective_diameter(histogram: Counter) -> float:
    target, cumulative = 0.9 * histogram.total(), 0
    for hops in sorted(histogram):
        if cumulative + histogram[hops] >= target:
            return hops - 1 + (target - cumulative) / histogram[hops]
        cumulative += histogram[hops]


def betweenness(adjacency: dict) -> dict[int, float]:
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops, paths = search(adjacency, source)
        dependency = defaultdict(float)
        for node in reversed(hops):
            for neighbour in adjacency[node]:
                if hops[neighbour] == hops[node] + 1:
                    dependency[node] += (
                        paths[node] / paths[neighbour] * (1 + dependency[neighbour])
                    )
            scores[node] += dependency[node] * (node != source)
    return {
        node: score / (len(scores) * (len(scores) - 1))
        for node, score in scores.items()
    }


@dataclass
class Model:
    """Reference graph of citations ``(src, dst)`` and dates ``(node_id, year)``. Allows nulls."""

    edges: list[tuple]
    dates: list[tuple]

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> "Model":
        corpus = Corpus(spark, data_dir)
        return cls(
            collect_rows(corpus.edges), collect_rows(corpus.dates.drop("pub_date"))
        )

    def edge_frame(self, spark: SparkSession) -> DataFrame:
        return create_df(spark, self.edges, "src bigint, dst bigint")

    def date_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(node, f"{year}-06-01", year) for node, year in self.dates]
        return create_df(spark, rows, "node_id bigint, pub_date string, pub_year int")

    def graph(self, spark: SparkSession) -> CitationGraph:
        return CitationGraph.of(self.edge_frame(spark), self.date_frame(spark))

    @cached_property
    def first_year(self) -> dict[int, int]:
        return dict(
            sorted((row for row in self.dates if None not in row), reverse=True)
        )

    @cached_property
    def citations(self) -> set[tuple]:
        return {
            (src, dst)
            for src, dst in self.edges
            if None not in (src, dst) and src != dst
        }

    @cached_property
    def ids(self) -> set[int]:
        return {node for edge in self.edges for node in edge} - {None}

    def all_dated(self) -> "Model":
        """Return a model with the same citations and every node dated to year 0."""
        return Model(self.edges, [(node, 0) for node in self.ids])

    def papers(self, year: float = math.inf) -> set[int]:
        return {node for node, pub_year in self.first_year.items() if pub_year <= year}

    def cited(self, year: float = math.inf) -> dict[int, set]:
        adjacency = {node: set() for node in self.papers(year)}
        for src, dst in self.citations:
            if src in adjacency and dst in adjacency:
                adjacency[src].add(dst)
        return adjacency

    def neighbours(self, year: float = math.inf) -> dict[int, set]:
        adjacency = self.cited(year)
        for src, targets in self.cited(year).items():
            for dst in targets:
                adjacency[dst].add(src)
        return adjacency

    def components(self, year: float = math.inf) -> set[frozenset]:
        return {
            frozenset(reachable)
            for reachable in distances(self.neighbours(year)).values()
        }

    def hop_plot(
        self, years, max_hops: int = 4, first_hop: str = "edges"
    ) -> dict[int, tuple]:
        plot = {}
        for year in years:
            papers = self.papers(year)
            counts = [
                count // 2
                for count in count_pairs_within(self.neighbours(year), max_hops)
            ]
            n_edge_rows = sum(
                src != dst and {src, dst} <= papers for src, dst in self.edges
            )
            n_duplicates = n_edge_rows - counts[0] if first_hop == "edges" else 0
            plot[year] = tuple(count + n_duplicates for count in counts)
        return plot

    def growth(self) -> dict[int, tuple]:
        out_degrees = Counter(src for src, _ in self.edges)
        pub_years = [row for row in self.dates if None not in row]
        return {
            year: (
                sum(pub_year <= year for _, pub_year in pub_years),
                sum(
                    out_degrees[node]
                    for node, pub_year in pub_years
                    if pub_year <= year
                )
                or None,
            )
            for year in {year for _, year in self.dates} - {None}
        }
