"""The cleaned citation graph used as input to most analyses.

A paper exists from its *first year*, the earliest year among its date rows. The *snapshot* of a
year contains the papers that exist by then. Two distinct papers share one undirected *link* if
either cites the other. The graph is append-only, so one ``since_year`` per link describes every
snapshot.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize

_LINK_YEARS = (
    "min(if(src < dst, src_year, dst_year)) AS a_year",
    "min(if(src < dst, dst_year, src_year)) AS b_year",
    "min(greatest(src_year, dst_year)) AS since_year",
)


def first_years(dates: DataFrame) -> DataFrame:
    """Return ``(node_id, first_year)`` for every id with a valid publication year."""
    return (
        dates.filter(F.col("node_id").isNotNull() & F.col("pub_year").isNotNull())
        .groupBy("node_id")
        .agg(F.min("pub_year").alias("first_year"))
    )


def distinct_citations(edges: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst)`` pairs, dropping self-citations and null ids."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Aggregate citations into ``(a, b, n_rows, a_cites_b, b_cites_a)`` per pair ``a < b``.

    If the input has ``src_year`` and ``dst_year``, also returns ``a_year, b_year, since_year``.
    """
    src, dst = F.col("src"), F.col("dst")
    year_exprs = _LINK_YEARS if {"src_year", "dst_year"} <= set(edges.columns) else ()
    return (
        edges.filter(src != dst)
        .groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(src < dst).alias("a_cites_b"),
            F.bool_or(src > dst).alias("b_cites_a"),
            *map(F.expr, year_exprs),
        )
    )


@dataclass(frozen=True)
class CitationGraph:
    """Raw citations ``(src, dst)`` and dated papers ``(node_id, first_year)``."""

    edges: DataFrame
    papers: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, dates: DataFrame) -> "CitationGraph":
        """Build the graph for all years. Evaluation is lazy."""
        return cls(edges.select("src", "dst"), first_years(dates))

    def as_of(self, year: int) -> "CitationGraph":
        """Return the snapshot for ``year``, treating later papers as undated."""
        return CitationGraph(
            self.edges, self.papers.filter(F.col("first_year") <= year)
        )

    def with_stored_links(self) -> "CitationGraph":
        """Return the same graph with ``links`` materialized for reuse across snapshots."""
        return _StoredLinksGraph(self.edges, self.papers, materialize(self.links))

    def with_years(self, df: DataFrame, *ends: str, how: str = "inner") -> DataFrame:
        """Add ``<column>_year`` for each id column in ``ends``.

        Rows with undated ids are dropped unless ``how="left"``.
        """
        for id_col in ends:
            years = self.papers.select("node_id", "first_year").toDF(
                id_col, f"{id_col}_year"
            )
            df = lookup(df, years, id_col, how)
        return df

    @property
    def links(self) -> DataFrame:
        """The ``undirected_links`` between dated papers, with the ``since_year`` of each."""
        # Join on src first: the citing paper is usually newer, so this filters out rows outside
        # the snapshot early.
        return undirected_links(
            self.with_years(self.edges.select("src", "dst"), "src", "dst")
        )

    @property
    def citations(self) -> DataFrame:
        """``(src, dst, src_year, dst_year, since_year)``: distinct citations among dated papers."""
        dated_citations = self.with_years(distinct_citations(self.edges), "src", "dst")
        return dated_citations.withColumn(
            "since_year", F.greatest("src_year", "dst_year")
        )

    @property
    def arrivals(self) -> DataFrame:
        """``(node_id, since_year, n_papers)``: a +1 delta for each paper in its first year."""
        return self.papers.select(
            "node_id",
            F.col("first_year").alias("since_year"),
            F.lit(1).alias("n_papers"),
        )


@dataclass(frozen=True)
class _StoredLinksGraph(CitationGraph):
    stored_links: DataFrame

    def as_of(self, year: int) -> CitationGraph:
        links = self.stored_links.filter(F.col("since_year") <= year)
        return _StoredLinksGraph(self.edges, super().as_of(year).papers, links)

    @property
    def links(self) -> DataFrame:
        return self.stored_links


def temporal_links(graph: CitationGraph) -> DataFrame:
    """Return ``(a, b, since_year, n_rows, mutual)``, which can be filtered to any snapshot."""
    is_mutual = F.col("a_cites_b") & F.col("b_cites_a")
    return graph.links.select(
        "a", "b", "since_year", "n_rows", is_mutual.alias("mutual")
    )
