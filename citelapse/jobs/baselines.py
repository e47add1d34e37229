"""Randomized baseline graphs for comparison with the real graph's hop plot and diameter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators.graph import CitationGraph
from citelapse.operators.rewiring import shuffled_citations
from citelapse.sources.folders import require_absent, create_writer
from citelapse.sources.text import read_dates, read_edges


def write_shuffled_citations(
    graph: CitationGraph, output: str, seed: int = 1, overwrite: bool = False
) -> DataFrame:
    """Write the ``shuffled_citations`` of a graph as a citation file, and read it back."""
    spark = graph.edges.sparkSession
    require_absent(spark, output, unless=overwrite)
    lines = shuffled_citations(graph, seed).select(F.concat_ws("\t", "src", "dst"))
    create_writer(lines, overwrite).text(output)
    return read_edges(spark, output)


def run_shuffle(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    seed: int = 1,
    overwrite: bool = False,
) -> DataFrame:
    """Write a randomized citation file that preserves the input's growth and citation counts."""
    graph = CitationGraph.of(read_edges(spark, citations), read_dates(spark, dates))
    return write_shuffled_citations(graph, output, seed, overwrite)
