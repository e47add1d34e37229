"""Input loaders and parameters shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators.graph import CitationGraph
from citelapse.plans.years import DEFAULT_YEARS
from citelapse.sources.tables import Corpus

# Row-level snapshot queries use SNAPSHOT_YEAR; whole-graph analyses use LAST_YEAR.
SNAPSHOT_YEAR = 1998
LAST_YEAR = DEFAULT_YEARS[-1]


def load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the citation and date tables."""
    corpus = Corpus(spark, data_dir)
    return corpus.edges, corpus.dates


def load_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    """Build the graph from the citation and date tables."""
    return CitationGraph.of(*load_tables(spark, data_dir))


def load_latest_snapshot(spark: SparkSession, data_dir: str) -> CitationGraph:
    """Load the graph snapshot as of ``LAST_YEAR``."""
    return load_graph(spark, data_dir).as_of(LAST_YEAR)
