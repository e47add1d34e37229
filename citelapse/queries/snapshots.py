"""Queries for yearly snapshots of the stored tables and for the links between papers."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.jobs import loading
from citelapse.operators import snapshots
from citelapse.plans.workspace import scratch_path
from citelapse.queries.inputs import SNAPSHOT_YEAR, load_graph, load_tables
from citelapse.queries.sql_parts import ALL_YEARS, IN_1998
from citelapse.sources.tables import Corpus


def dated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every citation with the publication date of its citing paper."""
    return snapshots.dated_edges(*load_tables(spark, data_dir))


DATED_EDGES_SQL = f"""{ALL_YEARS}
SELECT src, dst, pub_date, pub_year FROM edges LEFT JOIN dates ON node_id = src"""


def nodes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the papers published in or before 1998."""
    return snapshots.nodes_as_of(Corpus(spark, data_dir).dates, SNAPSHOT_YEAR)


NODES_AS_OF_SQL = f"{IN_1998} SELECT DISTINCT node_id FROM dates WHERE pub_year <= 1998"


def edges_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation rows whose citing paper is in the 1998 snapshot."""
    return snapshots.edges_as_of(
        Corpus(spark, data_dir).edges, nodes_as_of(spark, data_dir)
    )


EDGES_AS_OF_SQL = (
    f"{IN_1998} SELECT * FROM edges WHERE src IN (SELECT node_id FROM members)"
)


def edges_by_source_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation rows included in the cumulative edge count for 1998."""
    return snapshots.edges_by_source_year(*load_tables(spark, data_dir), SNAPSHOT_YEAR)


EDGES_BY_SOURCE_YEAR_SQL = (
    f"{IN_1998} SELECT src, dst FROM matches WHERE pub_year <= 1998"
)


def undirected_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list of the 1998 snapshot, including isolated papers."""
    edges = Corpus(spark, data_dir).edges
    return snapshots.undirected_adjacency(edges, nodes_as_of(spark, data_dir))


UNDIRECTED_ADJACENCY_SQL = f"""{IN_1998},
neighbours AS (
    SELECT src AS a, dst AS b FROM edges JOIN members ON node_id = src
    UNION ALL SELECT dst, src FROM inside)
SELECT a, b FROM (SELECT DISTINCT node_id AS a FROM dates WHERE pub_year <= 1998)
LEFT JOIN neighbours USING (a)"""


def direct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hop pairs within the 1998 snapshot, one row per citation."""
    adjacency = undirected_adjacency(spark, data_dir)
    return snapshots.direct_pairs(adjacency, nodes_as_of(spark, data_dir))


DIRECT_PAIRS_SQL = (
    f"{IN_1998} SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM inside"
)


def endpoint_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct node ids in the citations, without using the dates table."""
    return snapshots.endpoint_nodes(Corpus(spark, data_dir).edges)


ENDPOINT_NODES_SQL = "SELECT DISTINCT unnest([src, dst]) AS node_id FROM citation_edges"

CITING_AND_CITED_PER_YEAR = """
SELECT pub_year, count(DISTINCT src) AS n_citing, count(DISTINCT dst) AS n_cited
FROM edges JOIN dates ON node_id = src
WHERE pub_year <= :year
GROUP BY pub_year"""


def graph_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query that counts citing papers and cited works per year up to 1998."""
    edges, dates = load_tables(spark, data_dir)
    return snapshots.graph_sql(
        edges, dates, CITING_AND_CITED_PER_YEAR, {"year": SNAPSHOT_YEAR}
    )


GRAPH_SQL_SQL = ALL_YEARS + CITING_AND_CITED_PER_YEAR.replace(":year", "1998")


def temporal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of undirected links, with the year each first appears."""
    return loading.write_links(
        load_graph(spark, data_dir), scratch_path(spark, "links")
    )


TEMPORAL_LINKS_SQL = f"""{ALL_YEARS}
SELECT least(src, dst) AS a, greatest(src, dst) AS b,
    greatest(s.first_year, d.first_year) AS since_year, count(*) AS n_rows,
    count(DISTINCT src) = 2 AS mutual
FROM edges JOIN papers s ON s.node_id = src JOIN papers d ON d.node_id = dst
WHERE src <> dst GROUP BY ALL"""


def export_yearly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each snapshot as a deduplicated edge list in text format and read it back."""
    output = scratch_path(spark, "snapshots")
    return loading.export_yearly_snapshots(load_graph(spark, data_dir), output)


EXPORT_YEARLY_SNAPSHOTS_SQL = f"{ALL_YEARS} SELECT * FROM arcs WHERE a < b"
