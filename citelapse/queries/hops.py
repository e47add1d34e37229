"""Queries that count or list the pairs of papers within four hops. All results are exact."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators import hop_changes, pairs
from citelapse.operators import hop_plot as plots
from citelapse.queries.inputs import SNAPSHOT_YEAR, load_latest_snapshot, load_graph
from citelapse.queries.snapshots import direct_pairs
from citelapse.queries.sql_parts import ALL_YEARS, IN_1998, IN_2002, build_graph_ctes
from citelapse.sources.tables import Corpus


def hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly hop plot, counting citation rows for the first hop."""
    return plots.hop_plot(load_graph(spark, data_dir))


HOP_PLOT_SQL = f"{ALL_YEARS} SELECT * FROM row_plot"


def hop_plot_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly hop plot, counting distinct pairs."""
    return plots.hop_plot(load_graph(spark, data_dir), first_hop="pairs")


HOP_PLOT_DISTINCT_SQL = f"{ALL_YEARS} SELECT * FROM pair_plot"


def undated_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hop plot of all stored citations, even with heavily cited undated works."""
    return plots.undated_hop_plot(Corpus(spark, data_dir).edges)


def directed_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly hop plot of the directed citation graph."""
    return plots.directed_hop_plot(load_graph(spark, data_dir))


DIRECTED_HOP_PLOT_SQL = f"""{ALL_YEARS},
chains AS (
    SELECT year, src, dst, 1 AS hops FROM inside
    UNION
    SELECT c.year, c.src, inside.dst, hops + 1 FROM chains c
    JOIN inside ON inside.year = c.year AND inside.src = c.dst WHERE hops < 4)
SELECT year, count(*) FILTER (hops <= 1) AS g1, count(*) FILTER (hops <= 2) AS g2,
    count(*) FILTER (hops <= 3) AS g3, count(hops) AS g4
FROM years LEFT JOIN (
    SELECT year, src, dst, min(hops) AS hops FROM chains WHERE src <> dst GROUP BY ALL
) USING (year) GROUP BY ALL"""


def recent_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly hop plot for papers in a rolling five-year window."""
    return plots.recent_hop_plot(load_graph(spark, data_dir))


RECENT_HOP_PLOT_SQL = f"""{build_graph_ctes(member="first_year BETWEEN year - 4 AND year")}
SELECT * FROM pair_plot"""


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs at each distance and the pairs not yet reached, per year."""
    return plots.distance_histogram(load_graph(spark, data_dir))


DISTANCE_HISTOGRAM_SQL = f"""{ALL_YEARS}
SELECT year, unnest([1, 2, 3, 4]) AS hops, unnest([g1, g2 - g1, g3 - g2, g4 - g3]) AS n_pairs,
    n * (n - 1) // 2 - unnest([g1, g2, g3, g4]) AS n_remaining
FROM pair_plot JOIN sizes USING (year)"""


def effective_diameter_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each year's 90% effective diameter from the four-hop plot."""
    return plots.effective_diameter_by_year(load_graph(spark, data_dir))


EFFECTIVE_DIAMETER_BY_YEAR_SQL = f"""{ALL_YEARS}
SELECT year, g4 AS n_pairs, g4 / nullif(n * (n - 1) / 2, 0) AS pair_share,
    CASE WHEN g4 = 0 THEN NULL
        WHEN g1 >= t THEN t / g1
        WHEN g2 >= t THEN 1 + (t - g1) / (g2 - g1)
        WHEN g3 >= t THEN 2 + (t - g2) / (g3 - g2)
        ELSE 3 + (t - g3) / (g4 - g3) END AS effective_diameter
FROM (SELECT *, 0.9::DOUBLE * g4 AS t FROM pair_plot) JOIN sizes USING (year)"""


def paper_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers within one to four hops of each paper in the 2002 snapshot."""
    return plots.paper_reach(load_latest_snapshot(spark, data_dir))


PAPER_REACH_SQL = f"""{IN_2002}
SELECT node_id, count(*) FILTER (hops <= 1) AS r1, count(*) FILTER (hops <= 2) AS r2,
    count(*) FILTER (hops <= 3) AS r3, count(hops) AS r4
FROM members LEFT JOIN (SELECT unnest([a, b]) AS node_id, hops FROM distances) USING (node_id)
GROUP BY ALL"""


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs within four hops in the 1998 snapshot, with their distance."""
    return pairs.pair_distances(load_graph(spark, data_dir).as_of(SNAPSHOT_YEAR))


PAIR_DISTANCES_SQL = f"{IN_1998} SELECT a, b, hops FROM distances"


def pairs_at_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs exactly two hops apart in the 1998 snapshot."""
    return pairs.pairs_at_distance(load_graph(spark, data_dir).as_of(SNAPSHOT_YEAR), 2)


PAIRS_AT_2_SQL = f"{IN_1998} SELECT a, b FROM distances WHERE hops = 2"


def pairs_at_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs exactly three hops apart in the 1998 snapshot."""
    return pairs.pairs_at_distance(load_graph(spark, data_dir).as_of(SNAPSHOT_YEAR), 3)


PAIRS_AT_3_SQL = f"{IN_1998} SELECT a, b FROM distances WHERE hops = 3"


def pairs_at_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs exactly four hops apart in the 1998 snapshot."""
    return pairs.pairs_at_distance(load_graph(spark, data_dir).as_of(SNAPSHOT_YEAR), 4)


PAIRS_AT_4_SQL = f"{IN_1998} SELECT a, b FROM distances WHERE hops = 4"


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citation rows between papers in the 1998 snapshot."""
    return pairs.count_pairs(direct_pairs(spark, data_dir))


COUNT_PAIRS_SQL = f"{IN_1998} SELECT count(*) AS n FROM inside"


def count_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pairs of papers linked by a citation in the 1998 snapshot."""
    return pairs.count_pairs(direct_pairs(spark, data_dir), distinct=True)


COUNT_DISTINCT_PAIRS_SQL = f"{IN_1998} SELECT count(*) AS n FROM arcs WHERE a < b"


def pair_connection_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair within four hops in 2002, return the first year it was within 1 to 4 hops."""
    return pairs.pair_connection_years(load_latest_snapshot(spark, data_dir))


PAIR_CONNECTION_YEARS_SQL = f"""{IN_2002},
routes AS (
    SELECT node_id AS a, node_id AS b, 0 AS hops, first_year AS since FROM members
    UNION
    SELECT r.a, arcs.b, hops + 1, greatest(since, first_year) FROM routes r
    JOIN arcs ON arcs.a = r.b JOIN papers ON node_id = arcs.b WHERE hops < 4)
SELECT a, b, min(since) FILTER (hops <= 1) AS year_1, min(since) FILTER (hops <= 2) AS year_2,
    min(since) FILTER (hops <= 3) AS year_3, min(since) AS year_4
FROM routes WHERE a < b GROUP BY ALL"""


def distance_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of existing papers whose distance is reduced by each year's new papers."""
    return hop_changes.distance_changes_by_year(load_graph(spark, data_dir))


DISTANCE_CHANGES_BY_YEAR_SQL = f"""{ALL_YEARS}
SELECT d.year, coalesce(earlier.hops, 5) AS old_hops, d.hops AS new_hops, count(*) AS n_pairs
FROM distances d
JOIN members p ON p.node_id = d.a AND p.year = d.year - 1
JOIN members q ON q.node_id = d.b AND q.year = d.year - 1
LEFT JOIN distances earlier ON (earlier.a, earlier.b, earlier.year) = (d.a, d.b, d.year - 1)
WHERE d.hops < coalesce(earlier.hops, 5) GROUP BY ALL"""
