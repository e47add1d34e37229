"""Queries for the papers on the watchlist."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators import watchlist
from citelapse.queries.inputs import LAST_YEAR, load_latest_snapshot, load_graph
from citelapse.queries.sql_parts import ALL_YEARS, IN_2002
from citelapse.sources.tables import Corpus


def watchlist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2002 distance and first connected year for each pair of watched papers."""
    graph = load_graph(spark, data_dir)
    return watchlist.watchlist_pairs(graph, _load_watchlist(spark, data_dir), LAST_YEAR)


def watchlist_hop_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hop plot of each watched paper as of 2002."""
    graph = load_graph(spark, data_dir)
    return watchlist.watchlist_hop_plots(
        graph, _load_watchlist(spark, data_dir), LAST_YEAR
    )


def nearest_watched_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest watched paper for each paper in the 2002 snapshot."""
    graph = load_latest_snapshot(spark, data_dir)
    return watchlist.nearest_watched_paper(graph, _load_watchlist(spark, data_dir))


def watchlist_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-hop neighbourhood of each watched paper as of 2002."""
    graph = load_latest_snapshot(spark, data_dir)
    return watchlist.watchlist_neighbourhoods(graph, _load_watchlist(spark, data_dir))


WATCHLIST_NEIGHBOURHOODS_SQL = f"""{IN_2002},
routes AS (
    SELECT node_id AS watched_id, node_id, 0 AS hops
    FROM members SEMI JOIN watchlist USING (node_id)
    UNION ALL
    SELECT watched_id, b, hops + 1 FROM routes JOIN arcs ON a = node_id WHERE hops < 4)
SELECT * FROM (SELECT *, count(*) AS n_paths FROM routes GROUP BY ALL)
QUALIFY hops = min(hops) OVER (PARTITION BY watched_id, node_id)"""


def watchlist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers that cite each watched work directly or transitively, as of each year."""
    graph = load_graph(spark, data_dir)
    return watchlist.watchlist_influence(graph, _load_watchlist(spark, data_dir))


WATCHLIST_INFLUENCE_SQL = f"""{ALL_YEARS},
built_on AS (
    SELECT node_id AS watched_id, unnest(range(1992, 2003))::INTEGER AS year, node_id AS node
    FROM watchlist WHERE node_id IS NOT NULL
    UNION
    SELECT watched_id, r.year, src FROM built_on r
    JOIN citations ON dst = node JOIN members m ON m.node_id = src AND m.year = r.year)
SELECT watched_id, year, count(src) AS n_direct, count(*) - 1 AS n_total
FROM built_on LEFT JOIN citations ON src = node AND dst = watched_id GROUP BY ALL"""


def _load_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).table("watchlist")
