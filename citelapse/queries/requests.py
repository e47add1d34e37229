"""Distance, path and walk queries for requested pairs of papers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators import pairs, requests, walks
from citelapse.queries.inputs import load_graph
from citelapse.queries.sql_parts import ALL_YEARS
from citelapse.sources.tables import Corpus

_ROUTES = f"""{ALL_YEARS},
steps AS (
    SELECT tail, head, first_year
    FROM (SELECT src AS tail, dst AS head FROM citations UNION SELECT dst, src FROM citations)
    JOIN papers ON node_id = head),
routes AS (
    SELECT request_id, node_b, as_of_year, node_a AS node, node_a::VARCHAR AS path, 0 AS hops
    FROM pair_requests JOIN papers ON node_id = node_a AND first_year <= as_of_year
    UNION ALL
    SELECT request_id, node_b, as_of_year, head, path || '>' || head, hops + 1
    FROM routes JOIN steps ON tail = node AND first_year <= as_of_year WHERE hops < 4),
shortest AS (
    SELECT request_id, path, hops FROM routes WHERE node = node_b
    QUALIFY hops = min(hops) OVER (PARTITION BY request_id))"""


def requested_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop distance between each request's papers as of the requested year."""
    requests_df = Corpus(spark, data_dir).table("pair_requests")
    return requests.requested_pair_distances(load_graph(spark, data_dir), requests_df)


REQUESTED_PAIR_DISTANCES_SQL = f"""{_ROUTES}
SELECT request_id,
    CASE WHEN node_a IS NULL OR node_b IS NULL OR as_of_year IS NULL THEN 'invalid'
        WHEN (p.first_year <= as_of_year AND q.first_year <= as_of_year) IS NOT TRUE THEN 'absent'
        WHEN hops IS NULL THEN 'unreached' ELSE 'reached' END AS status,
    hops
FROM pair_requests
LEFT JOIN (SELECT DISTINCT request_id, hops FROM shortest) USING (request_id)
LEFT JOIN papers p ON p.node_id = node_a
LEFT JOIN papers q ON q.node_id = node_b"""


def requested_pair_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shortest paths of up to four hops for each request."""
    requests_df = Corpus(spark, data_dir).table("pair_requests")
    return requests.requested_pair_paths(load_graph(spark, data_dir), requests_df)


REQUESTED_PAIR_PATHS_SQL = f"{_ROUTES} SELECT * FROM shortest WHERE hops > 0"

_SEARCH_CTES = f"""{ALL_YEARS},
asked AS (
    SELECT request_id, least(node_a, node_b) AS a, greatest(node_a, node_b) AS b, as_of_year AS year
    FROM pair_requests WHERE node_a <> node_b),
questions AS (SELECT DISTINCT a, b, year FROM asked),
moves AS (
    SELECT src AS tail, dst AS head, first_year AS since FROM edges JOIN papers ON node_id = src
    UNION ALL
    SELECT dst, src, greatest(s.first_year, d.first_year)
    FROM edges JOIN papers s ON s.node_id = src JOIN papers d ON d.node_id = dst WHERE src <> dst),
first_hops AS (
    SELECT a, b, year, concat(a, '>', head) AS path, (head IS NOT DISTINCT FROM b)::INTEGER AS hit,
        count(*) AS n_walks
    FROM questions LEFT JOIN moves ON tail = a AND since <= year GROUP BY ALL)"""


def remaining_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pairs that have no direct link as of the requested year."""
    search_keys = _load_search_keys(spark, data_dir)
    linked = search_keys.join(load_graph(spark, data_dir).links, ["a", "b"])
    return pairs.remaining_pairs(
        search_keys, linked.filter("since_year <= year"), within=["year"]
    )


REMAINING_PAIRS_SQL = f"""{_SEARCH_CTES}
SELECT * FROM questions WHERE NOT EXISTS (
    SELECT 1 FROM moves JOIN papers ON node_id = head
    WHERE tail = a AND head = b AND greatest(since, first_year) <= year)"""


def extend_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hop walks for each requested pair, including target hits and dead ends."""
    return _format_paths(_first_hop_walks(spark, data_dir))


EXTEND_WALKS_SQL = f"{_SEARCH_CTES} SELECT * FROM first_hops"


def unresolved_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the walks of searches that have not reached their target after one hop."""
    return _format_paths(walks.unresolved_walks(_first_hop_walks(spark, data_dir)))


UNRESOLVED_WALKS_SQL = (
    f"{EXTEND_WALKS_SQL} QUALIFY max(hit) OVER (PARTITION BY a, b, year) = 0"
)


def walk_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count walks, target hits and dead ends per request after each search iteration."""
    requests_df = Corpus(spark, data_dir).table("pair_requests")
    return walks.walk_search(load_graph(spark, data_dir), requests_df)


WALK_SEARCH_JOB_SQL = f"""{_SEARCH_CTES},
going AS (
    SELECT request_id, b, year, a AS node, 0 AS hops FROM asked
    JOIN papers p ON p.node_id = a AND p.first_year <= year
    JOIN papers q ON q.node_id = b AND q.first_year <= year
    UNION ALL
    SELECT request_id, b, year, head, hops + 1
    FROM going LEFT JOIN moves ON tail = node AND since <= year WHERE hops < 4),
rounds AS (
    SELECT request_id, hops, count(*) AS n_walks, count(*) FILTER (node = b) AS n_arrived,
        count(*) FILTER (node IS NULL) AS n_dead
    FROM going WHERE hops > 0 GROUP BY request_id, hops
    QUALIFY sum(n_arrived) OVER (PARTITION BY request_id ORDER BY hops) = n_arrived)
SELECT * FROM rounds
UNION ALL SELECT request_id, 0, 0, 0, 0 FROM pair_requests ANTI JOIN rounds USING (request_id)"""


def _load_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = walks.normalize_requests(
        Corpus(spark, data_dir).table("pair_requests")
    )
    return requests_df.dropna(subset="a").select(walks.SEARCH_KEY).distinct()


def _first_hop_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = walks.Moves.of(load_graph(spark, data_dir))
    return walks.extend_walks(
        walks.start_walks(_load_search_keys(spark, data_dir)), moves
    )


def _format_paths(df: DataFrame) -> DataFrame:
    """Format ``path`` as a string such as ``1>2``, or ``1>`` for a dead end."""
    return df.withColumn(
        "path", F.array_join(F.col("path").cast("array<string>"), ">", "")
    )
