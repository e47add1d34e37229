"""Graph growth queries. See ``operators.growth`` for how rows are counted."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators import growth
from citelapse.plans.years import order_by_year
from citelapse.queries.inputs import load_tables
from citelapse.queries.sql_parts import ALL_YEARS
from citelapse.sources.tables import Corpus


def nodes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date rows per year, sorted by year with the null (unparseable) year first."""
    return order_by_year(growth.nodes_per_year(Corpus(spark, data_dir).dates))


NODES_PER_YEAR_SQL = f"""{ALL_YEARS}
SELECT pub_year AS year, count(node_id) AS new_nodes FROM dates GROUP BY ALL"""


def edges_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations made per year, grouping those from undated papers under a null year."""
    return growth.edges_per_year(*load_tables(spark, data_dir))


EDGES_PER_YEAR_SQL = f"""{ALL_YEARS}
SELECT pub_year AS year, count(*) AS new_edges
FROM edges LEFT JOIN dates ON node_id = src WHERE src IS NOT NULL GROUP BY ALL"""


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new papers and new citations per year, sorted by year ascending."""
    return order_by_year(growth.yearly_counts(*load_tables(spark, data_dir)))


YEARLY_COUNTS_SQL = f"""{ALL_YEARS}
SELECT year, new_nodes, new_edges
FROM (SELECT pub_year AS year, count(node_id) AS new_nodes FROM dates GROUP BY ALL)
LEFT JOIN (SELECT pub_year AS year, count(*) AS new_edges FROM matches GROUP BY ALL) USING (year)"""


def growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative paper and citation counts per year."""
    return growth.growth_series(*load_tables(spark, data_dir))


GROWTH_SERIES_SQL = f"{ALL_YEARS} SELECT * FROM growth"


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative paper and citation counts per month."""
    return growth.monthly_growth(*load_tables(spark, data_dir))


MONTHLY_GROWTH_SQL = f"""{ALL_YEARS},
parts AS (
    SELECT node_id, string_split(trim(pub_date, ' '), '-') AS part FROM dates
    WHERE node_id IS NOT NULL),
dated AS (
    SELECT node_id, TRY_CAST(part[1] AS INTEGER) * 100 + TRY_CAST(part[2] AS INTEGER) AS period
    FROM parts
    WHERE part[1] SIMILAR TO '[0-9]{{4}}' AND part[2] SIMILAR TO '[0-9]{{1,2}}'
        AND TRY_CAST(part[2] AS INTEGER) BETWEEN 1 AND 12)
SELECT year, month,
    (SELECT count(*) FROM dated WHERE period <= year * 100 + month) AS n_nodes,
    (SELECT count(*) FROM dated JOIN edges ON src = node_id
        WHERE period <= year * 100 + month) AS n_edges
FROM (SELECT year, unnest(range(1, 13))::INTEGER AS month FROM years)"""


def densification_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to cumulative citation counts against cumulative paper counts."""
    return growth.densification_exponent(*load_tables(spark, data_dir))


DENSIFICATION_EXPONENT_SQL = f"""{ALL_YEARS}
SELECT count(*) AS n_points, regr_slope(y, x) AS exponent, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r_squared
FROM (
    SELECT ln(n_nodes) AS x, ln(n_edges) AS y FROM growth JOIN years USING (year)
    WHERE n_nodes > 0 AND n_edges > 0)"""
