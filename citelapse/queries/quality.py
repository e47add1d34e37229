"""Data quality queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from citelapse.jobs.loading import audit_citations
from citelapse.operators import quality
from citelapse.plans.workspace import scratch_path
from citelapse.queries.inputs import load_graph, load_tables
from citelapse.queries.sql_parts import ALL_YEARS


def citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citation rows by type of data quality issue."""
    return audit_citations(
        load_graph(spark, data_dir), scratch_path(spark, "flawed-citations")
    )


CITATION_AUDIT_SQL = f"""{ALL_YEARS},
judged AS (
    SELECT row_number() OVER (PARTITION BY src, dst) AS copy,
        CASE WHEN src IS NULL OR dst IS NULL THEN 'null_id'
            WHEN src = dst THEN 'self'
            WHEN s.node_id IS NULL THEN 'undated_source'
            WHEN d.node_id IS NULL THEN 'undated_target'
            WHEN d.first_year > s.first_year THEN 'cites_later' ELSE 'ok' END AS verdict
    FROM edges LEFT JOIN papers s ON s.node_id = src LEFT JOIN papers d ON d.node_id = dst)
SELECT verdict, count(copy) AS n_rows, count(*) FILTER (copy > 1) AS n_repeats
FROM (SELECT unnest({quality.VERDICTS}) AS verdict) LEFT JOIN judged USING (verdict) GROUP BY ALL"""


def conflicting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report papers with multiple date rows and how much they inflate the growth series."""
    return quality.conflicting_dates(*load_tables(spark, data_dir))


CONFLICTING_DATES_SQL = f"""{ALL_YEARS}
SELECT *, (n_dates - 1) * (SELECT count(*) FROM edges WHERE src = node_id) AS surplus_edges FROM (
    SELECT node_id, count(pub_year) AS n_dates, min(pub_year) AS first_year,
        max(pub_year) AS last_year
    FROM dates WHERE node_id IS NOT NULL GROUP BY ALL HAVING n_dates > 1)"""


def undated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the citation table that have no valid date."""
    return quality.undated_ids(*load_tables(spark, data_dir))


UNDATED_IDS_SQL = f"""{ALL_YEARS}
SELECT id AS node_id, (SELECT count(*) FROM edges WHERE src = id) AS rows_as_src,
    (SELECT count(*) FROM edges WHERE dst = id) AS rows_as_dst,
    EXISTS (SELECT * FROM dates WHERE dates.node_id = id) AS has_date_row
FROM (SELECT unnest([src, dst]) AS id FROM edges EXCEPT SELECT node_id FROM papers)
WHERE id IS NOT NULL"""


def edge_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the citation counts reported by the growth series and the two hop plots."""
    return quality.edge_count_reconciliation(*load_tables(spark, data_dir))


EDGE_COUNT_RECONCILIATION_SQL = f"""{ALL_YEARS}
SELECT year, (SELECT count(*) FROM matches WHERE pub_year <= y.year) AS growth_edges,
    (SELECT count(*) FROM edges JOIN members ON node_id = src WHERE year = y.year) AS source_rows,
    (SELECT count(*) FROM inside WHERE year = y.year) AS inside_rows,
    (SELECT count(*) FROM arcs WHERE year = y.year AND a < b) AS n_links
FROM years y"""
