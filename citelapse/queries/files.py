"""File format queries: parsing raw archive lines and writing results as CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators.graph import temporal_links
from citelapse.operators.growth import growth_as_of, growth_series
from citelapse.plans.workspace import materialize, scratch_path
from citelapse.plans.years import DEFAULT_YEARS
from citelapse.queries.inputs import load_graph, load_tables
from citelapse.queries.snapshots import TEMPORAL_LINKS_SQL
from citelapse.queries.sql_parts import ALL_YEARS, parse_edges_sql
from citelapse.sources import csv, text
from citelapse.sources.tables import Corpus


def drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-comment lines of the citation file."""
    return text.drop_comments(Corpus(spark, data_dir).lines("citation_lines"))


DROP_COMMENTS_SQL = (
    "SELECT raw_line AS value FROM citation_lines WHERE raw_line NOT LIKE '%#%'"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the undated citation file into typed columns."""
    return text.parse_edges(Corpus(spark, data_dir).lines("undated_lines"))


SPLIT_FIELDS_SQL = parse_edges_sql("undated_lines")


def with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dates with their parsed year."""
    return text.with_year(Corpus(spark, data_dir).table("paper_dates"))


WITH_YEAR_SQL = f"{ALL_YEARS} SELECT * FROM dates"


def write_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the growth series to a single sorted CSV file and read it back."""
    series = growth_series(*load_tables(spark, data_dir))
    output_path = scratch_path(spark, "growth")
    csv.write_csv_single(series, output_path)
    return csv.read_csv(spark, output_path, series.schema)


WRITE_CSV_SINGLE_SQL = f"{ALL_YEARS} SELECT * FROM growth"


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link table to CSV files in parallel and read it back."""
    links = temporal_links(load_graph(spark, data_dir))
    output_path = scratch_path(spark, "links")
    csv.write_csv(links, output_path)
    return csv.read_csv(spark, output_path, links.schema)


WRITE_CSV_SQL = TEMPORAL_LINKS_SQL

_TOTALS = f"""{ALL_YEARS},
totals AS (
    SELECT year, (SELECT count(node_id) FROM dates WHERE pub_year <= year) AS n_nodes,
        (SELECT count(*) FROM matches WHERE pub_year <= year) AS n_edges
    FROM years)"""


def write_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the growth totals partitioned by year and read them back with a ``folder`` column."""
    return _round_trip_totals(spark, data_dir, csv.write_by_year)


WRITE_BY_YEAR_SQL = f"{_TOTALS} SELECT year AS folder, * FROM totals"


def write_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the growth history up to each year and read it back with a ``folder`` column."""
    return _round_trip_totals(spark, data_dir, csv.write_history_by_year)


WRITE_HISTORY_BY_YEAR_SQL = f"""{_TOTALS}
SELECT years.year AS folder, totals.* FROM years JOIN totals ON totals.year <= years.year"""


def _round_trip_totals(
    spark: SparkSession, data_dir: str, write_fn: Callable
) -> DataFrame:
    totals = materialize(growth_as_of(*load_tables(spark, data_dir)))
    output_path = scratch_path(spark, "growth")
    write_fn(totals, output_path, DEFAULT_YEARS)
    folder_year = F.element_at(F.split("_metadata.file_path", "/"), -2).cast("int")
    year_paths = [csv.year_folder(output_path, year) for year in DEFAULT_YEARS]
    return csv.read_csv(spark, year_paths, totals.schema).select(
        folder_year.alias("folder"), "*"
    )
