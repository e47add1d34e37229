"""Shared DuckDB fragments for building the queries' reference SQL.

They compute each snapshot directly from the definitions, independently of the Spark algorithms.
"""


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    """Build a SQL expression that parses ``expr`` as an integer, or returns null if invalid."""
    pattern = r"^[ \t\n\v\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\v\f\r]*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS {data_type})"


PUB_YEAR = parse_integer_sql("split_part(pub_date, '-', 1)", "INTEGER")
FIELD_1, FIELD_2 = (
    f"string_split(raw_line, chr(9))[{position}]" for position in (1, 2)
)

STORED_EDGES = "SELECT src, dst FROM citation_edges"
STORED_DATES = "SELECT node_id, pub_date FROM paper_dates"
PARSED_DATES = f"""
    SELECT {parse_integer_sql(FIELD_1)} AS node_id, {FIELD_2} AS pub_date
    FROM date_lines WHERE NOT contains(raw_line, '#')"""


def parse_edges_sql(table: str = "citation_lines") -> str:
    """Build a query that parses a table of raw citation lines."""
    return f"""
    SELECT {parse_integer_sql(FIELD_1)} AS src, {parse_integer_sql(FIELD_2)} AS dst
    FROM {table} WHERE NOT contains(raw_line, '#')"""


def build_graph_ctes(
    edges_sql: str = STORED_EDGES,
    dates_sql: str = STORED_DATES,
    first: int = 1992,
    last: int = 2002,
    member: str = "first_year <= year",
) -> str:
    """Build the CTEs that define the graph and its distances up to 4 hops for a range of years."""
    return f"""
WITH RECURSIVE
edges AS ({edges_sql}),
dates AS (SELECT *, {PUB_YEAR} AS pub_year FROM ({dates_sql})),
years AS (SELECT range::INTEGER AS year FROM range({first}, {last + 1})),
papers AS (
    SELECT node_id, min(pub_year) AS first_year FROM dates
    WHERE node_id IS NOT NULL AND pub_year IS NOT NULL GROUP BY node_id),
members AS (SELECT year, node_id, first_year FROM years JOIN papers ON {member}),
citations AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
inside AS (
    SELECT s.year, src, dst FROM edges
    JOIN members s ON s.node_id = src
    JOIN members d ON d.node_id = dst AND d.year = s.year
    WHERE src <> dst),
arcs AS (SELECT year, src AS a, dst AS b FROM inside UNION SELECT year, dst, src FROM inside),
walks AS (
    SELECT year, a, b, 1 AS hops FROM arcs
    UNION
    SELECT w.year, w.a, arcs.b, hops + 1 FROM walks w
    JOIN arcs ON arcs.year = w.year AND arcs.a = w.b WHERE hops < 4),
distances AS (SELECT year, a, b, min(hops) AS hops FROM walks WHERE a < b GROUP BY ALL),
sizes AS (SELECT year, count(node_id) AS n FROM years LEFT JOIN members USING (year) GROUP BY ALL),
pair_plot AS (
    SELECT year, count(*) FILTER (hops <= 1) AS g1, count(*) FILTER (hops <= 2) AS g2,
        count(*) FILTER (hops <= 3) AS g3, count(hops) AS g4
    FROM years LEFT JOIN distances USING (year) GROUP BY ALL),
row_plot AS (
    SELECT year, n AS g1, n + g2 - p.g1 AS g2, n + g3 - p.g1 AS g3, n + g4 - p.g1 AS g4
    FROM pair_plot p JOIN (
        SELECT year, count(src) AS n FROM years LEFT JOIN inside USING (year) GROUP BY ALL
    ) USING (year)),
matches AS (SELECT src, dst, pub_date, pub_year FROM edges JOIN dates ON node_id = src),
growth AS (
    SELECT year,
        CASE WHEN year IS NOT NULL
            THEN (SELECT count(node_id) FROM dates WHERE pub_year <= year) END AS n_nodes,
        nullif((SELECT count(*) FROM matches WHERE pub_year <= year), 0) AS n_edges
    FROM (SELECT DISTINCT pub_year AS year FROM dates))"""


ALL_YEARS = build_graph_ctes()
IN_1998 = build_graph_ctes(first=1998, last=1998)
IN_2002 = build_graph_ctes(first=2002, last=2002)
