"""Predefined queries. Each takes ``(spark, data_dir)``; see ``sources.tables.Corpus`` for layout.

Queries call the operators and jobs with standard parameters and write any files to the workspace.
Where a result can be expressed in plain SQL, a ``<QUERY>_SQL`` constant accompanies the query;
the tests run it on DuckDB and compare the results.
"""

HELPER_MODULES = ("inputs", "sql_parts")
