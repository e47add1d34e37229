"""Check each built-in query that has a SQL definition against DuckDB's result for that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyarrow import parquet

from citelapse.cli import get_builtin_queries
from citelapse.plans.workspace import temporary_tables
from citelapse.sources.tables import SCHEMAS
from tests.sql_check import assert_matches_sql

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def compare(spark, name, data_dir):
    with temporary_tables(spark):
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, STATEMENTS[name], data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        schema = parquet.read_schema(f"{small_data}/{table}.parquet")
        parquet.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, empty_data):
    """Yield futures for the selected comparisons, run concurrently in separate Spark sessions."""
    data_dirs = {"sample": small_data, "empty": empty_data}
    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            compare, spark.newSession(), name, data_dirs[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
