"""Compare a Spark result with the result of a DuckDB query on the same tables."""

import duckdb
import pyarrow as pa
from pandas.testing import assert_frame_equal
from pyspark.sql import DataFrame

from citelapse.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = _normalize_table(result.toArrow())
    expected = _normalize_table(run_sql(statement, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    for name in set(actual.column_names) - set(float_cols):
        assert actual[name].equals(expected[name]), f"column {name} differs"
    assert_frame_equal(
        actual.select(float_cols).to_pandas(),
        expected.select(float_cols).to_pandas(),
        rtol=1e-9,
        atol=0,
    )


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    normalized = pa.table(columns, names=table.column_names)
    return normalized.sort_by([(name, "ascending") for name in normalized.column_names])
