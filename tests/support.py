"""Helpers for building and comparing rows."""

import math

import duckdb

from ledgerstar.sources.tables import SOURCE_SCHEMAS


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [(v is not None, v) for v in row if type(v) is not float]
    )


def run_sql(source_dir, query):
    """Run a DuckDB query against the tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, within float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
