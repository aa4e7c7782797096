"""Compute expected results by running each query's reference SQL in DuckDB."""

import duckdb
import pytest

from txnrisk.plain_sql import load_sql

from .awkward_bank import TABLES
from .helpers import records


def run_reference_query(data_dir, query_name):
    """Run the named reference query and return its column names and its rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.execute(load_sql(query_name))
        columns = [column[0] for column in result.description]
        return columns, [
            dict(zip(columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_reference(df, data_dir, query_name):
    """Assert that `df` matches the reference query on that query's columns, and return the row count."""
    columns, expected = run_reference_query(data_dir, query_name)
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                (row[c] is None, row[c]) for c in columns if c not in double_columns
            ],
        )

    approx_expected = [
        {
            name: (
                pytest.approx(value, rel=1e-9)
                if name in double_columns and value
                else value
            )
            for name, value in row.items()
        }
        for row in sort_rows(expected)
    ]
    assert sort_rows(records(df.select(*columns))) == approx_expected
    return len(expected)
