"""Helpers to query feeds with DuckDB and compare results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from spokehouse.plans.statements import build_statement
from tests.samples import SCHEMAS


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {feed} AS FROM '{data_dir}/{feed}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir, name):
    """Run the named reference SQL statement and return its rows as dictionaries."""
    return run_sql(data_dir, build_statement(name)).to_pylist()


def rows_of(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = (tuple(row) for row in selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df, key):
    rows = {row[key]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def get_file_sizes(folder, pattern="*"):
    """Return the size of each matching file in a folder and its subfolders."""
    return {
        path: path.stat().st_size
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def _sort_table(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_tables_equal(actual, expected):
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                1e-12,
                equal_nan=True,
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = [
                a == b for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
            ]
        for index in np.flatnonzero(np.logical_not(matches))[:1]:
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def assert_matches_reference_sql(df, data_dir, name, extra_columns=False):
    expected = run_sql(data_dir, build_statement(name))
    actual = df.select(*expected.column_names) if extra_columns else df
    assert_tables_equal(actual.toArrow(), expected)
