"""Collect and compare results as plain Python rows, with timestamps normalized to naive UTC."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.dataset as ds
import pytest

from stagewarden.cross_checks import cross_check_sql
from stagewarden.sources.schemas import TABLE_SCHEMAS


def _normalize_value(value):
    if isinstance(value, dict):
        return {
            name: _normalize_value(field_value) for name, field_value in value.items()
        }
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df):
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def read_rows(path, *columns, file_format="parquet"):
    """Read a directory directly with PyArrow, as an external consumer would."""
    table = ds.dataset(path, format=file_format).to_table(list(columns) or None)
    return [_normalize_value(row) for row in table.to_pylist()]


def read_sorted_tuples(path, *columns, **options):
    rows = read_rows(path, *columns, **options)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def list_part_files(path):
    return set(map(str, Path(path).rglob("part-*")))


def expected_rows(query_name, data_dir):
    """Run a query's cross-check SQL in DuckDB and return the rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        result = connection.sql(cross_check_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(values):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in values]


def assert_same_rows(actual, expected):
    """Assert multiset equality and matching column order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        if actual_row != expected_row:
            approx_row = {
                name: (
                    pytest.approx(value, rel=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
