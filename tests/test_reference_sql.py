"""Each job with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from crashlens.plans import building_blocks, jobs, reference_sql
from tests.compare import assert_same_rows, duckdb_rows


def runner(name):
    """The job or building block of that name."""
    return getattr(jobs, name, None) or getattr(building_blocks, name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference(spark, medium_dir, name):
    result = runner(name)(spark, medium_dir)
    columns, expected = duckdb_rows(medium_dir, reference_sql.statement(name))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    result = runner(name)(spark, odd_dir)
    columns, expected = duckdb_rows(odd_dir, reference_sql.statement(name))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
