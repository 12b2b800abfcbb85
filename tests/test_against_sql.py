"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from cinelake.cli import named_queries
from cinelake.queries.equivalents import equivalent_sql, load_statements
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() & load_statements().keys())
)
def test_query_matches_equivalent_sql(result_of, data_dir, name):
    expected = run_sql(data_dir, equivalent_sql(name))
    assert_same_rows(result_of(name), expected)
    assert list(result_of(name)[0]) == list(expected[0])
