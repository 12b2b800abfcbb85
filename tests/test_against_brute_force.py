"""Compare HTML parsing and incremental load queries with their row-by-row reference implementations."""

from __future__ import annotations

import pytest

from cinelake.cli import named_queries
from tests.brute_force.jobs import ReferenceJobs
from tests.support import assert_same_rows


@pytest.fixture(scope="session")
def brute_force(data_dir) -> ReferenceJobs:
    return ReferenceJobs(data_dir)


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() & vars(ReferenceJobs).keys())
)
def test_query_matches_brute_force(result_of, brute_force, name):
    expected = list(getattr(brute_force, name)())
    assert expected
    assert_same_rows(result_of(name), expected)
