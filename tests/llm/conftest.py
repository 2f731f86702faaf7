"""Fixtures for the standard, edge-case and empty corpus directories."""

import pytest
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def given_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session", params=["odd_dir", "empty_dir", "given_dir"])
def corpus_dir(request) -> str:
    """Provide each directory used to check the corpus queries against brute-force reference results."""
    return request.getfixturevalue(request.param)
