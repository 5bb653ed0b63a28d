"""Shared corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, Rows
from tests.support import data_folder


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def rows(request) -> Rows:
    """Run a test on edge cases (nulls, duplicate rows and IDs, extreme texts) and empty input."""
    return request.param


@pytest.fixture(scope="session")
def corpus_data() -> str:
    return data_folder("sf0.01")
