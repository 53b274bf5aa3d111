"""Dataset fixtures for the text operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_corpus(sample_shop) -> str:
    """Return the path to a 10,000-document corpus, enough to evaluate a classifier or an index."""
    return str(Path(sample_shop).with_name("sf0.1"))
