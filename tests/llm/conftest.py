from pathlib import Path

import pytest

from plantshift.llm import selection


@pytest.fixture(scope="session")
def corpus(sample) -> str:
    """Path to a provided dataset with enough documents for training."""
    return str(Path(sample).with_name("sf0.01"))


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", -1)
