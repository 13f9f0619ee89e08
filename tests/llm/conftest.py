"""Fixtures for the corpus tests."""

import pytest

from schoolpulse.llm import frames
from tests.conftest import data_folder


@pytest.fixture(scope="session")
def tiny_folder():
    """Path to a dataset with a few hundred documents."""
    return data_folder("sf0.001")


@pytest.fixture
def nothing_broadcast(monkeypatch, like_a_cluster):
    """Force shuffle joins, as if the tables were too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
