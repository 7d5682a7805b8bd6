import random

import pytest

from tillhouse.llm import joins


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def shuffled_joins(monkeypatch, many_partitions):
    """Force the shuffle join plans used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")
