"""Fixtures for the corpus operator tests."""

import pytest

from tunemill.operators import skew


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the skew thresholds so that a key with a few dozen rows is split across tasks like a hot key."""
    monkeypatch.setattr(skew, "_FEW_ROWS", 0)
    monkeypatch.setattr(skew, "_SMALLEST_PIECE", 10)
