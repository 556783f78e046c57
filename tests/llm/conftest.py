"""Shared fixtures for the similarity join tests."""

from __future__ import annotations

import pytest

from firegrid.llm import linking


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles (block pairs) compared by each join in the test."""
    original_compare, counts = linking._compare, []

    def compare_spy(tiles, measure):
        counts.append(tiles.count())
        return original_compare(tiles, measure)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    return counts
