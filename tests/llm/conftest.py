"""Small tables that the tests build themselves."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Documents table of the given (doc_id, text) rows, with an extra column."""
    def make(rows, extra: str = "note string"):
        return spark.createDataFrame([(*r, None) for r in rows], f"doc_id long, text string, {extra}")
    return make
