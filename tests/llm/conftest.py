"""Helpers for the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs, with the usual other columns."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long")

    return build
