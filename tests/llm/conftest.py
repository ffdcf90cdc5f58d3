"""Small documents for the corpus operators."""

from __future__ import annotations

import pytest

@pytest.fixture(scope="session")
def documents(spark):
    """Documents from ``(id, text)`` pairs, with columns whose names the operators use themselves."""

    def make(rows, extra="source"):
        full = [(i, text, "x", extra, 1) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, copy string, source string, id int")

    return make
