"""Small document tables for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    def make(texts, source="s"):
        rows = [(i, t, None, source if isinstance(source, str) or source is None else source[i]) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
