"""A fixture that builds small documents tables."""

from __future__ import annotations

import pytest

from tradelens.llm.common import share_library


@pytest.fixture
def docs(spark):
    """Builds documents from a dict of texts, with columns that an operator might use for itself."""
    share_library(spark)

    def build(texts: dict, more: list = ()):
        rows = [(i, text, "en", "web", 0, "x", "y", "z") for i, text in [*texts.items(), *more]]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, "
                                           "component_id string, root string")
    return build
