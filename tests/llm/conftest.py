"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest

# Texts made up for the tests.
WORDS = ("alpha beta gamma delta river stone cloud winter paper lamp garden silver north window "
         "music harbor copper forest little bridge").split()


@pytest.fixture()
def table(spark):
    """A document table from (doc_id, text) pairs, with other columns whose
    names the operators also use."""
    def make(rows, **extra):
        extra = {"component_id": 7, "size": "big", "draw": 1.5, "n": 2, "row": "x"} | extra
        schema = "doc_id long, text string, lang string, source string, n_chars long, component_id long, size string, " \
                 "draw double, n long, row string"
        full = [(i, t, extra.get("lang"), extra.get("source", "a"), len(t or ""), 7, "big", 1.5, 2, "x") for i, t in rows]
        return spark.createDataFrame(full, schema)
    return make
