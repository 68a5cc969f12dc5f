"""Rows for the tests of the corpus operators, made up for them."""

import random

import pytest

from siftwell.operators.sinks import stored


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents (doc_id, text) with nulls, repeats, other scripts and long texts, and the
    columns that the operators add."""
    rng = random.Random(21)
    rows = [(i, "\n" * (i % 3) + "\n".join(" ".join(rng.choices(["ab", "é", "漢字", "x <P", "> y", "😀"], k=5)) for _ in range(i % 7)) + "\n" * (i % 2)) for i in range(80)]
    rows += [(3, rows[3][1]), (None, "no id\nat all"), (None, None), (200, None), (201, ""), (202, "\n"), (203, "x" * 60_000), (204, "a line\n" * 9000), (205, "a <S> b"), (206, "<P"), (207, "> c")]
    schema = "doc_id long, text string, secrets string, filled string, _file string"
    return stored(spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], schema), "odd-docs")
