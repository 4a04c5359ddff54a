"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest

#: Null, empty, blank, repeated and very long texts beside plain ones, all made up for the tests.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t \n",
    "That it.",
    "That it.",
    "one two three four five six seven eight nine ten eleven twelve",
    "a" * 5000,
    "word " * 3000,
    "日本語 text with\x1cодд   spaces\n\n and 🙂 signs <unk> ▁ 's 12½",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with nulls in every column, repeated ids and columns that operators also make."""
    rows = [(i // 2, t, None if i % 3 else "en", None if i % 4 else "web", f"x{i}") for i, t in enumerate(ODD_TEXTS)]
    rows.append((None, "no id", "en", "web", None))
    names = "doc_id long, text string, lang string, source string, kept string"
    return spark.createDataFrame(rows, names)
