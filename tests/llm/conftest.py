"""Small frames of documents, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, numbered from 0, or from (id, text) pairs."""

    def build(texts, parts: int = 3):
        rows = [row if isinstance(row, tuple) else (number, row) for number, row in enumerate(texts)]
        return spark.createDataFrame(
            [(number, text, "en", "site", len(text or "")) for number, text in rows], DOCUMENT_SCHEMA
        ).repartition(parts)

    return build


@pytest.fixture
def by_id():
    """Rows of a frame by their first column."""
    return lambda frame: {row[0]: row for row in frame.collect()}


#: Made-up texts that operators tend to stumble on: null, empty, blank, one long word, many lines, other scripts.
ODD_TEXTS = [
    None, "", " \t\n", "word", "x" * 70_000, "\n\n a\n\na\n", "a b\na b\r\na b", "é ö 雪 🚚 é ö 雪 🚚", "A\u00a0b \u2003c\u2028d  e",
    "one two three four five six seven eight nine ten " * 40, "<|endoftext|> end <|endoftext|>", "a\x00b \x0b c",
]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
