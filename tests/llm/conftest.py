import os

import pytest

# Texts made up for the tests: none, empty, blank, one word, signs only, repeated lines.
ODD_TEXTS = [None, "", " \n\t ", "word", "... !!! 123", "a\n\na\n a\n", "é ü 漢字 \U0001f600 ß", "x " * 30_000]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a row without an id, and columns named like results."""
    texts = [*enumerate(ODD_TEXTS), (3, "word"), (None, "a text without an id")]
    rows = [(i, text, None, "s", 7, "taken", "taken", "taken") for i, text in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string, n_words string, fingerprint string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def documents(spark):
    """Make documents of texts, numbered from 0."""

    def make(texts):
        rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
