import pytest

LONG = "word " * 30_000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, repeated rows and keys."""
    rows = [(1, "one two three four five six", "en", "a"), (1, "one two three four five six", "en", "a"), (2, None, None, None),
            (3, "", "en", "a"), (4, " \n\t ", "en", None), (5, LONG, "de", "b"), (None, "no key at all here", None, "b"),
            (6, "Straße über größer 日本語 😀", "de", "a"), (7, "x", "en", "c"), (7, "same key, other text", "en", "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
