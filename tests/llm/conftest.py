import pytest

# Made up for the tests: odd rows that every operator has to take.
ODD_TEXTS = [None, "", " \t\n", "a", "word " * 3000, "x" * 50_000, "naïve  café\n\nñandú 北京 \U0001f600", "same text here now", "same text here now"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and sources, empty and long texts, repeated rows, and columns named like the operators' own."""
    rows = [(i if i else None, t, "s" if i % 2 else None, "kept", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, row string, size int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
