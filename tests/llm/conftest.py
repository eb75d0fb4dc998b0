import pytest

#: Made-up texts for the tests: empty, without words, very long, non-ASCII, repeated.
PROSE = " ".join(f"word{i % 97} follows word{i * 7 % 89}" for i in range(60))
TEXTS = [None, "", " \n\t", "one", PROSE, PROSE, PROSE.replace("word5 ", "other "), "größe été 漢字 " * 30, PROSE * 300, PROSE[::-1]]


@pytest.fixture()
def odd_docs(spark):
    """Rows with nulls everywhere, repeated rows, a repeated id and columns named like those the operators add."""
    rows = [(i, text, None if i % 3 else f"s{i % 2}", "x", i) for i, text in enumerate(TEXTS)]
    rows += [rows[4], (4, "another text under the same id", "s1", None, None), (None, PROSE, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row_key string, copies int")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
