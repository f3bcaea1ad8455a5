import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up rows: null, empty and blank texts, repeats, ties, a long text,
    accents, and a missing id."""
    long = " ".join(f"word{i % 977} and{i % 31}" for i in range(9000))
    texts = [None, "", " \n\t ", "one", "One two", "a b  c\nd", "a b c d", "a b c d", "é ß ñ été x",
             long, long + " tail", "same line here with words\n" * 40, "x" * 3000, "same line here with words"]
    return [*enumerate(texts, start=3), (None, "a b c d")]


@pytest.fixture
def odd_docs(spark, odd_texts):
    """The rows with further columns whose names operators use themselves."""
    rows = [(i, t, 1, "r", None, t) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, run int, root string, n long, digest string")
