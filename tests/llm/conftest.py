import pytest

DOCS = "doc_id long, text string, lang string, source string, clash string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and very long texts, repeats and ties."""
    prose = "the cat sat on the mat and looked at a bird in the old tree near my house "
    return spark.createDataFrame([
        (1, prose * 3, "en", "a", "x"), (2, prose * 3, "en", "a", None), (2, prose * 3, "en", "a", None),
        (3, None, "en", "b", "x"), (4, "", None, None, "x"), (5, " \n\t ", "en", None, "x"),
        (6, prose * 2000, "en", "b", "x"), (7, "12 34", "en", "c", "x"), (8, "der hund und die katze", "de", "c", "x"),
        (None, "no id here", None, "c", "x")], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
