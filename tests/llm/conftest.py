import os

import pytest



@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeats, and columns named like inner ones."""
    texts = [None, "", " \n\t ", "12 34", "word " * 30_000, "one two  three\tfour five", "one two three four five",
             "one two three four five", "Ünïcode 日本語 🎉 text", "a"]
    rows = [(i if i != 3 else None, t, "en", i, "x") for i, t in enumerate(texts)]
    rows += [rows[6], (6, "other words under a repeated id", None, 1, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, digest string").selectExpr(
        "*", "1 AS node", "2 AS measures", "3 AS ROW_NUMBER", "4 AS language", "5 AS cells")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
