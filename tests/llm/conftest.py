import os

import pytest

# Rows made up for these tests: NULLs, empty and repeated texts, a very long one, a column with a clashing name.
LONG = " ".join(f"word{i}" for i in range(30_000))
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two", "b"), (4, "one two", "b"),
    (None, "no id here but some words", "b"), (5, LONG, "c"), (6, "ünïcode ß 漢字 \U0001f600 text", "c"),
]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame([(i, t, s, "x", len(t or "")) for i, t, s in ROWS],
                                 "doc_id long, text string, source string, key string, n_chars long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return folder
