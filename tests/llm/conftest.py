import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A table of documents from texts, with ids from 0."""

    def make(texts):
        return spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    """The content of a public tokenizer's file."""

    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read
