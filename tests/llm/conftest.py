import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# Made up for the tests: nulls, blanks, copies, odd scripts and one very long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "one",
    "one two",
    "The cat sat on the mat. The cat sat on the mat.",
    "The cat sat on the mat. The cat sat on the mat.",
    "Über größe, naïve café — 東京 😀 <s> <|endoftext|> ▁x \x85\xa0　y\r\n\n",
    "x" * 3000,
    "It's 12345 o'clock, they'll say:   we've\t\twon!\n" * 400,
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from texts, with sources a, b, null in turn."""

    def build(texts, sources=("a", "b", None)):
        rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(make_documents):
    return make_documents(ODD_TEXTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
