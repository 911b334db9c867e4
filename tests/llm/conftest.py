import os

import pytest


@pytest.fixture(scope="session")
def odd(data_dir):
    """Tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def strange(spark):
    """Documents made up for the tests: nulls, blanks, a very long text, ties, a repeated
    row, and columns named like those that operators add."""
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None, "en", None), (2, "", None, "a"), (3, " \n\t", "en", "a"), (4, "one", "en", "a"), (5, long, "de", "b"),
            (6, "the cat sat on the mat with a hat and a bat", "en", "b"), (6, "the cat sat on the mat with a hat and a bat", "en", "b"),
            (7, "the cat sat on the mat with a hat and a bat", "en", "b"), (None, "no id here", "en", "c"), (None, None, None, None),
            (8, "The Cat sat on the mat with a hat and a bat", "fr", "b"), (4, "another text of the same id", "en", "a")]
    return spark.createDataFrame(
        [(*r, -1, "x", False, 0) for r in rows],
        "doc_id long, text string, lang string, source string, n_words long, shard string, kept boolean, epoch int")


@pytest.fixture(scope="session")
def nothing(strange):
    return strange.limit(0)
