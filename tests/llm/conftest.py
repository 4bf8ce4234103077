import os

import pytest

from webcells.llm import bpe


@pytest.fixture(scope="session")
def ranks() -> bytes:
    return bpe.load_ranks()


@pytest.fixture
def documents(spark):
    """Makes a documents table, with a column that clashes with names the operators use inside."""
    def make(texts, langs="en", sources="s"):
        rows = [(i, t, langs if isinstance(langs, str) else langs[i], sources if isinstance(sources, str) else sources[i], i)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, share long")
    return make
