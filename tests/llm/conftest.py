"""Shared corpus and tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from lotwatch.llm.queries import TOKENIZER_FILE
from lotwatch.llm.tokens import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a reference encoder that gets a text's token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
