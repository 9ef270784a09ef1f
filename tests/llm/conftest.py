"""Fixtures for the corpus operators."""

import pytest

from gablemark.llm.bpe import BpeTokenizer
from gablemark.llm.queries import TOKENIZER_FILE, read_table


@pytest.fixture(scope="session")
def documents(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="session")
def word_tokenizer():
    return BpeTokenizer.load(TOKENIZER_FILE)
