"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tallyfold.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def empty(spark):
    return documents(spark, [])
