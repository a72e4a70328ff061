"""Fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from silverpay.llm.queries import load_corpus_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the end token ID."""
    tokenizer = Tokenizer.from_file(vocabulary.path)

    def encode(text):
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]

    return encode
