"""Shared reference fixtures for the corpus operator tests."""

import os
from functools import cache

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def library_ids():
    """Return a cached function that encodes a full text to reference token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )
