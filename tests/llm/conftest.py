"""Shared tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillwatch.llm.queries import TOKENIZER_FILE, load_production_tokenizer


@pytest.fixture(scope="session")
def bpe():
    return load_production_tokenizer()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that maps text to token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
