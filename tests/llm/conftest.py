"""Reference tokenizer fixtures for the token file and packing tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from orderloom.llm.tokenizer import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ids_of(vocabularies) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token ids using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(str(vocabularies / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
