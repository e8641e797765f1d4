import pytest
from tokenizers import Tokenizer

from skyledger.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from skyledger.llm.encoding import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
