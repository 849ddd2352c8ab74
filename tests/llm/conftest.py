import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from monthcast.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from monthcast.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, TokenizerFile

# Disable deadlines: the first example incurs import overhead, and Spark may be competing for CPU.
settings.register_profile("patient", deadline=None)
settings.load_profile("patient")


@pytest.fixture(scope="session")
def files(spark):
    return {
        name: TokenizerFile.named(spark, name)
        for name in (WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE)
    }


@pytest.fixture(scope="session")
def libraries():
    """Reference tokenizers, loaded from the same files with the ``tokenizers`` library."""
    folder = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
    return {
        name: Tokenizer.from_file(str(folder / name))
        for name in (WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE)
    }
