import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the path to the public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]
