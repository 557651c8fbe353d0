import os

import pytest
from tokenizers import Tokenizer

from seriescast.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def token_ids(tokenizer):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS ID."""
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
