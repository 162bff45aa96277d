"""Fixtures for the sample corpus and tokenizer files, both stored outside the repository."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crewledger.llm.tokenizing import DEFAULT_VOCABULARY


def _get_env_path(env_var):
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def corpus_dir():
    return str(_get_env_path("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return _get_env_path("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that gets token ids for a whole text directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
