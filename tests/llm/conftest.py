"""Fixtures for the tokenizer and the sample corpus."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotledger.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file):
    return Vocabulary(tokenizer_file)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that encodes text to reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample.folder}/documents.parquet").to_pylist()
