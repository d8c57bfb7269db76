"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlake.llm.jobs import VOCABULARY_FILE


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
