"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """Return the directory of a generated corpus with 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[tuple]:
    """Return the corpus documents as (doc_id, text) tuples."""
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in documents]


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")
