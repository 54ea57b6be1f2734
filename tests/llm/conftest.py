from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakesounder.llm import queries
from lakesounder.llm.tokenizer import DocumentTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return queries.load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def ids_of(tokenizer_dir: Path) -> Callable[[str | None], tuple[int, ...]]:
    """Return a function that computes a document's expected token IDs directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / queries.TOKENIZER_FILE)
    )
    return lambda text: (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    )
